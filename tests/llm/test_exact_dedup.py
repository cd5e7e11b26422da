"""Tests for exact deduplication and the salted join that maps rows to their duplicate groups."""

import hashlib

from pyspark.sql import functions as F

from blotter.llm import exact_dedup
from blotter.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from blotter.llm.frames import salted_join
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    TEXT_SCHEMA,
    uses_python_worker,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, get_executed_plan

LONG_TEXT = "x" * 1_000_000
LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Each case is (key, text, expected canonical key, expected group size).
CASES = [
    (1, "a b", 2, 3),
    (2, " a\tb\n", 2, 3),
    (3, "\x0ba\x0cb\r", 2, 3),
    (4, "a\xa0b", 4, 1),
    (5, None, 7, 3),
    (6, "", 7, 3),
    (7, " ", 7, 3),
    (8, LONG_TEXT + "y", 8, 1),
    (HIGHEST, LONG_TEXT + "z", LOWEST, 2),
    (LOWEST, LONG_TEXT + "z", LOWEST, 2),
    (9, "twice", 9, 2),
    (9, "twice", 9, 2),
    (None, "a    b", None, 1),
]
INPUT_ROWS = [case[:2] for case in CASES]
EXPECTED_ROWS = [
    (key, canonical, size, key == canonical) for key, _, canonical, size in CASES
]


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_key(frame):
    result = find_exact_duplicates(
        with_colliding_columns(frame(INPUT_ROWS, TEXT_SCHEMA)).repartition(4)
    )
    assert_rows_equal(result.drop("digest"), EXPECTED_ROWS)
    assert (
        result.filter("doc_id = 2").first().digest == hashlib.sha256(b"ab").hexdigest()
    )
    assert not uses_python_worker(get_executed_plan(result))


def test_hash_collisions_do_not_merge_distinct_texts(frame):
    documents = frame(INPUT_ROWS, TEXT_SCHEMA).repartition(4)
    result = find_exact_duplicates(
        documents, digest=lambda content: F.length(content) % 2
    )
    assert_rows_equal(result.drop("digest"), EXPECTED_ROWS)


def test_drop_duplicates_keeps_one_full_row_per_group(frame):
    deduped = drop_exact_duplicates(
        with_colliding_columns(frame(INPUT_ROWS, TEXT_SCHEMA))
    )
    assert_rows_equal(
        deduped,
        {
            (key, text, *COLLIDING_COLUMNS)
            for key, text, canonical, _ in CASES
            if key == canonical
        },
    )


def test_keeps_distinct_texts_that_share_a_key(frame):
    rows = [
        (1, "one"),
        (1, "an other"),
        (1, "another"),
        (2, "another"),
        (3, None),
        (3, ""),
    ]
    deduped = drop_exact_duplicates(frame(rows, TEXT_SCHEMA).repartition(3))
    assert_rows_equal(deduped, [(1, "one"), (1, "an other"), (3, "")])


def test_both_shuffles_partition_by_content_after_partial_aggregation(spark):
    df = spark.range(9).selectExpr(
        "id", "int(id) AS length", "string(id % 2) AS content"
    )
    plan = get_executed_plan(
        exact_dedup._aggregate_by_content(df.withColumn("digest", F.md5("content")), 4)
    )
    lines = plan.splitlines()
    shuffle_indices = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert ["salt" in lines[i] for i in shuffle_indices] == [False, True]
    assert all(
        "content" in lines[i] and "HashAggregate" in lines[i + 1]
        for i in shuffle_indices
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, many_ranges, nothing_is_small
):
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, NULL, id) AS key")
    joined = salted_join(df, df.groupBy("key").count(), ["key"], "count", "id")
    partition_sizes = [
        row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000
