"""Tests for exact ranks and running totals."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from blotter.operators import ordering
from blotter.operators.ordering import (
    RANGE_ID_COL,
    range_partition,
    with_running_totals,
    values_at_ranks,
    with_row_number,
)
from tests.support import assert_rows_equal, to_sorted_tuples


def test_running_totals_match_window_sum(spark, many_ranges):
    df = spark.range(3000).selectExpr("if(id < 2500, NULL, id DIV 100) AS key", "id")
    window_sum = F.sum("id").over(Window.partitionBy("key").orderBy(F.desc("id")))
    actual_df = with_running_totals(df, ["key"], [F.desc("id")], {"total": F.col("id")})
    assert_rows_equal(actual_df, to_sorted_tuples(df.withColumn("total", window_sum)))


def test_skewed_key_is_spread_across_range_partitions(spark, many_ranges):
    df = spark.range(8000).selectExpr("greatest(id, 7000) AS key", "id")
    sizes = [
        size
        for _, size in range_partition(df, "key", "id")
        .groupBy(RANGE_ID_COL)
        .count()
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1500


def test_row_numbers_are_consecutive(spark, many_ranges):
    numbered_df = with_row_number(
        spark.range(500).repartition(5), "number", F.desc("id")
    )
    assert_rows_equal(numbered_df, [(value, 500 - value) for value in range(500)])


@pytest.mark.parametrize(
    "kind, draw",
    [
        ("bigint", lambda rng: rng.randint(-(2**63), 2**63 - 1)),
        ("bigint", lambda rng: 2**62 + rng.randint(0, 20_000)),
        ("double", lambda rng: rng.choice([0.0, -0.0, 5.0, rng.random()])),
        ("double", lambda rng: 1 + rng.randint(0, 9) * 2**-52),
        (
            "double",
            lambda rng: rng.choice([-1.7e308, 1.7e308, rng.gauss(0, 1e-300), 5e-324]),
        ),
    ],
    ids=[
        "spread longs",
        "crowded longs",
        "ties",
        "adjacent doubles",
        "extreme doubles",
    ],
)
def test_values_at_ranks_matches_full_sort(frame, kind, draw):
    rng = random.Random(1)
    groups = {
        key: [draw(rng) for _ in range(size)] for key, size in [("a", 9000), (None, 40)]
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]

    def select_ranks(group_sizes):
        return {
            key: [1, size // 3, size // 2, size] for key, size in group_sizes.items()
        }

    actual = values_at_ranks(frame(rows, f"group string, value {kind}"), select_ranks)
    target_ranks = select_ranks({key: len(values) for key, values in groups.items()})
    assert actual == {
        key: [sorted(groups[key])[rank - 1] for rank in ranks]
        for key, ranks in target_ranks.items()
    }


@pytest.mark.parametrize(
    "value", ["xxhash64(id)", "xxhash64(id) / 7"], ids=["long", "double"]
)
def test_values_at_ranks_handles_more_groups_than_buckets_per_pass(
    spark, monkeypatch, value
):
    monkeypatch.setattr(ordering, "_BUCKETS_PER_PASS", 100)
    df = spark.range(3000).selectExpr("id % 300 AS group", f"{value} AS value")
    expected_df = df.groupBy("group").agg(
        F.slice(F.sort_array(F.collect_list("value")), 4, 1)
    )
    actual = values_at_ranks(df, lambda group_sizes: dict.fromkeys(group_sizes, [4]))
    assert actual == dict(to_sorted_tuples(expected_df))
