"""Exact deduplication that avoids skew when one text makes up much of the corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import (
    WHITESPACE_PATTERN,
    keep_canonical_documents,
    salted_join,
    settle,
)


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return F.regexp_replace(text, WHITESPACE_PATTERN, "")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hexadecimal."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
    num_salts: int = 64,
) -> DataFrame:
    """Return each row's key, `keep_id`, `group_size`, `kept` and normalised-text `digest`.

    Rows with identical normalised text form a group. The row whose original text has the most code
    points is kept; ties go to the smallest key, which must be an integer. Groups are aggregated in
    three stages:

    1. Each task reduces its local duplicates to one candidate and a count.
    2. Candidates are merged by digest and salt, spreading a hot text over `num_salts` tasks.
    3. The per-salt results are combined.

    The full content is part of the grouping key at every stage, so hash collisions never merge
    different texts.

    Null text is treated as empty, and texts are compared without truncation. Duplicate rows each
    count towards `group_size` and get the same result. A row with a null key forms its own group
    and is kept. Other columns are ignored. Empty input gives empty output.
    """
    original_text = F.coalesce(text, F.lit(""))
    rows = documents.select(
        F.col(key).alias("id"),
        F.length(original_text).alias("length"),
        normalise(original_text).alias("content"),
    ).withColumn("digest", digest(F.col("content")))
    groups = settle(_aggregate_by_content(rows.filter("id IS NOT NULL"), num_salts))

    duplicate_groups = groups.filter("group_size > 1")
    join_keys = ["digest"]
    # Join on the digest alone unless there is a hash collision, which requires the content too.
    if groups.groupBy("digest").count().filter("count > 1").count():
        join_keys.append("content")
        contents = rows.selectExpr("id AS keep_id", *join_keys)
        duplicate_groups = settle(
            duplicate_groups.join(contents, ["keep_id", "digest"]).distinct()
        )
    in_group = F.expr("id IS NOT NULL AND keep_id IS NOT NULL")
    keep_id = F.when(in_group, F.col("keep_id")).otherwise(F.col("id"))
    joined = salted_join(rows, duplicate_groups, join_keys, "group_size", "id", "left")
    return joined.select(
        F.col("id").alias(key),
        keep_id.alias("keep_id"),
        F.when(in_group, F.col("group_size")).otherwise(1).alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns and repeats deduplicated.

    Different texts that share a key are all retained if any of them is kept.
    """
    return keep_canonical_documents(
        documents, find_exact_duplicates(documents, key, text), key, text, "keep_id"
    )


def _aggregate_by_content(df: DataFrame, num_salts: int) -> DataFrame:
    """Return one row per distinct content, with its `digest`, `keep_id` and `group_size`."""
    # Pack length and key into one decimal so min() uses hash aggregation; a struct needs a sort.
    rank_expr = (
        f"CAST(({2**31}BD - length) * {2**64}BD + id + {2**63}BD AS decimal(30, 0))"
    )
    # All rows of a task share a salt, so the partial aggregate is a complete local deduplication.
    salted_groups = (
        df.withColumn("salt", F.spark_partition_id() % num_salts)
        .groupBy("digest", "salt", "content")
        .agg(F.expr(f"min({rank_expr}) AS standing"), F.count("*").alias("copies"))
    )
    return (
        salted_groups.groupBy("digest", "content")
        .agg(F.min("standing").alias("standing"), F.sum("copies").alias("group_size"))
        .selectExpr(
            "digest",
            f"bigint(standing % {2**64}BD - {2**63}BD) AS keep_id",
            "group_size",
        )
    )
