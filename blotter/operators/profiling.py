"""Data profiling: missing values, distributions, date coverage and cardinalities."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from blotter.cluster import checkpoint
from blotter.columns import DATE, LABEL
from blotter.functions.numeric import percent
from blotter.functions.sql_text import quoted

# 2^15 registers give a standard error of 0.6% in 16 kB per sketch.
_SKETCH_BITS = 15
# The median estimate's relative rank error is at most the sum of these two values' reciprocals.
_MEDIAN_ACCURACY = 5_000
_QUANTILES_PER_SHARD = 2_000
# Sketches are pre-aggregated into this many shards, so no reducer receives one from every task.
_NUM_SHARDS = 128

_CATEGORICAL_COLUMNS = ("district", "primary_type", "location_description")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values of several columns in one pass and one shuffle.

    Each output row has the `column_name`, the value as a string in `category`, and its count in
    `records`. The typed value also appears in its original column; the other columns are null.
    """
    counts_df = df.groupingSets([[name] for name in columns], *columns).agg(
        F.expr("count(*) AS records")
    )
    return counts_df.select(
        F.coalesce(*[F.when(F.isnotnull(name), name) for name in columns]).alias(
            "column_name"
        ),
        F.expr(
            f"coalesce({', '.join(f'string({quoted(name)})' for name in columns)}) AS category"
        ),
        "*",
    ).filter("category IS NOT NULL")


def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value's count and its percentage of the column's non-null rows."""
    counts_df = checkpoint(
        value_counts(df, columns).select("column_name", "category", "records")
    )
    # Safe to broadcast: one row per profiled column.
    totals_df = F.broadcast(
        counts_df.groupBy("column_name").agg(F.sum("records").alias("total"))
    )
    return counts_df.join(totals_df, "column_name").selectExpr(
        "column_name", "category", "records", "100D * records / total AS pct"
    )


def top_categories(df: DataFrame, columns: Sequence[str], top_n: int = 10) -> DataFrame:
    """Return each column's most frequent values, ranked from 1. Ties go to the smaller value."""
    return rank_top_values(value_counts(df, columns), columns, top_n).drop(*columns)


def rank_top_values(
    counts_df: DataFrame, columns: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Rank `value_counts` output by frequency and keep the `top_n` values per column.

    Spark applies the rank limit within each task before shuffling a column to one partition.
    """
    most_frequent_first = Window.partitionBy("column_name").orderBy(
        F.desc("records"), *columns
    )
    rank = F.row_number().over(most_frequent_first).alias("category_rank")
    return (
        counts_df.filter(F.col("column_name").isin(*columns))
        .select("column_name", rank, "category", "records", *columns)
        .filter(F.col("category_rank") <= top_n)
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the count and percentage of nulls and empty strings for each column that has any."""
    return (
        df.select(F.count("*").alias("records"), _missing_counts(df).alias("missing"))
        .selectExpr("records", "posexplode(missing) AS (position, missing_count)")
        .filter("missing_count > 0")
        .select(
            F.get(F.lit(df.columns), "position").alias("column_name"),
            "missing_count",
            F.expr("100D * missing_count / records AS missing_pct"),
        )
    )


def incident_profile(
    incidents: DataFrame, distinct_cols: Sequence[str] = _CATEGORICAL_COLUMNS
) -> DataFrame:
    """Summarise typed incidents in one row: size, date range, arrest rate and cardinalities.

    `days_coverage` counts whole 24-hour periods. Rates exclude rows with a null label.
    """
    cardinalities = [
        F.count_distinct(name).alias(f"unique_{name}") for name in distinct_cols
    ]
    return incidents.agg(*_incident_aggregates(incidents), *cardinalities)


@dataclass(frozen=True)
class HistoryProfile:
    """History statistics for a monthly run, from one grouped and one global aggregation."""

    incidents: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, incidents: DataFrame) -> "HistoryProfile":
        """Build the profile, counting incidents by day and by category in a single pass."""
        dated_df = incidents.withColumn("incident_day", F.col(DATE).cast("date"))
        return cls(
            incidents,
            checkpoint(value_counts(dated_df, ["incident_day", *_CATEGORICAL_COLUMNS])),
        )

    def days(self) -> DataFrame:
        """Return the `records` count for each `incident_day` that has incidents."""
        return self.counts.select("incident_day", "records").dropna()

    def top_categories(self) -> DataFrame:
        """Return the ten most frequent districts and offence types."""
        return rank_top_values(self.counts, ["district", "primary_type"])

    def figures(self, *extra_aggs: Column) -> dict[str, object]:
        """Return the `incident_profile` metrics, any `extra_aggs` and missing-value percentages."""
        cardinalities = [
            F.count(name).alias(f"unique_{name}") for name in _CATEGORICAL_COLUMNS
        ]
        missing = _missing_counts(self.incidents).alias("missing")
        totals_df = self.incidents.agg(
            *_incident_aggregates(self.incidents), *extra_aggs, missing
        )
        metrics = totals_df.first().asDict()
        missing_counts = zip(
            self.incidents.columns, metrics.pop("missing"), strict=True
        )
        total = metrics["total_records"]
        missing_pcts = {
            f"missing_pct_{name}": 100 * n / total for name, n in missing_counts if n
        }
        return metrics | self.counts.agg(*cardinalities).first().asDict() | missing_pcts


def daily_counts(incidents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `records` and `arrests` per calendar day with incidents. Supports streaming input."""
    return (
        incidents.withColumn("incident_day", F.col(DATE).cast("date"))
        .groupBy("incident_day", *by)
        .agg(F.expr("count(*) AS records"), F.count_if(LABEL).alias("arrests"))
        .filter("incident_day IS NOT NULL")
    )


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], period: Column
) -> DataFrame:
    """Estimate distinct counts per `period` and for the whole table, reported as period 'all'.

    The table is scanned once: the overall counts come from merging the per-period HyperLogLog
    sketches. Rows with a null period count only towards 'all'. Columns must be integers or strings.
    """
    sketches = ", ".join(
        f"struct(count({name}) AS non_null, hll_sketch_agg({name}, {_SKETCH_BITS}) AS sketch)"
        for name in map(quoted, columns)
    )
    # An all-null row affects no counts, but ensures an empty table still reports overall zeros.
    placeholder_df = df.sparkSession.range(1).select()
    return (
        df.select(_shard_id(), period.alias("own_period"), *columns)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("lane", "own_period")
        .agg(F.expr(f"array({sketches}) AS profiles"))
        .selectExpr("own_period", "posexplode(profiles) AS (position, profile)")
        .selectExpr("*", "explode(array_compact(array(own_period, 'all'))) AS period")
        .groupBy("period", F.get(F.lit(list(columns)), "position").alias("column_name"))
        .agg(
            F.expr("sum(profile.non_null) AS non_null"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(profile.sketch)) AS distinct_estimate"
            ),
        )
    )


def estimate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, null count and approximate median.

    Each shard reduces its sketches to evenly spaced quantiles. The estimate is the median of those
    quantiles, weighted by shard size, and is always a value that occurs in the column.
    """
    probs = ", ".join(
        f"{(i + 0.5) / _QUANTILES_PER_SHARD}D" for i in range(_QUANTILES_PER_SHARD)
    )
    probs_array = F.expr(f"array({probs})")
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("present"),
            F.count_if(F.isnull(name) & F.isnotnull("lane")).alias("absent"),
            F.percentile_approx(F.col(name) * 1.0, probs_array, _MEDIAN_ACCURACY).alias(
                "points"
            ),
        )
        for name in columns
    ]
    per_column = Window.partitionBy("column_name")
    cumulative = per_column.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    # A row with a null shard id affects no counts, but ensures an empty table still reports zeros.
    placeholder_df = df.sparkSession.range(1).select()
    return (
        df.select(_shard_id(), *columns)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("lane")
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .selectExpr(
            "column_name",
            "present",
            "absent",
            "posexplode_outer(points) AS (at, value)",
        )
        .withColumn(
            "past_half",
            2 * F.sum("present").over(cumulative) >= F.sum("present").over(per_column),
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(present) FILTER (WHERE nvl(at, 0) = 0) AS non_null"),
            F.expr("sum(absent) FILTER (WHERE nvl(at, 0) = 0) AS to_fill"),
            F.expr("min(value) FILTER (WHERE past_half) AS median_estimate"),
        )
    )


def _missing_counts(df: DataFrame) -> Column:
    count_exprs = []
    for field in df.schema:
        name = quoted(field.name)
        value_expr = (
            f"nullif({name}, '')" if isinstance(field.dataType, StringType) else name
        )
        count_exprs.append(f"count(*) - count({value_expr})")
    return F.expr(f"array({', '.join(count_exprs)})")


def _incident_aggregates(incidents: DataFrame) -> list[Column]:
    labelled_count = F.count(LABEL)
    return [
        F.expr("count(*) AS total_records"),
        F.lit(len(incidents.columns)).alias("total_columns"),
        F.expr(f"date(min({DATE})) AS start_date"),
        F.expr(f"date(max({DATE})) AS end_date"),
        F.expr(f"bigint(extract(DAY FROM max({DATE}) - min({DATE}))) AS days_coverage"),
        percent(F.count_if(LABEL), labelled_count).alias("arrest_rate_pct"),
        percent(F.count_if(~F.col(LABEL)), labelled_count).alias("no_arrest_rate_pct"),
    ]


def _shard_id() -> Column:
    return (F.spark_partition_id() % _NUM_SHARDS).alias("lane")
