"""Exact ranks and running totals without shuffling a whole group into one task.

A window partitioned by label, model or feature has only as many tasks as that key has distinct
values. The two techniques here, range partitioning and iterative histogram refinement, use the
whole cluster regardless of group size.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from blotter.cluster import checkpoint, create_small_df

RANGE_ID_COL = "_range"

_BUCKET_BITS = 12
_BUCKETS_PER_PASS = 2**17

Number = int | float


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition `df` evenly by `order_by` and add the partition id as `RANGE_ID_COL`.

    Spark resamples the range boundaries for every job, so the checkpoint is needed to pin them.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_ID_COL, F.spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each entry in `totals`.

    Each range partition sums its own rows and adds the total of the preceding partitions as an
    offset. `order_by` must not tie on a large share of the rows, because ties land in the same
    partition. Input from `range_partition` over `by` and `order_by` keeps its existing ranges.
    """
    ranged_df = (
        df if RANGE_ID_COL in df.columns else range_partition(df, *by, *order_by)
    )
    keys = [*by, RANGE_ID_COL]
    prior_ranges = (
        Window.partitionBy(*by)
        .orderBy(RANGE_ID_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets_df = (
        ranged_df.groupBy(*keys)
        .agg(*[F.sum(col).alias(name) for name, col in totals.items()])
        .select(
            F.struct(*keys).alias("_key"),
            *[F.sum(name).over(prior_ranges).alias(f"_{name}") for name in totals],
        )
        .dropna()
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        # Hash partitioning on the range id would give some tasks several ranges and others none.
        ranged_df.repartitionById(
            max(ranged_df.rdd.getNumPartitions(), 1), RANGE_ID_COL
        )
        .withColumns({name: F.sum(col).over(window) for name, col in totals.items()})
        .withColumn("_key", F.struct(*keys))
        .join(F.broadcast(offsets_df), "_key", "left")
        .select(
            *df.columns,
            *[F.expr(f"{name} + nvl(_{name}, 0) AS {name}") for name in totals],
        )
    )


def with_row_number(df: DataFrame, name: str, *order_by: Column | str) -> DataFrame:
    """Add a global, 1-based row number.

    `order_by` must have no ties. The result is read from a checkpoint.
    """
    # These ids are consecutive within a partition, but each partition starts at a different value.
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                RANGE_ID_COL: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    range_stats = sorted(
        sorted_df.groupBy(RANGE_ID_COL).agg(F.min(name), F.count("*")).collect()
    )
    offsets, next_row_number = {}, 1
    for range_id, first_id, row_count in range_stats:
        offsets[range_id] = next_row_number - first_id
        next_row_number += row_count
    offset_list = [
        offsets.get(range_id) for range_id in range(max(offsets, default=0) + 1)
    ]
    offset = F.from_json(F.lit(json.dumps(offset_list)), "array<bigint>")[
        F.col(RANGE_ID_COL)
    ]
    return sorted_df.select(*df.columns, (F.col(name) + offset).alias(name))


class _Bucket(NamedTuple):
    """A histogram bucket covering `size` consecutive values in a group's sort order."""

    least: Number
    greatest: Number
    size: int


class _Search(NamedTuple):
    """Search state: the bucket containing the target value, and the value's rank within it."""

    bucket: _Bucket
    rank: int

    @classmethod
    def among(cls, buckets: Iterable[_Bucket], rank: int) -> "_Search":
        for bucket in sorted(buckets):
            if rank <= bucket.size:
                return cls(bucket, rank)
            rank -= bucket.size
        raise ValueError("a rank lies beyond the size of its group")

    @property
    def answer(self) -> Number | None:
        if self.rank == 1 or self.bucket.least == self.bucket.greatest:
            return self.bucket.least
        return self.bucket.greatest if self.rank == self.bucket.size else None


def values_at_ranks(
    df: DataFrame,
    choose_ranks: Callable[[dict[Hashable, int]], Mapping[Hashable, Sequence[int]]],
) -> dict[Hashable, list[Number]]:
    """Find the exact n-th smallest `value` of each `group` without sorting.

    `choose_ranks` receives the group sizes and returns the 1-based target ranks. Each pass builds
    a 4,096-bucket histogram and the next refines only the bucket containing the rank, so a
    trillion uniformly distributed values take four passes and only counts are shuffled. With many
    groups or ranks, each gets fewer buckets and more passes are needed. Values must be longs or
    finite doubles; nulls are ignored.
    """
    df = df.filter("value IS NOT NULL")
    is_integral = isinstance(df.schema["value"].dataType, LongType)
    initial_bucket = (
        F.shiftright("value", 64 - _BUCKET_BITS) if is_integral else F.lit(0)
    )
    histograms = _collect_histograms(
        df.withColumn("bucket", initial_bucket), _BUCKETS_PER_PASS
    )
    if histograms is None:
        histograms = _collect_histograms(df.withColumn("bucket", F.lit(0)))
    targets = choose_ranks(
        {g: sum(b.size for b in buckets) for g, buckets in histograms.items()}
    )
    searches = {
        (g, rank): _Search.among(histograms[g], rank)
        for g in targets
        for rank in targets[g]
    }

    while pending := [key for key, search in searches.items() if search.answer is None]:
        pending_buckets = [(key[0], searches[key].bucket) for key in pending]
        buckets = _collect_histograms(_refine_buckets(df, pending_buckets, is_integral))
        for index, key in enumerate(pending):
            searches[key] = _Search.among(buckets[index], searches[key].rank)
    return {
        g: [searches[g, rank].answer for rank in ranks] for g, ranks in targets.items()
    }


def _collect_histograms(
    df: DataFrame, max_buckets: int | None = None
) -> dict[Hashable, list[_Bucket]] | None:
    """Collect each group's buckets, or return None if there are over `max_buckets` in total."""
    stats_df = df.groupBy("group", "bucket").agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    rows = stats_df.take(max_buckets + 1) if max_buckets else stats_df.collect()
    histograms = defaultdict(list)
    for group, _, *bucket in rows:
        histograms[group].append(_Bucket(*bucket))
    return None if max_buckets and len(rows) > max_buckets else histograms


def _refine_buckets(
    df: DataFrame, buckets: Sequence[tuple[Hashable, _Bucket]], is_integral: bool
) -> DataFrame:
    """Return the values in each bucket, with its index as `group` and a sub-bucket as `bucket`."""
    bits = min(
        max((_BUCKETS_PER_PASS // len(buckets)).bit_length() - 1, 1), _BUCKET_BITS
    )
    rows = []
    for index, (group, (min_value, max_value, _)) in enumerate(buckets):
        shift_bits = (
            max((max_value - min_value).bit_length() - bits, 0) if is_integral else 0
        )
        rows.append((index, group, min_value, max_value, shift_bits))
    types = dict(df.dtypes)
    bounds_df = create_small_df(
        df.sparkSession,
        rows,
        f"number int, own {types['group']}, low {types['value']}, high {types['value']}, spare int",
    )
    # Scale doubles first, because the difference between two finite values can overflow.
    value, low, high = map(
        "{} / greatest(abs(low), abs(high))".format, ("value", "low", "high")
    )
    double_bucket_expr = f"floor(({value} - {low}) / ({high} - {low}) * {2**bits})"
    join_condition = F.expr("group <=> own AND value BETWEEN low AND high")
    return df.join(F.broadcast(bounds_df), join_condition).selectExpr(
        "number AS group",
        f"{'shiftright(value, spare)' if is_integral else double_bucket_expr} AS bucket",
        "value",
    )
