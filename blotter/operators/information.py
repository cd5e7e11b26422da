"""Mutual information between each numeric feature and a boolean label.

The estimator is from Ross, "Mutual Information between Discrete and Continuous Data Sets", 2014:

    max(0, psi(n) + mean(psi(k) - psi(class size) - psi(m)))

For each row, m is the number of rows, itself included, that are closer in the feature than its
k-th nearest same-class neighbour. Ties are treated as if broken by infinitesimal random jitter.

The jitter is never actually added. Rows are first aggregated per distinct value (a *cell*) and per
class within it (a *group*), so low-cardinality features are cheap, and even a value shared by a
third of the table reduces to a single row.

- In a group of more than k rows, the neighbours lie inside the cell in random order, and the mean
  of psi(m) is exactly psi(k) - psi(rows in the group) + psi(rows in the cell).
- For the other groups, the k-th same-class neighbour is in one of the class's next k groups on
  either side. Cumulative counts at both ends of that radius give m without a range join.

The cells are range-partitioned into partitions of bounded size, one per task. Only the few cells
at the partition boundaries are shared between tasks.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cluster import checkpoint
from blotter.columns import LABEL
from blotter.functions.draws import uniform
from blotter.functions.numeric import digamma
from blotter.kernels import radii
from blotter.operators.sampling import ClassSizes
from blotter.settings import DEFAULTS

_CELLS_PER_RANGE = 2**21
# Round away floating-point error from summation order, so reruns rank tied scores the same way.
_DECIMALS = 10


def mutual_information(
    df: DataFrame,
    features: Sequence[str],
    label: str = LABEL,
    seed: int = DEFAULTS.information_seed,
) -> dict[str, float]:
    """Return each feature's mutual information in nats, sorted by descending score, then name.

    Feature values must be finite.
    """
    scores = dict.fromkeys(features, 0.0)
    sizes = ClassSizes.of(df, label)
    # A class with only one row is excluded, and with a single class every score is zero.
    if features and sizes.minority > 1:
        total = sizes.minority + sizes.majority
        counts = {
            sizes.minority_label: sizes.minority,
            not sizes.minority_label: sizes.majority,
        }
        class_term = digamma("total") + digamma("k") - digamma("class_size")
        sums_df = (
            _with_psi_m(
                _compute_mi_terms(
                    _count_by_feature_value(df, features, label, total), counts
                ),
                seed,
            )
            .groupBy("feature", "label")
            .agg(
                F.expr("sum(weight) AS members"), F.expr("sum(weight * psi_m) AS psi_m")
            )
            .selectExpr(
                "*",
                f"{total}L AS total",
                f"if(label, {counts[True]}L, {counts[False]}L) AS class_size",
                f"least({radii.NUM_NEIGHBOURS}, class_size - 1) AS k",
            )
            .groupBy("feature")
            .agg(F.sum(F.col("members") * class_term - F.col("psi_m")))
        )
        for feature_index, term_sum in sums_df.collect():
            scores[features[feature_index]] = max(
                0.0, round(term_sum / total, _DECIMALS)
            )
    return dict(sorted(scores.items(), key=lambda item: (-item[1], item[0])))


def _count_by_feature_value(
    df: DataFrame, features: Sequence[str], label: str, total: int
) -> DataFrame:
    """Count rows (`size`) and `positives` per feature and value, range-partitioned on both.

    Spark resamples the range boundaries for every job, so the checkpoint is needed to pin them.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(total * len(features) / _CELLS_PER_RANGE), parallelism
    )
    values = F.posexplode(F.array(*features).cast("array<double>")).alias(
        "feature", "value"
    )
    return checkpoint(
        df.select(F.col(label).alias("label"), values)
        .groupBy("feature", "value")
        .agg(F.expr("count(*) AS size"), F.expr("count_if(label) AS positives"))
        .repartitionByRange(num_partitions, "feature", "value")
    )


def _collect_boundary_cells(cells_df: DataFrame) -> dict[int, np.ndarray]:
    """Collect each feature's partition boundary cells, at most 28 per partition."""

    def extract_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for feature, cells in radii.cells_by_feature(batches):
            boundary = radii.get_boundary_cells(cells).tobytes()
            yield pa.record_batch({"feature": [feature], "border": [boundary]})

    boundaries = defaultdict(list)
    for feature, boundary in cells_df.mapInArrow(
        extract_boundaries, "feature long, border binary"
    ).collect():
        boundaries[feature].append(np.frombuffer(boundary, radii.CELL_DTYPE))
    return {
        feature: radii.concat_boundaries(parts) for feature, parts in boundaries.items()
    }


def _compute_mi_terms(cells_df: DataFrame, class_counts: dict[bool, int]) -> DataFrame:
    """Run `radii.compute_digamma_terms` on every partition, for both classes."""
    boundaries = _collect_boundary_cells(cells_df)

    def compute_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for feature, cells in radii.cells_by_feature(batches):
            for label, class_size in class_counts.items():
                k = min(radii.NUM_NEIGHBOURS, class_size - 1)
                yield from radii.compute_digamma_terms(
                    feature, cells, boundaries[feature], label, k
                ).to_batches()

    return cells_df.mapInArrow(compute_terms, radii.TERMS_SCHEMA)


def _with_psi_m(terms_df: DataFrame, seed: int) -> DataFrame:
    """Add `psi_m`, sampling how many `others` precede the k-th same-class neighbour in its cell."""
    # Rows in that cell are in random order. `passed` samples the fraction that precedes the target
    # neighbour: the `rank`-th order statistic of `mates` uniform variates.
    remaining = F.lit(1.0)
    for step in range(radii.NUM_NEIGHBOURS):
        draw = uniform(seed, f"ties-{step}", "through", "label")
        remaining *= F.pow(draw, F.expr(f"if({step} < rank, 1 / (mates - {step}), 0)"))
    # The number of other-class rows in that fraction is binomial. `bend` is the second-order
    # correction to psi for its variance, which is scaled by psi''/2.
    expected_df = terms_df.withColumn("passed", 1 - remaining).selectExpr(
        "*",
        "nearer + others * passed AS m",
        "others * passed * (1 - passed) / (2 * pow(m - 0.5, 2)) AS bend",
    )
    return expected_df.withColumn("psi_m", digamma("m") - F.col("bend"))
