"""Rebalance a training set by oversampling the minority class and undersampling the majority.

Oversampling uses SMOTE (Chawla et al., "Synthetic Minority Over-sampling Technique", 2002).
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cluster import checkpoint
from blotter.columns import LABEL, ROW_ID
from blotter.functions.draws import random_below, random_long, uniform
from blotter.functions.sql_text import quoted
from blotter.kernels.kdtree import NeighbourQuery
from blotter.operators.neighbours import NEIGHBOURS_COL, with_neighbours
from blotter.operators.ordering import with_row_number
from blotter.operators.sampling import ClassSizes, to_exact_fraction, undersample
from blotter.operators.validation import require_complete
from blotter.settings import DEFAULTS, FeatureSettings

# Approximate search prunes regions farther away than this fraction of the current best distance.
APPROXIMATE_REACH = 0.7


def with_nearest_neighbours(
    df: DataFrame,
    features: Sequence[str],
    neighbour_cols: Sequence[str],
    k: int,
    reach: float = 1.0,
    query_ids_df: DataFrame | None = None,
) -> DataFrame:
    """Add `neighbours`, the `k` nearest other rows. Duplicates count as neighbours at distance 0.

    If `query_ids_df` is given, only rows with those IDs are returned, but all rows remain candidate
    neighbours. The first of `neighbour_cols` is the ID column.
    """
    query_df = (
        df
        if query_ids_df is None
        else df.join(query_ids_df, neighbour_cols[0], "left_semi")
    )
    knn_df = with_neighbours(
        query_df, df, features, neighbour_cols, NeighbourQuery(k + 1, reach=reach)
    )
    without_self = F.filter(
        NEIGHBOURS_COL,
        lambda neighbour: neighbour[neighbour_cols[0]] != F.col(neighbour_cols[0]),
    )
    return knn_df.withColumn(NEIGHBOURS_COL, F.slice(without_self, 1, k))


def find_minority_neighbours(
    df: DataFrame,
    features: Sequence[str],
    k: int = DEFAULTS.smote_neighbours,
    reach: float = 1.0,
    label: str = LABEL,
) -> DataFrame:
    """Return one row per minority row and neighbour, with the neighbour's rank, ID and distance."""
    minority_df = df.filter(F.col(label) == ClassSizes.of(df, label).minority_label)
    minority_df = checkpoint(minority_df.select(ROW_ID, *features).hint("rebalance"))
    return (
        with_nearest_neighbours(minority_df, features, [ROW_ID], k, reach)
        .selectExpr(ROW_ID, f"posexplode({NEIGHBOURS_COL}) AS (position, neighbour)")
        .selectExpr(
            ROW_ID,
            "position + 1 AS neighbour_rank",
            f"neighbour.{ROW_ID} AS neighbour_id",
            "sqrt(neighbour.squared) AS distance",
        )
    )


def count_required_synthetic_rows(
    sizes: ClassSizes, settings: FeatureSettings = DEFAULTS
) -> int:
    """Return the number of synthetic rows needed to reach the oversampling ratio.

    Return 0 if the minority class is too small for each row to have `smote_neighbours` neighbours.
    """
    if sizes.minority <= settings.smote_neighbours:
        return 0
    return max(
        0,
        math.floor(sizes.majority * to_exact_fraction(settings.oversample_ratio))
        - sizes.minority,
    )


def smote(
    df: DataFrame,
    features: Sequence[str],
    settings: FeatureSettings = DEFAULTS,
    label: str = LABEL,
    sizes: ClassSizes | None = None,
) -> DataFrame:
    """Generate synthetic minority rows with a new `row_id`, `base_id`, `neighbour_id` and `gap`.

    Each row is interpolated as `base + gap * (neighbour - base)`. The base is sampled from the
    minority class, the neighbour from the base's nearest neighbours, and the gap from U(0, 1).
    """
    sizes = sizes or ClassSizes.of(df, label)
    seed = settings.balance_seed
    k = settings.smote_neighbours
    num_synthetic = count_required_synthetic_rows(sizes, settings)
    minority_df = df.filter(
        (F.col(label) == sizes.minority_label) & F.lit(num_synthetic > 0)
    )
    minority_df = with_row_number(
        minority_df.select(ROW_ID, *features), "number", ROW_ID
    )
    feature_array = F.array(*features).cast("array<double>")

    samples_df = df.sparkSession.range(num_synthetic).select(
        random_long(seed, "synthetic", "id").alias(ROW_ID),
        (random_below(max(sizes.minority, 1), seed, "base", "id") + 1).alias("number"),
        random_below(k, seed, "neighbour", "id").cast("int").alias("choice"),
        uniform(seed, "gap", "id").alias("gap"),
    )
    query_ids_df = samples_df.select("number").distinct()
    knn_df = with_nearest_neighbours(
        minority_df, features, ["number", ROW_ID], k, settings.smote_reach, query_ids_df
    )
    bases_df = knn_df.select(
        "number",
        F.col(ROW_ID).alias("base_id"),
        feature_array.alias("base"),
        NEIGHBOURS_COL,
    )
    # Duplicate rows all share the same few neighbours, which would skew the join. At distance 0 the
    # features are identical, so use the base's own row number as the join key to avoid hot keys.
    pairs_df = samples_df.join(bases_df, "number").selectExpr(
        "*",
        f"{NEIGHBOURS_COL}[choice] AS neighbour",
        "if(neighbour.squared = 0, number, neighbour.number) AS lookup",
    )
    neighbour_features_df = minority_df.select(
        F.col("number").alias("lookup"), feature_array.alias("partner")
    )
    return pairs_df.join(neighbour_features_df, "lookup").selectExpr(
        ROW_ID,
        "base_id",
        f"neighbour.{ROW_ID} AS neighbour_id",
        "gap",
        *[
            f"base[{i}] + gap * (partner[{i}] - base[{i}]) AS {quoted(name)}"
            for i, name in enumerate(features)
        ],
        f"{sizes.minority_label} AS {quoted(label)}",
    )


def balance(
    train: DataFrame,
    features: Sequence[str],
    settings: FeatureSettings = DEFAULTS,
    label: str = LABEL,
) -> DataFrame:
    """Oversample, then undersample. Each step is a no-op if its target ratio is already met.

    Adds a `synthetic` flag, plus `base_id` and `neighbour_id` for synthetic rows. In those rows,
    input columns other than `row_id`, the features and the label are null.
    """
    require_complete(train, features, label)
    sizes = ClassSizes.of(train, label)
    oversampled_sizes = replace(
        sizes, minority=sizes.minority + count_required_synthetic_rows(sizes, settings)
    )
    real_df = undersample(
        train,
        settings.undersample_ratio,
        settings.balance_seed,
        label,
        sizes=oversampled_sizes,
    )
    synthetic_df = smote(train, features, settings, label, sizes).drop("gap")
    return (
        real_df.filter("kept")
        .drop("kept")
        .unionByName(synthetic_df, allowMissingColumns=True)
        .withColumn("synthetic", F.isnotnull("base_id"))
    )
