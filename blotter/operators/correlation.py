"""Pairwise Pearson correlation of features, computed in a single pass over the data."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.cluster import checkpoint
from blotter.kernels.arrays import to_matrix
from blotter.kernels.moments import pairwise_moments, merge_moments

_MOMENTS_SCHEMA = (
    "a int, b int, pairs bigint, products double, mean_a double, mean_b double,"
    " squares_a double, squares_b double, min_a double, min_b double, max_a double, max_b double"
)


def correlation_matrix(
    df: DataFrame, features: Sequence[str], by: str | None = None
) -> DataFrame:
    """Compute the Pearson correlation for each group and ordered pair of features.

    Only rows where both features are finite are used, and `pairs` holds their count. `correlation`
    is null if either feature is constant on those rows. Each partition is reduced to partial
    moments using matrix products, which Spark then merges around the overall means.
    """
    features_df = df.select(
        (F.col(by) if by else F.lit(0)).alias("group"),
        F.array(*features).cast("array<double>").alias("values"),
    )
    num_features = len(features)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_group = {}
        for batch in batches:
            values = to_matrix(batch["values"], num_features)
            groups = batch["group"].dictionary_encode(null_encoding="encode")
            for group_index, group in enumerate(groups.dictionary):
                moments = pairwise_moments(
                    values[np.asarray(groups.indices) == group_index]
                )
                moments_by_group[group] = (
                    merge_moments(moments_by_group[group], moments)
                    if group in moments_by_group
                    else moments
                )
        for group, moments in moments_by_group.items():
            yield pa.record_batch(
                {"group": pa.repeat(group, num_features * num_features), **moments}
            )

    schema = StructType(
        [features_df.schema["group"], *StructType.fromDDL(_MOMENTS_SCHEMA)]
    )
    partial_moments_df = checkpoint(
        features_df.mapInArrow(compute_partition_moments, schema).selectExpr(
            "struct(group, a, b) AS cell", "*"
        )
    )
    means_df = partial_moments_df.groupBy("cell").agg(
        F.expr("try_divide(sum(pairs * mean_a), sum(pairs)) AS centre_a"),
        F.expr("try_divide(sum(pairs * mean_b), sum(pairs)) AS centre_b"),
    )
    correlations_df = (
        partial_moments_df.join(means_df, "cell")
        .selectExpr("*", "mean_a - centre_a AS off_a", "mean_b - centre_b AS off_b")
        .groupBy("group", "a", "b")
        .agg(
            F.expr("sum(pairs) AS pairs"),
            F.expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b) AS both_vary"),
            F.expr(
                "try_divide(sum(products + pairs * (off_a * off_b)),"
                " sqrt(sum(squares_a + pairs * (off_a * off_a)))"
                " * sqrt(sum(squares_b + pairs * (off_b * off_b)))) AS r"
            ),
        )
    )
    feature_names = F.lit(list(features))
    return correlations_df.select(
        *([F.col("group").alias(by)] if by else []),
        F.get(feature_names, "a").alias("feature_a"),
        F.get(feature_names, "b").alias("feature_b"),
        "pairs",
        F.expr(
            "if(both_vary, if(a = b OR abs(r) > 1, signum(r), r), NULL) AS correlation"
        ),
    )
