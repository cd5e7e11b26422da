"""Exact k-nearest-neighbour join that avoids a cross join.

If the points fit within the broadcast threshold, they are sent to every task and the queries are
not shuffled. Otherwise the join is spatially partitioned:

1. A k-d tree built on a sample of the points splits the space into cells of similar point counts.
2. Each query searches its own cell. The k-th distance found there bounds its search radius.
3. Only queries whose radius overlaps other cells search those too, and the results are merged.

Skew cannot overload a task. Among identical points only the k with the smallest ids can ever be
selected, so the rest are dropped, and the queries in a hot cell are salted across several tasks.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from blotter.cluster import get_broadcast_threshold, checkpoint
from blotter.functions.draws import uniform
from blotter.functions.numeric import all_finite
from blotter.kernels.arrays import to_list_array, to_matrix
from blotter.kernels.kdtree import KdTree, PointIndex, NeighbourQuery

NEIGHBOURS_COL = "neighbours"

_MIN_CELL_POINTS = 256
_TARGET_CELL_POINTS = 50_000
# Caps the size of the sample, the tree and every table with one row per cell.
_MAX_CELLS = 8_192
_SAMPLE_PER_CELL = 48
_POINTS_PER_TASK = 1_000_000
_QUERIES_PER_TASK = 200_000


def with_neighbours(
    queries: DataFrame,
    points: DataFrame,
    coordinate_cols: Sequence[str],
    payload_cols: Sequence[str],
    spec: NeighbourQuery,
) -> DataFrame:
    """Add a `neighbours` array of each query's nearest points by Euclidean distance.

    Both inputs must have `coordinate_cols`. Each neighbour is a struct of the `squared` distance
    and the point's `payload_cols`, the first of which must be its unique id. The array is sorted
    by distance, then id. Points with non-finite coordinates are ignored, and queries with
    non-finite coordinates get an empty array.
    """
    points = points.filter(all_finite(coordinate_cols))
    if not spec.keep_ties:
        row_num = F.row_number().over(
            Window.partitionBy(*coordinate_cols).orderBy(payload_cols[0])
        )
        points = points.withColumn("_copy", row_num).filter(
            F.col("_copy") <= spec.count
        )
    points = checkpoint(
        points.select(*payload_cols, _to_vector(coordinate_cols).alias("vector"))
    )
    point_bytes = F.octet_length(F.to_json(F.struct(*payload_cols))) + 8 * len(
        coordinate_cols
    )
    num_points, total_bytes = points.agg(F.count("*"), F.sum(point_bytes)).first()

    fields = [StructField(name, points.schema[name].dataType) for name in payload_cols]
    result_type = ArrayType(StructType([StructField("squared", DoubleType()), *fields]))
    if num_points == 0:
        return queries.withColumn(NEIGHBOURS_COL, F.array().cast(result_type))
    if total_bytes > get_broadcast_threshold(points.sparkSession):
        return _RegionJoin(points, num_points, coordinate_cols, spec, result_type).join(
            queries
        )

    index = PointIndex(points.toArrow(), len(coordinate_cols), spec)

    @F.arrow_udf(result_type)
    def search(vectors: pa.Array) -> pa.Array:
        return index.search(vectors)[0]

    return queries.withColumn(NEIGHBOURS_COL, search(_to_vector(coordinate_cols)))


def _to_vector(coordinate_cols: Sequence[str]) -> Column:
    return F.when(
        all_finite(coordinate_cols), F.array(*coordinate_cols).cast("array<double>")
    )


class _RegionJoin:
    """Spatially partitioned kNN join. Cells too large for one task are split into equal slices."""

    def __init__(
        self,
        points: DataFrame,
        num_points: int,
        coordinate_cols: Sequence[str],
        spec: NeighbourQuery,
        result_type: ArrayType,
    ) -> None:
        self._coordinates = coordinate_cols
        self._wanted = spec
        self._found = StructField(NEIGHBOURS_COL, result_type)

        parallelism = points.sparkSession.sparkContext.defaultParallelism
        cell_size = min(
            max(num_points / (2 * parallelism), _MIN_CELL_POINTS), _TARGET_CELL_POINTS
        )
        num_cells = min(math.ceil(num_points / cell_size), _MAX_CELLS)
        self._slices = math.ceil(num_points / num_cells / _POINTS_PER_TASK)

        id_col = points.columns[0]
        sample = points.filter(
            uniform(0, "cells", id_col) < num_cells * _SAMPLE_PER_CELL / num_points
        )
        vectors = sample.select(id_col, "vector").toArrow().sort_by(id_col)["vector"]
        self._tree = KdTree(
            to_matrix(vectors, len(coordinate_cols)),
            spec.count,
            _SAMPLE_PER_CELL,
            tight=False,
        )
        self._points = checkpoint(self._place(points, id_col))

    def join(self, queries: DataFrame) -> DataFrame:
        """Return `queries` with the `neighbours` column added."""
        indexed_df = queries.select(
            F.monotonically_increasing_id().alias("query"),
            F.struct("*").alias("row"),
            _to_vector(self._coordinates).alias("vector"),
        )
        # The checkpoint also pins the query ids, which could change on recomputation.
        assigned_df = checkpoint(self._place(indexed_df, "query"))
        local_df = checkpoint(
            self._search_own_cell(assigned_df.filter("vector IS NOT NULL"))
        )

        needs_remote_search = F.array_size("cells") * self._slices > 1
        remote_df = self._search_other_cells(local_df.filter(needs_remote_search))
        merged_df = (
            local_df.filter(needs_remote_search)
            .join(remote_df.withColumnRenamed(NEIGHBOURS_COL, "farther"), "query")
            .withColumn(
                NEIGHBOURS_COL, F.sort_array(F.concat(NEIGHBOURS_COL, "farther"))
            )
            .select("row", self._best_of_sorted().alias(NEIGHBOURS_COL))
        )
        local_only_df = local_df.filter(~needs_remote_search).select(
            "row", NEIGHBOURS_COL
        )
        empty_array = F.array().cast(self._found.dataType)
        invalid_df = assigned_df.filter("vector IS NULL").select("row", empty_array)
        return (
            local_only_df.union(merged_df)
            .union(invalid_df)
            .select("row.*", NEIGHBOURS_COL)
        )

    def _place(self, df: DataFrame, key: str) -> DataFrame:
        tree = self._tree
        num_dims = len(self._coordinates)

        @F.arrow_udf(LongType())
        def find_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(tree.leaf_of(to_matrix(vectors, num_dims)))

        zero_vector = F.array_repeat(F.lit(0.0), num_dims)
        return df.withColumns(
            {
                "cell": find_cell(F.coalesce("vector", zero_vector)),
                "slice": F.pmod(F.xxhash64(key), F.lit(self._slices)),
            }
        )

    def _search_own_cell(self, assigned_df: DataFrame) -> DataFrame:
        """Add each query's same-cell neighbours, its distance `limit` and the `cells` within it."""
        tree = self._tree
        num_dims = len(self._coordinates)
        spec = self._wanted

        def search(queries: pa.Table, points: pa.Table) -> pa.Table:
            neighbours, limits = PointIndex(points, num_dims, spec).search(
                queries["vector"]
            )
            vectors = to_matrix(queries["vector"], num_dims)
            row_ids, cells = tree.leaves_within(vectors, limits * spec.reach**2)
            order = np.argsort(row_ids, kind="stable")
            return (
                queries.append_column(NEIGHBOURS_COL, neighbours)
                .append_column("limit", pa.array(limits))
                .append_column(
                    "cells",
                    to_list_array(row_ids[order], pa.array(cells[order]), len(vectors)),
                )
            )

        new_fields = [
            self._found,
            *StructType.fromDDL("limit double, cells array<bigint>"),
        ]
        return self._meet(
            assigned_df, search, StructType([*assigned_df.schema, *new_fields])
        )

    def _search_other_cells(self, local_df: DataFrame) -> DataFrame:
        """Find neighbours within each query's limit in the cells and slices not yet searched."""
        num_dims = len(self._coordinates)
        spec = self._wanted

        def search(queries: pa.Table, points: pa.Table) -> pa.Table:
            index = PointIndex(points, num_dims, spec)
            neighbours, _ = index.search(queries["vector"], queries["limit"].to_numpy())
            return pa.table({"query": queries["query"], NEIGHBOURS_COL: neighbours})

        probes = (
            local_df.selectExpr("*", "explode(cells) AS other_cell")
            .selectExpr(
                "*", f"explode(sequence(0L, {self._slices - 1})) AS other_slice"
            )
            .filter("other_cell != cell OR other_slice != slice")
            .selectExpr(
                "query", "vector", "limit", "other_cell AS cell", "other_slice AS slice"
            )
        )
        matches = self._meet(
            probes, search, StructType([probes.schema["query"], self._found])
        )
        return matches.groupBy("query").agg(
            F.flatten(F.collect_list(NEIGHBOURS_COL)).alias(NEIGHBOURS_COL)
        )

    def _meet(
        self,
        probes: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup queries and points by cell and apply `search_fn` to each group.

        Queries in hot cells are salted across shards, with the points replicated to each shard.
        """
        num_shards = F.ceil(F.count("*") / (_QUERIES_PER_TASK * self._slices))
        shards_df = F.broadcast(
            checkpoint(probes.groupBy("cell").agg(num_shards.alias("shards")))
        )
        salted_queries = probes.join(shards_df, "cell").selectExpr(
            *probes.columns, "pmod(xxhash64(query, cell), shards) AS shard"
        )
        replicated_points = self._points.join(shards_df, "cell").select(
            *self._points.columns, F.expr("explode(sequence(0L, shards - 1)) AS shard")
        )
        group_keys = ["cell", "slice", "shard"]

        def search_group(queries: pa.Table, points: pa.Table) -> pa.Table:
            return search_fn(
                queries.drop_columns("shard"), points.drop_columns(group_keys)
            )

        cogrouped = salted_queries.groupBy(group_keys).cogroup(
            replicated_points.groupBy(group_keys)
        )
        return cogrouped.applyInArrow(search_group, schema)

    def _best_of_sorted(self) -> Column:
        k = self._wanted.count
        if not self._wanted.keep_ties:
            return F.slice(NEIGHBOURS_COL, 1, k)
        kth_squared = F.coalesce(F.get(NEIGHBOURS_COL, k - 1).squared, F.lit(math.inf))
        return F.filter(
            NEIGHBOURS_COL, lambda neighbour: neighbour.squared <= kth_squared
        )
