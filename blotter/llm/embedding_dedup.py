"""Near-duplicate detection for embeddings, using collision counting over random projections.

Similar vectors stay close in almost every one-dimensional projection. Vectors are sorted along many
projections, with a window centred on each vector in each one. A pair's cosine similarity is only
computed if one vector falls into enough of the other's windows. See Huang et al., "Query-Aware
Locality-Sensitive Hashing for Approximate Nearest Neighbor Search", 2015.

Each window holds a fixed fraction of all vectors, so counting over the whole table would be
quadratic. Additional projections therefore partition the table into cells of bounded size, in
several layouts, and collisions are counted within each cell. The target recall covers both steps.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cluster import broadcast_if_small
from blotter.errors import ConfigurationError
from blotter.llm.components import connected_components, relabel
from blotter.llm.frames import salted_join, settle, with_kernel_columns
from blotter.llm.kernels.collisions import Search, compute_cells, find_tile_links

_IS_VALID_VECTOR = (
    "nvl(id IS NOT NULL AND exists(vector, x -> x <> 0)"
    " AND forall(vector, x -> abs(x) < double('Infinity')), false)"
)
# A 128-bit join key that matches rows to their duplicates without shuffling the vectors again.
_DIGEST_EXPR = "array(xxhash64(vector), xxhash64(1, vector)) AS digest"
_CELL_KEY = ["dimension", "layout", "cell"]
# Each layout shuffles all vectors once, so this bounds the search's disk usage.
_LAYOUTS_PER_PASS = 3


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    projections: int = 32,
    cell_rows: int = 2048,
    key: str = "vec_id",
    vector: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Return each row's key, `n_links`, `component_id` (the smallest connected key) and `kept`.

    Two rows are linked only if their double-precision cosine similarity is at least `threshold`.
    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. Identical vectors are searched once and are always linked to each other, as
    are duplicate rows.

    Rows with a null key are never linked, nor are vectors that are null, empty, all zeros, or
    contain a null or non-finite element. Vectors of different dimensions are never linked to each
    other. Other columns are ignored. Empty input gives empty output.
    """
    if not (
        0 < threshold <= 1
        and 0 < recall < 1
        and 0 < projections <= 1000
        and cell_rows > 0
    ):
        raise ConfigurationError(
            "threshold, recall, projections or cell_rows is out of range"
        )
    rows = embeddings.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    unique_vectors = settle(
        rows.filter(_IS_VALID_VECTOR)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    num_splits = math.ceil(math.log2(max(unique_vectors.count() / cell_rows, 1)))
    search = Search.calibrated(threshold, recall, projections, num_splits, seed)
    links = _search_cells(unique_vectors, search, 2 * cell_rows)
    components = connected_components(links.selectExpr("id AS a", "root AS b"))
    degrees = links.groupBy(F.col("id").alias("first")).agg(
        F.sum("links").alias("links")
    )

    representatives = unique_vectors.selectExpr(
        _DIGEST_EXPR, "copies", "id AS first", "id AS component"
    )
    duplicates = representatives.join(degrees, "first", "left").filter(
        "copies > 1 OR links > 0"
    )
    assignments = settle(relabel(duplicates, "component", components))
    digests = rows.filter(_IS_VALID_VECTOR).selectExpr("id", _DIGEST_EXPR)
    labelled = salted_join(digests, assignments, ["digest"], "copies", "id", "left")
    component = F.coalesce("component", "id")
    return labelled.unionByName(
        rows.filter(f"NOT {_IS_VALID_VECTOR}"), allowMissingColumns=True
    ).select(
        F.col("id").alias(key),
        F.expr("nvl(copies - 1, 0) + nvl(links, 0) AS n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _search_cells(
    unique_vectors: DataFrame, search: Search, block_rows: int
) -> DataFrame:
    """Find links in each cell. Oversized cells are split into blocks; a tile spans one or two."""
    layouts = range(search.layouts)
    cell_sizes = (
        _assign_cells(unique_vectors, search, layouts).groupBy(*_CELL_KEY).count()
    )
    block_counts = cell_sizes.select(
        *_CELL_KEY, F.ceil(F.col("count") / block_rows).alias("blocks")
    )
    oversized_cells = broadcast_if_small(block_counts.filter("blocks > 1"))

    def search_tile(tile_key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, layout, _, low, high = (value.as_py() for value in tile_key)
        return find_tile_links(tile, layout, (low, high), search)

    def run_pass(start: int) -> DataFrame:
        return settle(
            _assign_cells(
                unique_vectors, search, layouts[start : start + _LAYOUTS_PER_PASS]
            )
            .join(oversized_cells, _CELL_KEY, "left")
            .fillna({"blocks": 1})
            .withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
            .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .drop("blocks", "other")
            .groupBy(*_CELL_KEY, "low", "high")
            .applyInArrow(search_tile, "id long, links long, root long")
        )

    return reduce(DataFrame.union, map(run_pass, layouts[::_LAYOUTS_PER_PASS]))


def _assign_cells(
    unique_vectors: DataFrame, search: Search, layouts: range
) -> DataFrame:
    """Return one row per vector and `layout`, with the vector's `dimension` and assigned `cell`."""

    def compute_cell_ids(vectors: pa.Array) -> list[pa.Array]:
        return [compute_cells(vectors, search, layouts)]

    return (
        with_kernel_columns(
            unique_vectors,
            "vector",
            compute_cell_ids,
            "cells array<long>",
            keep_source=True,
        )
        .selectExpr(*unique_vectors.columns, "posexplode(cells) AS (layout, cell)")
        .withColumns(
            {"dimension": F.size("vector"), "layout": F.col("layout") + layouts.start}
        )
    )
