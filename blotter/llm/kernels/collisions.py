"""Random projections and collision counting to find similar pairs among a few thousand vectors."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.kernels.batches import to_list_array

# Half-width of a collision window, as a multiple of the maximum distance between linked vectors.
_HALF_WINDOW = 1.6
_QUERY_BATCH_SIZE = 64
_MAX_BATCH_ELEMENTS = 2**20


class Search(NamedTuple):
    """Similarity search parameters, which `calibrated` derives from a target recall."""

    threshold: float
    projections: int
    half_window: float
    least_collisions: int
    layouts: int
    cuts: int
    seed: int

    @classmethod
    def calibrated(
        cls, threshold: float, recall: float, projections: int, cuts: int, seed: int
    ) -> "Search":
        """Return parameters that find a pair exactly at the threshold with probability >= `recall`.

        The false negative budget is split evenly between pairs that never share a cell and pairs
        with too few collisions. A pair's collision count is binomial for any data and dimension.
        """
        miss_budget = (1 - recall) / 2
        collision_prob = math.erf(_HALF_WINDOW / math.sqrt(2))
        binomial_pmf = [
            math.comb(projections, count)
            * collision_prob**count
            * (1 - collision_prob) ** (projections - count)
            for count in range(projections + 1)
        ]
        min_collisions = int(
            np.searchsorted(np.cumsum(binomial_pmf), miss_budget, "right")
        )
        same_cell_prob = (1 - math.acos(threshold) / math.pi) ** cuts
        layouts = (
            math.ceil(math.log(miss_budget) / math.log1p(-same_cell_prob))
            if same_cell_prob < 1
            else 1
        )
        half_window = _HALF_WINDOW * max(math.sqrt(2 - 2 * threshold), 1e-6)
        return cls(
            threshold, projections, half_window, min_collisions, layouts, cuts, seed
        )

    def positions(self, vectors: np.ndarray) -> np.ndarray:
        """Project the vectors onto the random directions used for collision counting."""
        return vectors @ self._directions(1, vectors.shape[1], self.projections)

    def cells(self, vectors: np.ndarray, layouts: range) -> np.ndarray:
        """Return each vector's cell (LSH bucket) per layout: the signs of `cuts` projections."""
        directions = self._directions(0, vectors.shape[1], self.layouts * self.cuts)
        sign_bits = (
            vectors
            @ directions[:, layouts.start * self.cuts : layouts.stop * self.cuts]
            > 0
        )
        return sign_bits.reshape(len(vectors), len(layouts), self.cuts) @ (
            1 << np.arange(self.cuts)
        )

    def _directions(self, stream_id: int, dimension: int, count: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed % 2**64, stream_id])
        return rng.standard_normal((dimension, count))


def compute_cells(vectors: pa.Array, search: Search, layouts: range) -> pa.ListArray:
    """Apply `Search.cells` to a column of vectors whose dimensions may differ."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    cells = np.zeros((len(vectors), len(layouts)), np.int64)
    for dimension in np.unique(dimensions):
        mask = dimensions == dimension
        cells[mask] = search.cells(_to_scaled_matrix(vectors.filter(mask)), layouts)
    return to_list_array(cells.ravel(), np.arange(len(vectors) + 1) * len(layouts))


def find_tile_links(
    tile: pa.Table, layout: int, blocks: tuple[int, int], search: Search
) -> pa.Table:
    """Find the links (similar pairs) between two blocks of one cell, or within one block.

    Pairs are aggregated inside the task. The result has one row per linked vector: its `id`, its
    number of `links`, with each neighbour weighted by its `copies`, and its union-find `root`.
    """
    ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("id", "copies", "block")
    )
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    positions = search.positions(vectors / norms[:, None])
    earlier_cells = search.cells(vectors, range(layout))
    queries, targets = (np.flatnonzero(block_ids == block_id) for block_id in blocks)

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    batch_size = max(_MAX_BATCH_ELEMENTS // vectors.shape[1], 1)
    candidates = _find_collisions(
        positions[queries], positions[targets], search, len(set(blocks))
    )
    for rows, columns in candidates:
        for start in range(0, len(rows), batch_size):
            a = queries[rows[start : start + batch_size]]
            b = targets[columns[start : start + batch_size]]
            # Deduplicate across layouts: count a pair only in the first one where it shares a cell.
            is_new = (earlier_cells[a] != earlier_cells[b]).all(axis=1)
            a, b = a[is_new], b[is_new]
            cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (
                norms[a] * norms[b]
            )
            a = a[cosines >= search.threshold]
            b = b[cosines >= search.threshold]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            _union_pairs(roots, a, b)
    is_linked = link_counts > 0
    return pa.table(
        {
            "id": ids[is_linked],
            "links": link_counts[is_linked],
            "root": ids[roots[is_linked]],
        }
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack same-dimension vectors as float64, each scaled by a power of two to avoid overflow."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_collisions(
    queries: np.ndarray, targets: np.ndarray, search: Search, num_blocks: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs whose target falls in enough of the windows centred on the query.

    In a sorted projection, a window is a range of ranks. Within one block, each pair appears once.
    """
    rank_dtype = np.min_scalar_type(len(targets))
    order = np.argsort(targets.T)
    ranks = np.ascontiguousarray(np.argsort(order), rank_dtype)
    lows, widths = np.empty((2, search.projections, len(queries)), rank_dtype)
    for projection, sorted_targets in enumerate(
        np.take_along_axis(targets.T, order, 1)
    ):
        low = np.searchsorted(
            sorted_targets, queries[:, projection] - search.half_window
        )
        high = np.searchsorted(
            sorted_targets, queries[:, projection] + search.half_window, "right"
        )
        lows[projection], widths[projection] = low, high - low

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        target_offset = start if num_blocks == 1 else 0
        shape = len(queries[batch]), len(targets) - target_offset
        collisions = np.zeros(shape, np.min_scalar_type(search.projections))
        for rank, low, width in zip(
            ranks, lows[:, batch, None], widths[:, batch, None], strict=True
        ):
            # Ranks are unsigned, so those below the window wrap around and fail the comparison.
            collisions += (rank[target_offset:] - low < width).view(np.uint8)
        rows, columns = np.divmod(
            np.flatnonzero(collisions >= search.least_collisions), shape[1]
        )
        mask = (rows < columns) | (num_blocks > 1)
        yield rows[mask] + start, columns[mask] + target_offset


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair in place, compressing paths so every entry of `roots` points at a root."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
