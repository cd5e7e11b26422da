"""A k-d tree for spatial partitioning across tasks and nearest-neighbour search within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blotter.kernels.arrays import to_list_array, to_matrix

_LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class NeighbourQuery:
    """Parameters of a search for the `count` nearest neighbours, with ties broken by smaller id.

    `keep_ties` includes all points tied with the last neighbour. A `reach` below 1 makes the search
    approximate by pruning nodes beyond that fraction of the current search radius.
    """

    count: int
    keep_ties: bool = False
    reach: float = 1.0


class KdTree:
    """A k-d tree whose leaves hold from `min_leaf_size` to about `max_leaf_size` points.

    With `tight`, bounding boxes shrink to fit their points, which improves pruning. A tree built on
    a sample must not be tight, because points outside the sample may lie anywhere.
    """

    def __init__(
        self, points: np.ndarray, min_leaf_size: int, max_leaf_size: int, tight: bool
    ) -> None:
        unbounded = np.full(points.shape[1], np.inf)
        members = [np.arange(len(points))]
        lower = [-unbounded]
        upper = [unbounded]
        splits = []
        for node, indices in enumerate(members):
            node_points = points[indices]
            if tight:
                lower[node], upper[node] = node_points.min(axis=0), node_points.max(
                    axis=0
                )
            split = (
                _choose_split(node_points, min_leaf_size)
                if len(indices) > max_leaf_size
                else None
            )
            if split is None:
                splits.append((0, 0, 0.0))
                continue
            axis, threshold = split
            splits.append((len(members), axis, threshold))
            right_mask = node_points[:, axis] >= threshold
            axis_mask = np.arange(len(unbounded)) == axis
            members[node] = None
            members += [indices[~right_mask], indices[right_mask]]
            lower += [lower[node], np.where(axis_mask, threshold, lower[node])]
            upper += [np.where(axis_mask, threshold, upper[node]), upper[node]]
        self.members = members if tight else None
        # A node's children are at `_left` and `_left + 1`; `_left` is 0 for a leaf.
        self._left, self._axis, self._threshold = map(
            np.array, zip(*splits, strict=True)
        )
        self._lower = np.array(lower).T.copy()
        self._upper = np.array(upper).T.copy()

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each query point."""
        nodes = np.zeros(len(queries), dtype=np.int64)
        while len(rows := np.flatnonzero(self._left[nodes])):
            current = nodes[rows]
            nodes[rows] = self._left[current] + (
                queries[rows, self._axis[current]] >= self._threshold[current]
            )
        return nodes

    def leaves_within(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return paired query and leaf indices for bounding boxes within each query's radius."""
        rows = np.arange(len(queries))
        nodes = np.zeros(len(queries), dtype=np.int64)
        matches = [(rows[:0], nodes[:0])]
        while len(rows):
            sq_dists = np.zeros(len(rows))
            for axis_values, lower, upper in zip(
                queries.T, self._lower, self._upper, strict=True
            ):
                coords = axis_values[rows]
                sq_dists += np.square(
                    coords - np.minimum(np.maximum(coords, lower[nodes]), upper[nodes])
                )
            in_range = sq_dists <= sq_radii[rows]
            rows, nodes = rows[in_range], nodes[in_range]
            left = self._left[nodes]
            matches.append((rows[left == 0], nodes[left == 0]))
            rows, left = rows[left > 0], left[left > 0]
            rows = np.concatenate([rows, rows])
            nodes = np.concatenate([left, left + 1])
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


def _choose_split(points: np.ndarray, min_leaf_size: int) -> tuple[int, float] | None:
    """Return the highest-variance splittable axis and a threshold near its median, or None."""
    for axis in np.argsort(-points.var(axis=0), kind="stable"):
        values = np.sort(points[:, axis])
        candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
        candidates = candidates[
            (candidates >= min_leaf_size) & (candidates <= len(values) - min_leaf_size)
        ]
        if len(candidates):
            split_idx = candidates[np.argmin(np.abs(candidates - len(values) / 2))]
            midpoint = values[split_idx - 1] / 2 + values[split_idx] / 2
            return axis, (
                midpoint if midpoint > values[split_idx - 1] else values[split_idx]
            )
    return None


class PointIndex:
    """Nearest-neighbour index over a table with a leading id, a `vector` and any other columns."""

    def __init__(self, points: pa.Table, width: int, params: NeighbourQuery) -> None:
        points = points.sort_by(points.column_names[0])
        self._wanted = params
        self._carried = points.drop_columns("vector").combine_chunks()
        self._points = to_matrix(points["vector"], width)
        self._tree = KdTree(self._points, params.count, _LEAF_SIZE, tight=True)

    def search(
        self, vectors: pa.Array | pa.ChunkedArray, sq_radii: np.ndarray | None = None
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each vector's neighbours, nearest first, and the tightened squared search radii.

        Only points within `sq_radii` are returned, each as a struct of its `squared` distance and
        the point's columns. A null vector has no neighbours and no entry in the radii.
        """
        queries = to_matrix(vectors, self._points.shape[1])
        sq_radii = (
            np.full(len(queries), np.inf) if sq_radii is None else sq_radii.copy()
        )
        results = [
            (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))
        ]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            rows, point_idx, sq_dists = self._nearest(queries[batch], sq_radii[batch])
            results.append((rows + start, point_idx, sq_dists))
        rows, point_idx, sq_dists = map(np.concatenate, zip(*results, strict=True))
        neighbours = self._carried.take(point_idx).add_column(
            0, "squared", pa.array(sq_dists)
        )
        structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in neighbours.columns],
            neighbours.column_names,
        )
        parent_indices = np.flatnonzero(np.asarray(vectors.is_valid()))[rows]
        return to_list_array(parent_indices, structs, len(vectors)), sq_radii

    def _nearest(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Search each query's own leaf, then the other leaves within the resulting radius."""
        own_leaves = self._tree.leaf_of(queries)
        candidates = list(
            self._scan(queries, np.arange(len(queries)), own_leaves, sq_radii)
        )
        rows, leaves = self._tree.leaves_within(
            queries, sq_radii * self._wanted.reach**2
        )
        unvisited = leaves != own_leaves[rows]
        candidates += self._scan(queries, rows[unvisited], leaves[unvisited], sq_radii)
        rows, point_idx, sq_dists = map(np.concatenate, zip(*candidates, strict=True))

        order = np.flatnonzero(sq_dists <= sq_radii[rows])
        order = order[np.lexsort((point_idx[order], sq_dists[order], rows[order]))]
        rows = rows[order]
        point_idx = point_idx[order]
        sq_dists = sq_dists[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
        is_kth = rank == self._wanted.count
        sq_radii[rows[is_kth]] = sq_dists[is_kth]
        mask = (
            sq_dists <= sq_radii[rows]
            if self._wanted.keep_ties
            else rank <= self._wanted.count
        )
        return rows[mask], point_idx[mask], sq_dists[mask]

    def _scan(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        leaves: np.ndarray,
        sq_radii: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate neighbours from the given leaves, tightening `sq_radii` in place."""
        if not len(rows):
            return
        order = np.argsort(leaves, kind="stable")
        unique_leaves, starts = np.unique(leaves[order], return_index=True)
        kth = self._wanted.count - 1
        for leaf, query_idx in zip(
            unique_leaves, np.split(rows[order], starts[1:]), strict=True
        ):
            point_idx = self._tree.members[leaf]
            sq_dists = np.zeros((len(query_idx), len(point_idx)))
            # Sum axis by axis: a matrix product would make equal distances differ slightly.
            for query_coords, point_coords in zip(
                queries[query_idx].T, self._points[point_idx].T.copy(), strict=True
            ):
                difference = query_coords[:, None] - point_coords
                sq_dists += np.square(difference, out=difference)
            if len(point_idx) > kth:
                kth_sq_dists = np.partition(sq_dists, kth, axis=1)[:, kth]
                sq_radii[query_idx] = np.minimum(sq_radii[query_idx], kth_sq_dists)
            i, j = np.nonzero(sq_dists <= sq_radii[query_idx, None])
            yield query_idx[i], point_idx[j], sq_dists[i, j]
