"""Count rows within each row's k-th same-class neighbour radius, per range partition of a feature."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

NUM_NEIGHBOURS = 3

# Per class, only this many groups at each end of a partition can have a radius that crosses it.
_NEIGHBOURS_WITH_SELF = NUM_NEIGHBOURS + 1
_GROUP_BATCH_SIZE = 2**16

# `through` is the cumulative row count, including the cell itself. `due` flags, for the false and
# the true class, whether the task that holds the cell must compute that group's radius.
CELL_DTYPE = np.dtype(
    [
        ("value", "f8"),
        ("size", "i8"),
        ("same", "i8", 2),
        ("through", "i8"),
        ("due", "?", 2),
    ]
)
TERMS_SCHEMA = (
    "feature int, label boolean, weight long, nearer long, others long, rank long, mates long,"
    " through long"
)


def cells_by_feature(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each feature's sorted cells from rows of `feature`, `value`, `size` and `positives`."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches).select(
        ["feature", "value", "size", "positives"]
    )
    features, values, sizes, positives = (column.to_numpy() for column in table.columns)
    for feature in np.unique(features):
        indices = np.flatnonzero(features == feature)
        indices = indices[np.argsort(values[indices])]
        cells = np.zeros(len(indices), CELL_DTYPE)
        cells["value"], cells["size"], cells["due"] = (
            values[indices],
            sizes[indices],
            True,
        )
        cells["same"] = np.column_stack(
            [sizes[indices] - positives[indices], positives[indices]]
        )
        cells["through"] = np.cumsum(sizes[indices])
        yield int(feature), cells


def get_boundary_cells(cells: np.ndarray) -> np.ndarray:
    """Return the cells whose radius may extend into other partitions, plus their neighbours."""
    is_boundary = np.zeros(len(cells), bool)
    needs_radius = np.zeros((len(cells), 2), bool)
    depth = _NEIGHBOURS_WITH_SELF + NUM_NEIGHBOURS
    for label in (0, 1):
        groups = np.flatnonzero(cells["same"][:, label])
        is_boundary[groups[:depth]] = is_boundary[groups[-depth:]] = True
        needs_radius[groups[:_NEIGHBOURS_WITH_SELF], label] = needs_radius[
            groups[-_NEIGHBOURS_WITH_SELF:], label
        ] = True
    boundary = cells[is_boundary]
    boundary["due"] = needs_radius[is_boundary]
    return boundary


def concat_boundaries(boundaries: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate a feature's partition boundaries in order, making `through` a global count."""
    ordered = sorted(
        map(np.copy, boundaries), key=lambda boundary: boundary["value"][0]
    )
    offset = 0
    for boundary in ordered:
        boundary["through"] += offset
        offset = boundary["through"][-1]
    return np.concatenate(ordered)


def compute_digamma_terms(
    feature: int, cells: np.ndarray, boundaries: np.ndarray, label: bool, k: int
) -> pa.Table:
    """Return one partition's `weight` * psi(m) terms of the sum of psi(m) over a class's rows.

    m is `nearer` plus the number of other-class rows (`others`) that precede the k-th same-class
    neighbour within its cell. That neighbour has position `rank` among the cell's same-class rows
    (`mates`). A boundary group is counted by the partition containing the far end of its radius.
    """
    first, last = np.searchsorted(boundaries["value"], cells["value"][[0, -1]])
    all_cells = np.concatenate([boundaries[:first], cells, boundaries[last + 1 :]])
    local = slice(first, first + len(cells))
    all_cells["through"][local] += boundaries["through"][first] - cells["through"][0]
    values, sizes, cum_counts = (
        all_cells[name].copy() for name in ("value", "size", "through")
    )
    rows_before = np.append(cum_counts - sizes, cum_counts[-1])

    cell_indices = np.flatnonzero(all_cells["same"][:, int(label)])
    class_counts = all_cells["same"][cell_indices, int(label)]
    needs_radius = all_cells["due"][cell_indices, int(label)]
    at_boundary = np.isin(
        values[cell_indices], boundaries["value"][boundaries["due"][:, int(label)]]
    )
    zero_radius = (
        (class_counts > k) & (cell_indices >= local.start) & (cell_indices < local.stop)
    )
    row_counts = class_counts[zero_radius]
    fixed_terms = [
        (row_counts, np.full_like(row_counts, k)),
        (-row_counts, row_counts),
        (row_counts, sizes[cell_indices[zero_radius]]),
    ]
    tied_terms = []

    query_groups = np.flatnonzero(needs_radius & (class_counts <= k))
    for groups in np.array_split(
        query_groups, len(query_groups) // _GROUP_BATCH_SIZE + 1
    ):
        kth_groups, rank = _find_kth_neighbours(
            values, cell_indices, class_counts, groups, k
        )
        query_idx = cell_indices[groups]
        kth_idx = cell_indices[kth_groups]
        far_end = np.searchsorted(
            values, values[query_idx] - (values[kth_idx] - values[query_idx])
        )
        rows_before_near_end = np.where(
            kth_idx < query_idx, cum_counts[kth_idx], rows_before[kth_idx]
        )
        closer_counts = np.maximum(
            np.abs(rows_before[far_end] - rows_before_near_end) + rank - 1, k
        )
        ends_locally = (far_end >= local.start) & (
            np.minimum(far_end, len(values) - 1) < local.stop
        )
        is_counted = ends_locally | ~at_boundary[groups]
        other_counts = sizes[kth_idx] - class_counts[kth_groups]
        terms = np.stack(
            [
                class_counts[groups],
                closer_counts,
                other_counts,
                rank,
                class_counts[kth_groups],
                cum_counts[query_idx],
            ]
        )
        fixed_terms.append(terms[:2, is_counted & (other_counts == 0)])
        tied_terms.append(terms[:, is_counted & (other_counts > 0)])

    weights, closer_counts = np.hstack(fixed_terms)
    unique_counts, inverse = np.unique(closer_counts, return_inverse=True)
    summed_terms = np.zeros((6, len(unique_counts)), np.int64)
    np.add.at(summed_terms[0], inverse, weights)
    summed_terms[1] = unique_counts
    columns = np.ascontiguousarray(np.hstack([summed_terms, *tied_terms]))
    keys = np.full(columns.shape[1], feature, np.int32), np.full(
        columns.shape[1], label
    )
    return pa.table([*keys, *columns], names=TERMS_SCHEMA.split()[::2])


def _find_kth_neighbours(
    values: np.ndarray,
    cell_indices: np.ndarray,
    class_counts: np.ndarray,
    groups: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each k-th same-class neighbour's group and rank in it. Ties go to the lower value."""
    candidates = groups[:, None] + np.r_[-NUM_NEIGHBOURS:0, 1 : NUM_NEIGHBOURS + 1]
    clipped = np.clip(candidates, 0, len(cell_indices) - 1)
    distances = np.abs(
        values[cell_indices[clipped]] - values[cell_indices[groups], None]
    )
    # Give out-of-bounds candidates a NaN distance so that they sort last.
    order = np.argsort(
        np.where(candidates == clipped, distances, np.nan), axis=1, kind="stable"
    )
    nearest = np.take_along_axis(clipped, order[:, :NUM_NEIGHBOURS], axis=1)
    remaining = (k - class_counts[groups] + 1)[:, None] - np.cumsum(
        class_counts[nearest], axis=1
    )
    kth_idx = np.arange(len(groups)), np.argmax(remaining <= 0, axis=1)
    return nearest[kth_idx], remaining[kth_idx] + class_counts[nearest[kth_idx]]
