"""Per-partition sufficient statistics for pairwise correlations."""

import numpy as np

_PER_COLUMN_STATS = ("mean", "squares", "min", "max")


def pairwise_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute moments for each ordered column pair (`a`, `b`) over rows where both are finite."""
    is_finite = np.isfinite(values)
    sorted_values = np.sort(np.where(is_finite, values, np.inf), axis=0)
    # Centre on the median to avoid catastrophic cancellation in the sums of squares.
    median = sorted_values[is_finite.sum(axis=0) // 2, np.arange(values.shape[1])]
    median = np.where(is_finite.any(axis=0), median, 0.0)
    centred = np.where(is_finite, values - median, 0.0)
    indicator = is_finite.astype(float)

    counts = indicator.T @ indicator
    sums = centred.T @ indicator
    means = sums / np.maximum(counts, 1)
    sum_squares = np.square(centred).T @ indicator - sums * means
    cross_products = centred.T @ centred - sums * means.T
    min_input = np.where(is_finite, values, np.inf)
    max_input = np.where(is_finite, values, -np.inf)
    mins = np.column_stack(
        [min_input[mask].min(axis=0, initial=np.inf) for mask in is_finite.T]
    )
    maxs = np.column_stack(
        [max_input[mask].max(axis=0, initial=-np.inf) for mask in is_finite.T]
    )

    a, b = np.indices(counts.shape, dtype=np.int32)
    moments = {
        "a": a,
        "b": b,
        "pairs": counts.astype(np.int64),
        "products": cross_products,
    }
    column_stats = means + median[:, None], sum_squares, mins, maxs
    for name, stat in zip(_PER_COLUMN_STATS, column_stats, strict=True):
        moments |= {f"{name}_a": stat, f"{name}_b": stat.T}
    return {name: matrix.ravel() for name, matrix in moments.items()}


def merge_moments(
    left: dict[str, np.ndarray], right: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Merge the `pairwise_moments` results of two sets of rows."""
    merged = left | {"pairs": left["pairs"] + right["pairs"]}
    right_fraction = right["pairs"] / np.maximum(merged["pairs"], 1)
    weight = left["pairs"] * right_fraction
    deltas = []
    for side in "ab":
        mean_key, squares_key, min_key, max_key = (
            f"{name}_{side}" for name in _PER_COLUMN_STATS
        )
        deltas.append(right[mean_key] - left[mean_key])
        merged[mean_key] = left[mean_key] + right_fraction * deltas[-1]
        merged[squares_key] = (
            left[squares_key] + right[squares_key] + weight * (deltas[-1] * deltas[-1])
        )
        merged[min_key] = np.minimum(left[min_key], right[min_key])
        merged[max_key] = np.maximum(left[max_key], right[max_key])
    merged["products"] = (
        left["products"] + right["products"] + weight * (deltas[0] * deltas[1])
    )
    return merged
