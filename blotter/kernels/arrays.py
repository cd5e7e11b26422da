"""Conversions between Arrow list columns and NumPy arrays."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix with one row per non-null list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.drop_null().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    )


def to_list_array(
    parent_indices: np.ndarray, values: pa.Array, length: int
) -> pa.ListArray:
    """Group `values` into `length` lists by `parent_indices`, which must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(length + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
