"""Helpers for slicing Arrow batches and converting their columns to and from flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_SIZE = 2**21


def iter_slices(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about `SLICE_SIZE` bytes or list items in `column`.

    Kernels allocate many times their input size, so a task's memory is bounded by the slice size
    and the longest row.
    """
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if hasattr(values, "flatten") else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(run_start_mask(cumulative_sizes // SLICE_SIZE))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting one slice at a time."""
    for batch in iter_slices(batches, column):
        yield from zip(*(values.to_pylist() for values in batch.columns), strict=True)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer tuples into record batches of about `SLICE_SIZE` bytes."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(
            len(value) if isinstance(value, str | bytes) else 8 for value in row
        )
        if size >= SLICE_SIZE:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's bytes and value offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of `values`, split at `offsets`."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column built by `pack` into one flat array of `dtype`."""
    return flatten_bytes(packed)[0].view(dtype)


def pack_by_group(
    group_column: str, group_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack each group's values into a single row to reduce per-row shuffle overhead."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    group_ids = group_ids[order]
    starts = np.flatnonzero(run_start_mask(group_ids))
    offsets = np.append(starts, len(group_ids))
    packed = {name: pack(values[order], offsets) for name, values in columns.items()}
    return pa.record_batch({group_column: group_ids[starts].astype(np.int32), **packed})


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from `values`, split at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices `start` to `start + length - 1` of every span."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a new run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
