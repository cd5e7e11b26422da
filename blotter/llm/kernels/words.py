"""Vectorized word splitting and hashing that avoids allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from blotter.llm.kernels.batches import flatten_bytes, lengths_to_offsets, expand_spans

# The increment and the two multipliers of the SplitMix64 generator.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word spans and hashes for a batch of texts. Text `i` has words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash each word. A null text has no words."""
    data, text_offsets = flatten_bytes(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    hashes = _hash_spans(data, starts, ends - starts)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, text_offsets))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        block = uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix(block + remaining.astype(np.uint64) * HASH_INCREMENT)

    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    num_extra = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, num_extra)
    block_offsets = 8 * expand_spans(np.ones_like(num_extra), num_extra)
    block_hashes = hash_block(
        starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        block_hashes, lengths_to_offsets(num_extra)[:-1]
    )
    return hashes
