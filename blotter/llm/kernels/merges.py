"""Vectorized byte-pair encoding (BPE) that merges many text pieces as rows of padded matrices."""

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.kernels.batches import (
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    expand_spans,
)
from blotter.llm.kernels.pieces import split_pieces
from blotter.llm.kernels.words import HASH_INCREMENT

# Sentinel for row padding and for the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max
_EMPTY_SLOT = np.iinfo(np.uint64).max
_BUCKET_WIDTHS = (2, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)


class Vocabulary(NamedTuple):
    """Tokens indexed by rank, and an open-addressing hash table from token pair to merged rank."""

    tokens: pa.Array
    byte_ranks: np.ndarray
    slot_pairs: np.ndarray
    slot_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary, indexing every split of a token into two tokens."""
        tokens = [None] * (max(ranks.values()) + 1)
        pairs = []
        merged_ranks = []
        for token, rank in ranks.items():
            tokens[rank] = token
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    pairs.append(ranks[token[:split]] << 32 | ranks[token[split:]])
                    merged_ranks.append(rank)
        capacity = 4 << len(pairs).bit_length()
        byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        table = np.full(capacity, _EMPTY_SLOT, np.uint64), np.full(
            capacity, _NO_RANK, np.int32
        )
        vocabulary = cls(pa.array(tokens, pa.binary()), byte_ranks, *table)

        pairs = np.array(pairs, np.uint64)
        merged_ranks = np.array(merged_ranks, np.int32)
        slots = vocabulary._home_slots(pairs)
        while len(pairs):
            is_empty = vocabulary.slot_pairs[slots] == _EMPTY_SLOT
            vocabulary.slot_pairs[slots[is_empty]] = pairs[is_empty]
            inserted = vocabulary.slot_pairs[slots] == pairs
            vocabulary.slot_ranks[slots[inserted]] = merged_ranks[inserted]
            pairs = pairs[~inserted]
            merged_ranks = merged_ranks[~inserted]
            slots = (slots[~inserted] + 1) % capacity
        return vocabulary

    def mergers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair's concatenation, or `_NO_RANK` if it is not a token."""
        pairs = (left.astype(np.uint64) << 32 | right.astype(np.uint64)).ravel()
        slots = self._home_slots(pairs)
        stored_pairs = self.slot_pairs[slots]
        pending = np.flatnonzero(
            (stored_pairs != pairs) & (stored_pairs != _EMPTY_SLOT)
        )
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.slot_pairs)
            stored_pairs = self.slot_pairs[slots[pending]]
            pending = pending[
                (stored_pairs != pairs[pending]) & (stored_pairs != _EMPTY_SLOT)
            ]
        return self.slot_ranks[slots].reshape(left.shape)

    def _home_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (
            (pairs * HASH_INCREMENT) >> (65 - len(self.slot_pairs).bit_length())
        ).view(np.int64)


def encode(texts: pa.Array, pattern: str, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text as token ids. Each distinct match of `pattern` is encoded only once."""
    pieces, text_offsets = split_pieces(texts, pattern)
    dict_encoded = pieces.dictionary_encode()
    ids, starts, counts = _encode_pieces(dict_encoded.dictionary, vocabulary)
    indices = dict_encoded.indices.to_numpy()
    return to_list_array(
        ids[expand_spans(starts[indices], counts[indices])],
        lengths_to_offsets(counts[indices])[text_offsets],
    )


def decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to bytes, or to null if it is null or has an invalid id."""
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.tokens)))
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    tokens = to_list_array(
        vocabulary.tokens.take(pc.if_else(in_range, ids, None)), offsets
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None)


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Return a flat array of token ids, with each piece's start offset and token count."""
    data, offsets = flatten_bytes(pieces)
    ids = vocabulary.byte_ranks[data]
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    # A piece that is already a token is used as is, even if no sequence of merges produces it.
    piece_ranks = pc.index_in(pieces, vocabulary.tokens).fill_null(_NO_RANK).to_numpy()
    ids[starts[piece_ranks != _NO_RANK]] = piece_ranks[piece_ranks != _NO_RANK]
    counts = np.where(piece_ranks != _NO_RANK, 1, lengths)

    buckets = np.where(counts > 1, np.searchsorted(_BUCKET_WIDTHS, counts), -1)
    for bucket, width in enumerate(_BUCKET_WIDTHS):
        if len(rows := np.flatnonzero(buckets == bucket)):
            matrix = np.full((len(rows), width + 1), _NO_RANK, np.int32)
            token_mask = np.arange(width + 1) < counts[rows, None]
            matrix[token_mask] = ids[expand_spans(starts[rows], counts[rows])]
            merged = _merge_rows(matrix, vocabulary)
            counts[rows] = (merged != _NO_RANK).sum(axis=1)
            ids[expand_spans(starts[rows], counts[rows])] = merged[merged != _NO_RANK]
    if len(rows := np.flatnonzero(buckets == len(_BUCKET_WIDTHS))):
        occupied = vocabulary.slot_pairs != _EMPTY_SLOT
        pairs = vocabulary.slot_pairs[occupied].tolist()
        ranks = vocabulary.slot_ranks[occupied].tolist()
        merge_ranks = dict(zip(pairs, ranks, strict=True))
        for row in rows:
            merged = _merge_with_heap(
                ids[starts[row] :][: counts[row]].tolist(), merge_ranks
            )
            counts[row] = len(merged)
            ids[starts[row] :][: len(merged)] = merged
    return ids, starts, counts


def _merge_rows(tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Repeatedly merge each row's leftmost lowest-rank pair, shifting the later tokens left.

    Finished rows are removed from the matrix. The last column is padding, which also serves as the
    left neighbour (index -1) of a merge in the first column.
    """
    result = np.full_like(tokens, _NO_RANK)
    row_ids = np.arange(len(tokens))
    ranks = vocabulary.mergers(tokens, np.roll(tokens, -1, axis=1))
    while len(row_ids):
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        done, active = np.flatnonzero(min_ranks == _NO_RANK), np.flatnonzero(
            min_ranks != _NO_RANK
        )
        result[row_ids[done], : tokens.shape[1]] = tokens.take(done, axis=0)
        row_ids, tokens, ranks, merge_pos, min_ranks = (
            values.take(active, axis=0)
            for values in (row_ids, tokens, ranks, merge_pos, min_ranks)
        )
        shift_mask = np.arange(tokens.shape[1] - 1) > merge_pos[:, None]
        tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
        ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
        rows = np.arange(len(merge_pos))
        tokens[rows, merge_pos] = min_ranks
        ranks[rows, merge_pos - 1] = vocabulary.mergers(
            tokens[rows, merge_pos - 1], min_ranks
        )
        ranks[rows, merge_pos] = vocabulary.mergers(
            min_ranks, tokens[rows, merge_pos + 1]
        )
    return result


def _merge_with_heap(tokens: list[int], merge_ranks: Mapping[int, int]) -> list[int]:
    """Merge in the same order as `_merge_rows`, using a heap to avoid its quadratic cost per row."""
    tokens = [_NO_RANK, *tokens, _NO_RANK]
    prev_pos = list(range(-1, len(tokens) - 1))
    next_pos = list(range(1, len(tokens) + 1))

    def get_pair_rank(position: int) -> int:
        return merge_ranks.get(
            tokens[position] << 32 | tokens[next_pos[position]], _NO_RANK
        )

    heap = sorted(
        (get_pair_rank(position), position) for position in range(len(tokens) - 1)
    )
    while heap[0][0] != _NO_RANK:
        rank, position = heapq.heappop(heap)
        if get_pair_rank(position) == rank:
            right_pos = next_pos[position]
            tokens[position], tokens[right_pos] = rank, _NO_RANK
            next_pos[position], prev_pos[next_pos[right_pos]] = (
                next_pos[right_pos],
                position,
            )
            for changed_pos in (prev_pos[position], position):
                heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
    return [token for token in tokens if token != _NO_RANK]
