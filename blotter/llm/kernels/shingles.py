"""Build sets of hashed word shingles and count the shingles that occur in only one document."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.kernels.batches import (
    run_start_mask,
    lengths_to_offsets,
    pack_by_group,
    expand_spans,
    unpack,
)
from blotter.llm.kernels.words import HASH_INCREMENT, mix, split_words

# Leaves the high bits of a signed long free for a frequency class.
HASH_BITS = 57


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and each text's offset into them.

    ASCII letters are lowercased. A non-empty text with fewer than `width` words yields one shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Zero padding stops shingles from spanning two texts and pads short texts to the full width.
    text_starts = words.offsets[:-1] + np.arange(len(word_counts)) * (width - 1)
    padded = np.zeros(
        len(words.hashes) + (len(word_counts) + 1) * (width - 1), np.uint64
    )
    padded[expand_spans(text_starts, word_counts)] = words.hashes
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes = (
            mix(window_hashes + HASH_INCREMENT)
            + padded[shift : shift + len(window_hashes)]
        )

    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = (
        mix(window_hashes[expand_spans(text_starts, shingle_counts)])
        >> (64 - HASH_BITS)
    ).view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def set_digests(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each shingle set. Equal sets have equal digests."""
    return [
        hashlib.sha256(hashes[start:end]).digest()[:16]
        for start, end in pairwise(offsets.tolist())
    ]


def partition_shingles(
    ids: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Hash-partition shingles and their document IDs for `count_unshared_shingles`.

    Two documents prove that a shingle is shared, so at most two are emitted per shingle. Only the
    low 32 bits of the hash are emitted as the key: a collision can make an unshared shingle look
    shared, but not the reverse.
    """
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]] = False
    doc_ids = np.repeat(ids, np.diff(offsets))[keep_mask]
    hashes = hashes[keep_mask]
    return pack_by_group(
        "part",
        (hashes >> 32) % num_partitions,
        keys=hashes.astype(np.uint32),
        holders=doc_ids,
    )


def count_unshared_shingles(partition: pa.Table, num_partitions: int) -> pa.Table:
    """Count unshared shingles per document in one partition, and repartition the counts by document."""
    keys = unpack(partition["keys"], np.uint32)
    order = np.argsort(keys)
    is_run_start = np.append(run_start_mask(keys[order]), True)
    unshared_doc_ids = unpack(partition["holders"], np.int64)[
        order[is_run_start[:-1] & is_run_start[1:]]
    ]
    doc_ids, counts = np.unique(unshared_doc_ids, return_counts=True)
    partition_ids = mix(doc_ids.view(np.uint64)) % num_partitions
    return pa.table(
        pack_by_group(
            "part", partition_ids, holders=doc_ids, counts=counts.astype(np.int32)
        )
    )


def sum_counts(partial_counts: pa.Table) -> pa.Table:
    """Sum the partial counts from `count_unshared_shingles` for each document in one partition."""
    doc_ids, doc_indices = np.unique(
        unpack(partial_counts["holders"], np.int64), return_inverse=True
    )
    totals = np.bincount(doc_indices, unpack(partial_counts["counts"], np.int32))
    return pa.table({"id": doc_ids, "private": totals.astype(np.int64)})
