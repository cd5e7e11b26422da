"""Hashed n-gram feature extraction."""

import string

import numpy as np
import pyarrow as pa

from blotter.llm.kernels.words import HASH_INCREMENT, mix, split_words

FEATURES_PER_WORD = 3


def _build_byte_classes() -> np.ndarray:
    classes = np.arange(256, dtype=np.uint64)
    for members in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        classes[list(members.encode())] = ord(members[0])
    classes[0x80:] = ord("a")
    return classes


_BYTE_CLASS = _build_byte_classes()


def hashed_features(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature bucket indices (one column per word) and the word count of each text.

    The features are the unigram, the bigram with the previous word, and the word shape: the
    character classes of the first byte and last two bytes, and whether the word repeats the previous
    one. Shapes let the models score words that are too rare to stand out in their hash buckets.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[words.offsets[:-1][word_counts > 0]] = 0
    shapes = (words.hashes == prev_hashes).astype(np.uint64)
    for position in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = (shapes << 8) | _BYTE_CLASS[words.data[position]]
    features = np.stack(
        [
            words.hashes,
            mix((prev_hashes + 1) * HASH_INCREMENT + words.hashes),
            mix(shapes),
        ]
    )
    return (((features >> 32) * num_buckets) >> 32).view(np.int64), word_counts


def log_weights(
    texts: pa.Array, log_ratios: np.ndarray, reference_words: int
) -> np.ndarray:
    """Sum the feature log ratios of each text, normalizing longer texts to `reference_words` words."""
    features, word_counts = hashed_features(texts, len(log_ratios))
    text_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    totals = np.bincount(
        text_indices, log_ratios[features].sum(axis=0), len(word_counts)
    )
    return totals * (reference_words / np.maximum(word_counts, reference_words))
