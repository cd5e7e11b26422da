"""Pre-tokenization: split texts into the pieces that a tokenizer encodes independently."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from blotter.llm.kernels.batches import flatten_bytes, pack

# Pre-tokenizer pattern. Matches contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHAR_CLASS_PATTERN = r"(\s)|(\p{L})|(\p{N})|(.)"
_WHITESPACE_CLASS = 1

# Letters and digits added after Unicode 16, which tiktoken classifies as other symbols.
_RECENT_UNICODE_PATTERN = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_PLACEHOLDER_CHAR = "\N{REPLACEMENT CHARACTER}"


def split_pieces(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of `pattern` as a flat binary array, and each text's offset into it."""
    return (
        _split_default_pattern(texts)
        if pattern == SPLIT_PATTERN
        else match_pieces(texts, pattern)
    )


def match_pieces(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts with any regex pattern. This is the non-vectorized fallback for `split_pieces`."""
    compiled = regex.compile(pattern)
    recent_unicode_mask = pc.match_substring_regex(texts, _RECENT_UNICODE_PATTERN)
    pieces, offsets = [], [0]
    for text, has_recent_unicode in zip(
        texts.to_pylist(), recent_unicode_mask.to_pylist(), strict=True
    ):
        if has_recent_unicode:
            matches = compiled.finditer(
                regex.sub(_RECENT_UNICODE_PATTERN, _PLACEHOLDER_CHAR, text)
            )
            pieces += (text[match.start() : match.end()] for match in matches)
        else:
            pieces += compiled.findall(text or "", concurrent=False)
        offsets.append(len(pieces))
    return pa.array(pieces, pa.binary()), np.array(offsets)


def _split_default_pattern(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on `SPLIT_PATTERN` with vectorized operations, mostly where the character class changes."""
    data, byte_offsets = flatten_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    char_offsets = np.searchsorted(char_starts, byte_offsets)
    in_same_text = np.ones(len(code_points) + 1, bool)
    in_same_text[char_offsets] = False

    char_classes = _classify_code_points(code_points)
    is_boundary = ~in_same_text
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last character of a whitespace run if more text follows. If that character is a
    # space, it becomes the prefix of the next piece.
    last_whitespace = np.flatnonzero(
        (char_classes == _WHITESPACE_CLASS) & is_boundary[1:] & in_same_text[1:]
    )
    is_boundary[last_whitespace], is_boundary[last_whitespace + 1] = True, code_points[
        last_whitespace
    ] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in contraction:
            ends = ends[in_same_text[ends]]
            ends = ends[code_points[ends] == ord(letter)] + 1
        is_boundary[ends - len(contraction)], is_boundary[ends] = False, True

    boundaries = np.flatnonzero(is_boundary)
    return pack(data, char_starts[boundaries]), np.searchsorted(
        boundaries, char_offsets
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the index of the `_CHAR_CLASS_PATTERN` capture group that matches each code point."""
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    characters = regex.sub(
        _RECENT_UNICODE_PATTERN, _PLACEHOLDER_CHAR, "".join(map(chr, distinct_points))
    )
    class_lookup[distinct_points] = [
        match.lastindex for match in regex.finditer(_CHAR_CLASS_PATTERN, characters)
    ]
    return class_lookup.take(code_points)
