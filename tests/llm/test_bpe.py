"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.errors import ConfigurationError
from blotter.llm.bpe import SPLIT_PATTERN, ByteBpe
from blotter.llm.kernels.merges import encode
from blotter.llm.kernels.pieces import match_pieces, split_pieces
from blotter.llm.queries import VOCABULARY_FILE
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    TEXT_SCHEMA,
    build_tiktoken_encoder,
    generate_words,
    with_colliding_columns,
)
from tests.support import assert_rows_equal

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    *"aS1.é漢 \n\t\x1c\x85\xa0\u3000\U000323b0'stmdrvel",
    "  ",
    "'s",
    "'re",
    "'ve",
    "'ll",
]


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"])
def tokenizer(request):
    return ByteBpe.load(request.param)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text("ab ", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab ", max_size=30), min_size=1, max_size=4),
)
def test_merges_follow_arbitrary_ranks_and_break_ties_leftmost(tokens, texts):
    bpe = ByteBpe.of(
        BYTE_VOCAB | {token.encode(): 300 + i for i, token in enumerate(tokens)}
    )
    texts = [*texts, (texts[0].replace(" ", "") or "a") * 1100]
    expected = list(map(build_tiktoken_encoder(bpe), texts))
    assert (
        encode(pa.array(texts), SPLIT_PATTERN, bpe.vocabulary).to_pylist() == expected
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(frame, tokenizer):
    texts = [
        None,
        "",
        "it's  2025!\r\n\n <|endoftext|>",
        *["Ωμέγα 漢字 🚲\x00\x1c\x85\xa0x "] * 2,
    ]
    texts += [
        "a" * 20_000,
        " " * 1024,
        "".join(generate_words(0, 2000)),
        " ".join(generate_words(1, 500_000)),
    ]
    documents = with_colliding_columns(
        frame([(None, text) for text in texts], TEXT_SCHEMA)
    )
    encoded = tokenizer.encode(documents)
    reference_encode = build_tiktoken_encoder(tokenizer)
    assert_rows_equal(
        encoded,
        [(None, *COLLIDING_COLUMNS, reference_encode(text or "")) for text in texts],
    )
    assert_rows_equal(
        tokenizer.decode(encoded).select("decoded"),
        [[(t or "").encode()] for t in texts],
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_default_pretokenizer_matches_regex_boundaries(texts):
    texts = pa.array(["skipped", *texts]).slice(1)
    pieces, offsets = split_pieces(texts, SPLIT_PATTERN)
    expected, expected_offsets = match_pieces(texts, SPLIT_PATTERN)
    assert pieces == expected and list(offsets) == list(expected_offsets)


def test_batch_of_null_and_empty_texts_has_no_tokens(tokenizer):
    assert encode(
        pa.array([None, ""]), SPLIT_PATTERN, tokenizer.vocabulary
    ).to_pylist() == [[], []]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    all_chars = "".join(chr(cp) for cp in range(0x110000) if not 0xD800 <= cp < 0xE000)
    reference = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=BYTE_VOCAB, special_tokens={}
    )
    expected = set(reference.decode(reference.encode_ordinary(all_chars)))
    pieces, _ = split_pieces(pa.array([all_chars]), kind)
    assert not expected.symmetric_difference(
        piece.decode() for piece in pieces.to_pylist()
    )


def test_invalid_token_ids_decode_to_null(frame):
    cases = [([97, 255], b"a\xff"), ([], b"")]
    cases += [(ids, None) for ids in (None, [97, None], [-1], [256])]
    df = frame(
        [(i, ids) for i, (ids, _) in enumerate(cases)], "at int, token_ids array<long>"
    )
    assert_rows_equal(
        ByteBpe.of(BYTE_VOCAB).decode(df),
        [(i, text) for i, (_, text) in enumerate(cases)],
    )


def test_rejects_invalid_vocabulary_or_pattern():
    for ranks, pattern in [
        ({b"a": 0}, "."),
        (BYTE_VOCAB | {b"ab": 0}, "."),
        (BYTE_VOCAB, "(a)|."),
    ]:
        with pytest.raises(ConfigurationError):
            ByteBpe.of(ranks, pattern)
