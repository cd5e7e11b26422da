"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.chat import audit_chats, format_chats
from blotter.llm.kernels.turns import (
    bracket_template,
    parse_brackets,
    trace_turn_spans,
    unescape,
)
from tests.llm.samples import with_colliding_columns
from tests.support import assert_rows_equal

SCHEMA = "conv_id long, turn long, role string, text string"
MARKERS = "<s> </s> [INST] [/INST] [ANS] [/ROLE] [/TURN]".split()
TEXT_FRAGMENTS = st.sampled_from([*MARKERS, "s>", *"\\<[/01é "])
ADVERSARIAL_TEXT = st.lists(TEXT_FRAGMENTS, max_size=6).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), min_size=1, max_size=5))
def test_adversarial_text_cannot_inject_markers_or_shift_spans(turns):
    [(text, spans, rewrites_history)] = trace_turn_spans(turns, bracket_template)
    assert list(parse_brackets(text)) == turns and not rewrites_history
    assert [(s.role, unescape(text[s.text_start : s.text_end])) for s in spans] == turns
    assert "".join(text[span.start : span.end] for span in spans) == text
    assert text.count("</s>") == sum(role == "assistant" for role, _ in turns)


def test_history_rewriting_template_yields_one_example_per_version(frame):
    def render_without_past_reasoning(turns):
        visible_turns = [
            (role, text.rpartition("|")[2]) for role, text in turns[:-1]
        ] + [turns[-1]]
        return "".join(f"<{role}>{text};" for role, text in visible_turns)

    messages = [
        ("user", "a"),
        ("assistant", "hm|b"),
        ("user", "c"),
        ("assistant", "hm|🚲"),
    ]
    df = frame([(1, i, *turn) for i, turn in enumerate(messages)], SCHEMA)
    examples = format_chats(df, render_without_past_reasoning)
    loss_text_expr = "transform(loss_mask, span -> substr(text, span.start + 1, span.end - span.start))"
    assert_rows_equal(
        examples.selectExpr("example", "rewrites_history", "text", loss_text_expr),
        [
            (0, False, "<user>a;<assistant>hm|b;", ["hm|b"]),
            (1, True, "<user>a;<assistant>b;<user>c;<assistant>hm|🚲;", ["hm|🚲"]),
        ],
    )


def test_edge_case_and_long_conversations_round_trip_in_order(frame):
    chats = {
        1: [
            (0, None, "x"),
            (0, "user", None),
            *[(0, "user", "b")] * 2,
            (None, "assistant", ""),
        ],
        2: [(7 * i, ["user", "assistant"][i % 2], f"turn {i}") for i in range(1000)],
        3: [(5, "assistant", f"{i:03d}") for i in range(100)],
        None: [(0, "assistant", "long " * 500_000)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in chats.items() for turn in reversed(turns)
    ]
    examples = format_chats(
        with_colliding_columns(frame(rows, SCHEMA)).repartition(3), max_turns=16
    )
    assert examples.filter("conv_id = 2").select("part").distinct().count() == 63
    assert examples.selectExpr("max(size(turns))").first()[0] == 16

    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        return conv_id, len(turns), digests[0], len(assistant_text), digests[1]

    audit = audit_chats(examples).drop("formatted_chars")
    assert_rows_equal(audit, [build_expected_row(*chat) for chat in chats.items()])


def test_empty_input_yields_no_examples(frame):
    assert audit_chats(format_chats(frame([], SCHEMA))).isEmpty()
