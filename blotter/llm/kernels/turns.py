"""Turn span detection for arbitrary chat templates, and the default bracket template."""

import re
from collections.abc import Callable, Iterator, Sequence
from os.path import commonprefix
from typing import NamedTuple

# A (role, text) pair.
Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]


class Span(NamedTuple):
    """Character offsets of a turn in the rendered text, with and without its role markers."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class Example(NamedTuple):
    """A rendered text, and the spans of the turns that first appear in it."""

    text: str
    spans: list[Span]
    rewrites_history: bool


def trace_turn_spans(turns: Sequence[Turn], template: Template) -> Iterator[Example]:
    """Find each turn's span by rendering successive conversation prefixes and diffing the output.

    If a rendering does not start with the previous one, the template has rewritten history and the
    earlier spans are invalid in it. The current example is then yielded and a new one is started.
    """
    previous, spans, rewrites_history = "", [], False
    for index, (role, _) in enumerate(turns):
        current = template(turns[: index + 1])
        start = len(previous)
        if not current.startswith(previous):
            yield Example(previous, spans, rewrites_history)
            start, spans, rewrites_history = (
                len(commonprefix([previous, current])),
                [],
                True,
            )
        # Any prefix or suffix that is unchanged when the turn's text is replaced is template markup.
        variants = [
            current,
            *(template([*turns[:index], (role, probe)]) for probe in "01"),
        ]
        deltas = [variant[start:] for variant in variants]
        prefix_len = len(commonprefix(deltas))
        suffix_len = len(commonprefix([text[prefix_len:][::-1] for text in deltas]))
        spans.append(
            Span(
                role, start, len(current), start + prefix_len, len(current) - suffix_len
            )
        )
        previous = current
    yield Example(previous, spans, rewrites_history)


# The bracket template's opening and closing markers for each standard role.
_ROLE_MARKERS = {
    "system": ("<s>[SYS] ", " [/SYS]"),
    "user": ("<s>[INST] ", " [/INST]"),
    "assistant": ("[ANS] ", "</s>"),
}
_CONTROL_TOKEN_SUFFIX = r"(?<=<)/?s>|(?<=\[)/?(?:SYS|INST|ANS|ROLE|TURN)\]"
_ESCAPE_PATTERN = re.compile(rf"[\\<\[](?:(?<=\\)|(?={_CONTROL_TOKEN_SUFFIX}))")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_RENDERED_TURN_PATTERN = re.compile(
    "|".join(
        f"{re.escape(opening)}(?P<{role}>.*?){re.escape(closing)}"
        for role, (opening, closing) in _ROLE_MARKERS.items()
    )
    + r"|<s>\[ROLE\](?P<name>.*?)\[/ROLE\] (?P<other>.*?) \[/TURN\]",
    re.DOTALL,
)


def escape(text: str) -> str:
    """Double existing backslashes and insert one after the first character of each control token."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def bracket_template(turns: Sequence[Turn]) -> str:
    """Render `<s>[INST] question [/INST][ANS] answer</s>`, escaping input to prevent marker injection."""
    parts = []
    for role, text in turns:
        opening, closing = _ROLE_MARKERS.get(role) or (
            f"<s>[ROLE]{escape(role)}[/ROLE] ",
            " [/TURN]",
        )
        parts += opening, escape(text), closing
    return "".join(parts)


def parse_brackets(rendered: str) -> Iterator[Turn]:
    """Parse the output of `bracket_template` back into turns."""
    for match in _RENDERED_TURN_PATTERN.finditer(rendered):
        group_name = match.lastgroup
        yield (
            unescape(match["name"]) if group_name == "other" else group_name
        ), unescape(match[group_name])
