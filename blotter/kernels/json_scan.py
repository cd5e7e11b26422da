"""Fallback parser for the rare JSON inputs that Spark's parser would alter or reject.

It preserves numbers verbatim and has no nesting limit.
"""

import json
import re

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<plain>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)
      | (?P<sign>.)
    )""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_START_TOKENS = {"string", "plain", "[", "{"}
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def read_objects(text: str, listed: bool) -> list[dict[str, str | None]] | None:
    """Parse a single JSON object, or an array of objects if `listed`, into a list of dicts.

    Strings are decoded and other values are kept as compact JSON. Returns None for any other input.
    """
    objects, key, value_tokens = [], None, []
    field_depth = 2 if listed else 1
    stack, allowed = [], {"[" if listed else "{"}
    for match in _TOKEN_PATTERN.finditer(text.rstrip(" \t\r\n")):
        token = match[match.lastgroup]
        kind = token if match.lastgroup == "sign" else match.lastgroup
        if kind == "string" and "key" in allowed:
            kind = "key"
        if kind not in allowed or (
            listed and len(stack) == 1 and kind in _VALUE_START_TOKENS - {"{"}
        ):
            return None

        if len(stack) > field_depth or (
            len(stack) == field_depth and kind in _VALUE_START_TOKENS
        ):
            value_tokens.append(token)
        elif kind == "key":
            key = _join_tokens([token])
        elif kind == "{":
            objects.append({})
        elif value_tokens:
            objects[-1][key], value_tokens = _join_tokens(value_tokens), []

        if kind in _CLOSING_BRACKETS:
            stack.append(_CLOSING_BRACKETS[kind])
        elif kind in _CLOSING_BRACKETS.values():
            stack.pop()
        allowed = _allowed_next_tokens(kind, stack[-1]) if stack else set()
    return None if allowed else objects


def _allowed_next_tokens(kind: str, closing_bracket: str) -> set[str]:
    member_start = {"key"} if closing_bracket == "}" else _VALUE_START_TOKENS
    if kind in _CLOSING_BRACKETS:
        return member_start | {closing_bracket}
    return {"key": {":"}, ":": _VALUE_START_TOKENS, ",": member_start}.get(
        kind, {",", closing_bracket}
    )


def _join_tokens(tokens: list[str]) -> str | None:
    if tokens[0].startswith('"'):
        return json.loads(tokens[0]).encode(errors="replace").decode()
    return None if tokens == ["null"] else "".join(tokens)
