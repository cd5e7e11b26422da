"""Strict JSON readers. Every field is read as text: a string decoded, any other value as JSON.

`from_json` alone stops after the first value, so it accepts text with trailing garbage, and it
salvages parts of broken text. Here the text is read inside a list, followed by a seal that holds
the text's own hash. Only one complete value puts the seal in second place.

`from_json` also passes bare numbers through a double, and gives up at 1,000 levels or digits. The
rare texts that this would affect are picked out by patterns and read in Python instead.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql_text import quoted
from blotter.kernels.json_scan import read_objects

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_JSON_PARSER_LIMIT = 1000
# A bare number with an exponent, or with more digits than a double is sure to keep.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*-?[0-9](?:[0-9.]*+[eE]|[0-9.]{16})"


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """A struct of `fields` if the text is exactly one JSON object, else null."""
    seal_format = f'{{"{fields[0]}":"%d"}}'
    return _parse_with_sentinel(
        text, _struct_schema(fields), seal_format, lambda seal: seal[fields[0]]
    )


def parse_objects(text: Column, fields: Sequence[str]) -> Column:
    """An array of such structs if the text is exactly one JSON array of objects, else null."""
    seal_format = f'[{{"{fields[0]}":"%d"}}]'
    records = _parse_with_sentinel(
        text,
        f"array<{_struct_schema(fields)}>",
        seal_format,
        lambda seal: F.get(seal, 0)[fields[0]],
    )
    return _null_unless(
        records, lambda found: F.forall(found, lambda record: record.isNotNull())
    )


def with_parsed_objects(
    rows: DataFrame, name: str, text: str, fields: Sequence[str]
) -> DataFrame:
    """Add `parse_objects` of column `text`, with numbers as written and nesting of any depth."""
    source = F.col(text)
    doubtful = _is_lossy_parse(source, fields) | (
        F.isnull(name) & _may_exceed_parser_limits(source)
    )
    exact = _parse_lossless(F.when(doubtful, source), fields)
    parsed = rows.withColumn(name, parse_objects(source, fields))
    return parsed.withColumn(name, F.coalesce(exact, name))


def object_entries(text: Column) -> Column:
    """The `key` and `value` pairs of a valid JSON object. Of a repeated key the last counts."""

    @F.arrow_udf("array<struct<key:string,value:string>>")
    def read_entries(texts: pa.Array) -> pa.Array:
        found = (
            body and read_objects(body, listed=False) for body in texts.to_pylist()
        )
        pair = pa.struct({"key": pa.string(), "value": pa.string()})
        return pa.array(
            [list(one[0].items()) if one else None for one in found], pa.list_(pair)
        )

    def is_repeating(keys: Column) -> Column:
        return keys.isNull() | (F.size(F.array_distinct(keys)) < F.size(keys))

    repeating = F.exists(F.array(F.json_object_keys(text)), is_repeating)
    doubtful = text.rlike(_LOSSY_NUMBER_PATTERN) | repeating
    ordinary = F.map_entries(
        F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)
    )
    return F.coalesce(read_entries(F.when(doubtful, text)), ordinary)


def _is_lossy_parse(text: Column, fields: Sequence[str]) -> Column:
    """Whether a wanted key, plain or escaped, holds a list, an object, -0 or no whole number."""
    value = r"\s*+:\s*+(?:[\[{]|-0|-?[0-9]++[.eE])"
    keys = "|".join(rf'"\Q{field}\E"' for field in fields)
    # Such values are rare, so the keys are tried only in front of one, not at every character.
    plain = text.rlike(f'"(?={value})(?<={keys})')
    return plain | (
        text.contains(r"\u00") & text.rlike(r'\\u00[0-9a-fA-F]{2}\w*+"' + value)
    )


def _may_exceed_parser_limits(text: Column) -> Column:
    """Whether a text looks complete and is long enough for the reader to have given up on it."""
    return (F.octet_length(text) > _JSON_PARSER_LIMIT) & text.rlike(r"[\]}]\s*+$")


def _parse_lossless(text: Column, fields: Sequence[str]) -> Column:
    record = pa.struct(dict.fromkeys(fields, pa.string()))

    @F.arrow_udf(f"array<{_struct_schema(fields)}>")
    def read(texts: pa.Array) -> pa.Array:
        found = [
            read_objects(body, listed=True) if body else None
            for body in texts.to_pylist()
        ]
        return pa.array(found, pa.list_(record))

    return read(text)


def _struct_schema(fields: Sequence[str]) -> str:
    return "struct<" + ", ".join(f"{quoted(name)}: string" for name in fields) + ">"


def _parse_with_sentinel(
    text: Column, value_type: str, seal_format: str, hash_in: Callable[[Column], Column]
) -> Column:
    text_hash = F.xxhash64(text)
    sealed = F.concat(
        F.lit('{"sealed":['), text, F.format_string(f",{seal_format}]}}", text_hash)
    )
    parsed = F.from_json(
        sealed, f"sealed array<{value_type}>, broken string", _STRICT_JSON_OPTIONS
    )

    def intact(found: Column) -> Column:
        seal = F.get(found.sealed, 1)
        return found.broken.isNull() & (hash_in(seal) == text_hash.cast("string"))

    return F.get(_null_unless(parsed, intact).sealed, 0)


def _null_unless(value: Column, test: Callable[[Column], Column]) -> Column:
    """`value` if it passes the test, else null. Unlike `when`, this computes it only once."""
    return F.get(F.filter(F.array(value), test), 0)
