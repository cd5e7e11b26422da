"""Strict string parsers that return null for invalid input instead of failing the job.

Spark's casts are more lenient and accept '2024-5', 'NaN' and '1d', so a regex guards each cast.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_DIGITS_PATTERN = r"\A\d++\z"
# Without an exponent, no number of up to this many characters can overflow a double.
_MAX_SAFE_LENGTH = 308


def parse_timestamp(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd[T ]HH:mm:ss[.ffffff]` timestamp without applying a time zone."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, fraction, exponent and surrounding spaces."""
    return _parse_finite_double(text, _DECIMAL_PATTERN)


def parse_json_number(text: Column) -> Column:
    """Parse a finite number in JSON syntax: no spaces, leading plus sign or bare decimal point."""
    return _parse_finite_double(text, _JSON_NUMBER_PATTERN)


def parse_code(text: Column, integer_type: str) -> Column:
    """Parse ASCII digits as `integer_type`, allowing leading zeros. Overflow returns null."""
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast(integer_type))


def parse_boolean(text: Column) -> Column:
    """Return true for 'true' (case-insensitive) and false for anything else, including null."""
    return F.lower(text).eqNullSafe("true")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def _parse_finite_double(text: Column, pattern: str) -> Column:
    number = text.try_cast("double")
    cannot_overflow = (
        (F.octet_length(text) <= _MAX_SAFE_LENGTH)
        & ~text.contains("e")
        & ~text.contains("E")
    )
    return F.when(
        text.rlike(pattern) & (cannot_overflow | (F.abs(number) < math.inf)), number
    )
