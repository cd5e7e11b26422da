"""Parse raw incidents, stations and patrol posts into typed columns."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.columns import (
    DATE,
    GEO_COORDINATES,
    LABEL,
    PLANAR_COORDINATES,
    existing_columns,
)
from blotter.errors import DataQualityError
from blotter.functions.parsing import (
    empty_to_null,
    parse_boolean,
    parse_code,
    parse_number,
    parse_timestamp,
)
from blotter.sources.tables import RAW_INCIDENT_SCHEMA

Parser = Callable[[Column], Column]

_COORDINATE_PARSERS = dict.fromkeys(
    (*PLANAR_COORDINATES, *GEO_COORDINATES), parse_number
)
_FALLIBLE_PARSERS = {DATE: parse_timestamp, **_COORDINATE_PARSERS}
_BOOLEAN_COLUMNS = (LABEL, "domestic")
_INCIDENT_PARSERS = {
    **{
        name: empty_to_null
        for name, dtype in RAW_INCIDENT_SCHEMA.items()
        if dtype == "string"
    },
    **dict.fromkeys(_BOOLEAN_COLUMNS, parse_boolean),
    **_FALLIBLE_PARSERS,
}
_SITE_PARSERS = {"district_name": empty_to_null, **_COORDINATE_PARSERS}


def cast_to_raw_schema(df: DataFrame) -> DataFrame:
    """Cast incidents with all-string columns, such as from JSON or CSV, to the raw schema."""
    return df.withColumns(
        {
            name: (
                parse_timestamp(F.col(name))
                if dtype == "timestamp_ntz"
                else parse_code(F.col(name), dtype)
            )
            for name, dtype in RAW_INCIDENT_SCHEMA.items()
            if dtype != "string"
        }
    )


def parse_raw_incidents(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse dates, flags and coordinates. Missing columns are skipped and extra ones pass through.

    Unparseable values become null. With `strict`, an unparseable date raises `DataQualityError`.
    """
    if strict and (
        invalid_date_count := count_parse_failures(raw_df.select(DATE))[DATE]
    ):
        raise DataQualityError(f"{invalid_date_count} values of {DATE} cannot be read")
    return _apply_parsers(raw_df, _INCIDENT_PARSERS)


def filter_incidents_between(raw_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return parsed incidents dated from `start` (inclusive) to `end` (exclusive).

    Valid date strings sort chronologically, so the filter is applied to the raw column. Unlike a
    filter on the parsed date, it is pushed down to the Parquet scan and skips row groups, and rows
    outside the range are never parsed.
    """
    raw_date = F.col(DATE)
    in_range_df = raw_df.filter(
        (raw_date >= start.isoformat()[:10]) & (raw_date < end.isoformat()[:10])
    )
    return parse_raw_incidents(in_range_df).filter(F.isnotnull(DATE))


def parse_sites(raw_df: DataFrame) -> DataFrame:
    """Parse the coordinates of stations or patrol posts; implausible values are not corrected."""
    return _apply_parsers(raw_df, _SITE_PARSERS)


def count_parse_failures(raw_df: DataFrame) -> dict[str, int]:
    """Count non-null values that fail to parse, per column. Flags must be true or false."""
    failure_conditions = {
        name: parser(F.col(name)).isNull() for name, parser in _FALLIBLE_PARSERS.items()
    }
    failure_conditions |= {
        name: ~F.col(name).rlike(r"(?i)\A(?:true|false)\z") for name in _BOOLEAN_COLUMNS
    }
    count_exprs = [
        F.count_if(F.isnotnull(name) & is_invalid).alias(name)
        for name, is_invalid in failure_conditions.items()
        if name in raw_df.columns
    ]
    return raw_df.agg(*count_exprs).first().asDict()


def _apply_parsers(raw_df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    return raw_df.withColumns(
        {
            name: parsers[name](raw_df[name])
            for name in existing_columns(raw_df, parsers)
        }
    )
