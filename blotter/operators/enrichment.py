"""Enrich incidents with the nearest police station and calendar features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.columns import (
    DATE,
    GEO_COORDINATES,
    DISTANCE,
    ENRICHED_COLUMNS,
    PLANAR_COORDINATES,
    STATION_DISTRICT,
    STATION_NAME,
    existing_columns,
)
from blotter.functions.calendar import day_period, season
from blotter.operators.geo import UTM_COLUMNS, join_nearest_site, project_utm

_STATION_COLUMN_MAPPING = {"district": STATION_DISTRICT, "district_name": STATION_NAME}


def with_nearest_station(
    incidents_df: DataFrame, stations_df: DataFrame, keep_ties: bool = True
) -> DataFrame:
    """Add the nearest station's distance, district and name.

    If both tables have planar coordinates, the distance is in their unit (feet in the portal's
    data). Otherwise both are projected from degrees to UTM, and the distance is in metres.
    """
    if _is_planar(incidents_df) and _is_planar(stations_df):
        return join_nearest_site(
            incidents_df,
            stations_df,
            _STATION_COLUMN_MAPPING,
            DISTANCE,
            PLANAR_COORDINATES,
            keep_ties,
        )
    return join_nearest_site(
        project_utm(incidents_df),
        project_utm(stations_df),
        _STATION_COLUMN_MAPPING,
        DISTANCE,
        UTM_COLUMNS,
        keep_ties,
    ).drop(*UTM_COLUMNS)


def with_calendar_features(
    incidents_df: DataFrame, time_column: str = DATE
) -> DataFrame:
    """Add `season`, `day_of_week` (Monday is 0) and `day_time`."""
    timestamp = incidents_df[time_column]
    return incidents_df.withColumns(
        {
            "season": season(timestamp),
            "day_of_week": F.weekday(timestamp),
            "day_time": day_period(timestamp),
        }
    )


def has_position(incidents_df: DataFrame) -> Column:
    """Return a predicate for non-null coordinates: planar if in the schema, else geographic."""
    coordinate_columns = (
        PLANAR_COORDINATES if _is_planar(incidents_df) else GEO_COORDINATES
    )
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in coordinate_columns))


def enrich(
    incidents_df: DataFrame,
    stations_df: DataFrame,
    keep: Sequence[str] = (),
    keep_ties: bool = True,
) -> DataFrame:
    """Enrich typed incidents that have coordinates, selecting `keep` and the modelling columns."""
    located_df = incidents_df.filter(has_position(incidents_df))
    enriched_df = with_calendar_features(
        with_nearest_station(located_df, stations_df, keep_ties)
    )
    return enriched_df.select(existing_columns(enriched_df, [*keep, *ENRICHED_COLUMNS]))


def _is_planar(df: DataFrame) -> bool:
    return set(PLANAR_COORDINATES) <= set(df.columns)
