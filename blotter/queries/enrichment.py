"""Geospatial and temporal enrichment queries for incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.columns import (
    DATE,
    DISTANCE,
    LABEL,
    PLANAR_COORDINATES,
    STATION_DISTRICT,
    STATION_NAME,
    VERSION_KEY,
)
from blotter.functions.calendar import day_key, month_key
from blotter.operators import geo
from blotter.operators.enrichment import (
    enrich,
    with_calendar_features,
    with_nearest_station,
)
from blotter.queries import inputs
from blotter.settings import DEFAULTS
from blotter.sources.incidents import parse_sites
from blotter.sources.tables import read_table

_NEAREST_STATION_COLUMNS = (*VERSION_KEY, DISTANCE, STATION_DISTRICT, STATION_NAME)


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each incident's nearest stations by planar distance in feet; null without coordinates."""
    incidents_df = inputs.load_repartitioned_incidents(spark, data_dir)
    return with_nearest_station(incidents_df, inputs.stations(spark, data_dir)).select(
        *_NEAREST_STATION_COLUMNS
    )


def nearest_station_latlon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each incident's nearest stations from latitude and longitude only, in metres."""
    incidents_df = inputs.load_repartitioned_incidents(spark, data_dir).drop(
        *PLANAR_COORDINATES
    )
    return with_nearest_station(incidents_df, inputs.stations(spark, data_dir)).select(
        *_NEAREST_STATION_COLUMNS
    )


def nearest_patrol_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the single nearest patrol post for each incident. Supports any number of posts."""
    return geo.join_nearest_site(
        inputs.load_repartitioned_incidents(spark, data_dir).select(
            *VERSION_KEY, *PLANAR_COORDINATES
        ),
        parse_sites(read_table(spark, data_dir, "patrol_posts")),
        take={"post_id": "post_id", "district": "post_district"},
        distance="distance_feet",
        keep_ties=False,
    ).select(*VERSION_KEY, "post_id", "post_district", "distance_feet")


def project_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project incident coordinates to UTM zone 16N, in metres."""
    incidents_df = inputs.load_repartitioned_incidents(spark, data_dir)
    return geo.project_utm(incidents_df).select(*VERSION_KEY, *geo.UTM_COLUMNS)


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's calendar features and the start of its trailing one-year window."""
    timestamp = F.col(DATE)
    return with_calendar_features(inputs.incidents(spark, data_dir)).select(
        *VERSION_KEY,
        F.month(timestamp).alias("month_number"),
        F.hour(timestamp).alias("hour_of_day"),
        "day_of_week",
        "season",
        "day_time",
        month_key(timestamp).alias("month_key"),
        day_key(timestamp).alias("day_key"),
        F.date_sub(timestamp.cast("date"), DEFAULTS.window_days).alias("window_start"),
    )


def enrich_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add station and calendar columns to incidents with coordinates and return the stored output."""
    incidents_df = inputs.load_repartitioned_incidents(spark, data_dir)
    stations_df = inputs.stations(spark, data_dir)
    return (
        inputs.create_feature_pipeline(spark).enrich(incidents_df, stations_df).read()
    )


def enrich_incidents_latlon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incidents from latitude and longitude only, with distances in metres."""
    incidents_df = inputs.load_repartitioned_incidents(spark, data_dir).drop(
        *PLANAR_COORDINATES
    )
    return enrich(incidents_df, inputs.stations(spark, data_dir))


def station_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incident count, arrest rate and mean distance by nearest station and season."""
    return (
        enrich(
            inputs.load_repartitioned_incidents(spark, data_dir),
            inputs.stations(spark, data_dir),
        )
        .groupBy(STATION_DISTRICT, "season", STATION_NAME)
        .agg(
            F.count("*").alias("records"),
            F.count_if(LABEL).alias("arrests"),
            (F.count_if(LABEL) / F.count("*")).alias("arrest_share"),
            F.avg(DISTANCE).alias("mean_distance_feet"),
        )
        .dropna(subset=[STATION_DISTRICT, "season"])
    )
