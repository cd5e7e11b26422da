"""Incident column names, grouped by how the jobs use them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

INCIDENT_ID = "incident_id"
DATE = "incident_date"
UPDATED_ON = "updated_on"
VERSION_KEY = (INCIDENT_ID, UPDATED_ON)
LABEL = "arrest"
PLANAR_COORDINATES = ("x_coordinate", "y_coordinate")
GEO_COORDINATES = ("latitude", "longitude")

ROW_ID = "row_id"
RUN_DATE = "run_date"
SPLIT = "split"
TRAIN = "train"
TEST = "test"
PROBABILITY = "probability"
PREDICTION = "prediction"

DISTANCE = "distance_crime_to_police_station"
STATION_DISTRICT = "nearest_police_station_district"
STATION_NAME = "nearest_police_station_district_name"

# Output columns of the enrichment step, in order.
ENRICHED_COLUMNS = (
    INCIDENT_ID,
    DATE,
    "iucr",
    "primary_type",
    "description",
    "location_description",
    LABEL,
    "domestic",
    "beat",
    "district",
    "ward",
    "community_area",
    "fbi_code",
    *PLANAR_COORDINATES,
    DISTANCE,
    STATION_DISTRICT,
    STATION_NAME,
    "season",
    "day_of_week",
    "day_time",
)

# Missing-value imputation in the cleaning step.
UNKNOWN = "UNKNOWN"
UNKNOWN_IMPUTED_COLUMNS = (
    "location_description",
    "primary_type",
    "fbi_code",
    STATION_NAME,
)
MEDIAN_IMPUTED_COLUMNS = ("beat", "ward", "community_area")

# Input columns for each encoder and scaler.
ONE_HOT_COLUMNS = ("season", "day_time")
FREQUENCY_ENCODED_COLUMNS = (
    "iucr",
    "primary_type",
    "location_description",
    "fbi_code",
    "district",
    STATION_DISTRICT,
    STATION_NAME,
    "beat",
    "ward",
    "community_area",
)
COLUMNS_TO_SCALE = (*PLANAR_COORDINATES, DISTANCE)

# Autumn and Afternoon sort first, so they are the reference categories and have no indicator.
INDICATOR_FEATURES = (
    "season_spring",
    "season_summer",
    "season_winter",
    "day_time_early_morning",
    "day_time_morning",
    "day_time_night",
)
FREQUENCY_FEATURES = tuple(f"{name}_freq" for name in FREQUENCY_ENCODED_COLUMNS)
STANDARDIZED_FEATURES = tuple(f"{name}_standardized" for name in COLUMNS_TO_SCALE)
ENCODED_FEATURES = (
    "day_of_week_sin",
    *INDICATOR_FEATURES,
    "domestic_tag",
    *FREQUENCY_FEATURES,
)
FEATURES = (*ENCODED_FEATURES, *STANDARDIZED_FEATURES)

# Features known to be redundant; feature selection drops them without scoring them.
REDUNDANT_FEATURES = (
    "beat_freq",
    "ward_freq",
    "community_area_freq",
    "nearest_police_station_district_name_freq",
    "fbi_code_freq",
)

# Features required in a scoring request, in model input order.
SERVING_FEATURES = (
    "iucr_freq",
    "primary_type_freq",
    "location_description_freq",
    "day_of_week_sin",
    *STANDARDIZED_FEATURES,
)


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` present in `df`, in the given order, so steps can skip missing columns."""
    existing = set(df.columns)
    return [name for name in names if name in existing]
