"""Input tables and their declared schemas."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Incident schema as published by the portal: dates, flags and coordinates are unparsed strings.
RAW_INCIDENT_SCHEMA = {
    "incident_id": "bigint",
    "case_number": "string",
    "incident_date": "string",
    "block": "string",
    "iucr": "string",
    "primary_type": "string",
    "description": "string",
    "location_description": "string",
    "arrest": "string",
    "domestic": "string",
    "beat": "int",
    "district": "bigint",
    "ward": "int",
    "community_area": "int",
    "fbi_code": "string",
    "x_coordinate": "string",
    "y_coordinate": "string",
    "latitude": "string",
    "longitude": "string",
    "updated_on": "timestamp_ntz",
}

SCHEMAS = {
    "incidents": ", ".join(
        f"{name} {dtype}" for name, dtype in RAW_INCIDENT_SCHEMA.items()
    ),
    "portal_pages": "page_id bigint, fetched_at timestamp_ntz, body string",
    "landed_files": "file_id bigint, file_path string, csv_text string",
    "stations": (
        "district bigint, district_name string, x_coordinate string, y_coordinate string,"
        " latitude string, longitude string"
    ),
    "patrol_posts": "post_id bigint, district bigint, x_coordinate string, y_coordinate string",
    "scoring_requests": (
        "request_id bigint, received_at timestamp_ntz, endpoint string, body string"
    ),
    "logged_scores": (
        "case_id bigint, run_id string, split string, arrest boolean, probability double"
    ),
    "model_versions": (
        "model_name string, model_version bigint, run_id string, status string,"
        " created_at timestamp_ntz"
    ),
    "model_aliases": "model_name string, model_alias string, model_version bigint",
    "run_metrics": (
        "run_id string, metric_name string, metric_value double, step bigint,"
        " logged_at timestamp_ntz"
    ),
}


class ValidationResult(NamedTuple):
    """Input split into valid rows and rejected rows to quarantine."""

    accepted: DataFrame
    rejected: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a file or a directory.

    Feature tables have no declared schema, because validation needs to check their actual columns.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")
