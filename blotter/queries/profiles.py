"""Profiling queries over the raw history. Duplicate rows and all incident versions are counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import checkpoint
from blotter.columns import (
    DATE,
    MEDIAN_IMPUTED_COLUMNS,
    INCIDENT_ID,
    LABEL,
    PLANAR_COORDINATES,
)
from blotter.functions.calendar import month_key
from blotter.operators import profiling
from blotter.plans.features import build_quality_metrics
from blotter.queries import inputs
from blotter.sources.incidents import parse_raw_incidents
from blotter.sources.tables import read_table

CATEGORICAL_COLUMNS = (
    LABEL,
    "domestic",
    "iucr",
    "primary_type",
    "location_description",
    "fbi_code",
    "district",
    "beat",
    "ward",
    "community_area",
)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, date coverage, arrest rate and cardinalities, and log them with null metrics."""
    raw_df = read_table(spark, data_dir, "incidents")
    # Parsing maps a missing flag to false, but those rows must be excluded from the arrest rate.
    parsed_df = parse_raw_incidents(raw_df.withColumn("stated", F.col(LABEL) != ""))
    labelled_df = parsed_df.withColumn(
        LABEL, F.when(F.col("stated"), F.col(LABEL))
    ).drop("stated")
    profile_df = checkpoint(profiling.incident_profile(labelled_df))
    inputs.create_metrics_table(spark).record(
        "raw", build_quality_metrics(profile_df, profiling.null_profile(raw_df))
    )
    return profile_df


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and empty strings per raw column, omitting columns that have none."""
    return profiling.null_profile(read_table(spark, data_dir, "incidents"))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each value in the label and categorical columns."""
    return profiling.value_distribution(
        inputs.load_repartitioned_incidents(spark, data_dir), CATEGORICAL_COLUMNS
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten districts and top ten offence types by record count."""
    return profiling.top_categories(
        inputs.incidents(spark, data_dir), ("district", "primary_type")
    )


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per calendar day, omitting days that have none."""
    return profiling.daily_counts(inputs.incidents(spark, data_dir)).drop("arrests")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for the main columns, per month and overall."""
    columns = (INCIDENT_ID, "block", "district", "primary_type", "location_description")
    estimates_df = profiling.estimate_distinct(
        inputs.incidents(spark, data_dir), columns, month_key(F.col(DATE))
    )
    return estimates_df.withColumnRenamed("period", "incident_month")


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians of numeric columns with missing values in a single pass."""
    columns = (*MEDIAN_IMPUTED_COLUMNS, *PLANAR_COORDINATES)
    return profiling.estimate_medians(inputs.incidents(spark, data_dir), columns)
