"""Queries that ingest raw data formats and maintain the incident history."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import new_scratch_dir, spread
from blotter.columns import DATE, LABEL, RUN_DATE
from blotter.functions.calendar import month_key
from blotter.operators import history
from blotter.operators.history import Interval
from blotter.plans.ingestion import (
    CurrentIncidents,
    RollingHistory,
    land_extract,
    write_stations,
)
from blotter.queries import inputs
from blotter.sources.csv_files import read_csv, read_csv_texts, write_csv
from blotter.sources.incidents import (
    count_parse_failures,
    filter_incidents_between,
    cast_to_raw_schema,
    parse_raw_incidents,
)
from blotter.sources.portal import read_pages
from blotter.sources.snapshots import QUARANTINE, Snapshot
from blotter.sources.tables import RAW_INCIDENT_SCHEMA, read_table

LATEST_MONTH = Interval.month_before(inputs.RUN_DAY)
LAST_STORED_MONTH = Interval.month_before(LATEST_MONTH.start)
FIRST_RUN_DAY = date(2025, 6, 1)
TRAILING_YEAR_END = date(2025, 2, 1)
BACKFILL_DAYS = tuple(date(2025, month, 1) for month in range(1, 8))


def parse_incidents(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse raw incidents and record parse failure counts. Invalid values fail only if `strict`."""
    raw_df = read_table(spark, data_dir, "incidents")
    inputs.create_metrics_table(spark).record(
        "unreadable_values", count_parse_failures(raw_df)
    )
    return parse_raw_incidents(raw_df, strict)


def read_portal_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from valid portal pages and quarantine malformed pages."""
    records, malformed_pages = read_pages(inputs.pages(spark, data_dir))
    inputs.write_and_read_back(QUARANTINE, malformed_pages)
    return records


def read_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived CSV files with differing headers and quarantine malformed input."""
    landed_files = spread(read_table(spark, data_dir, "landed_files"))
    records, rejected = read_csv_texts(landed_files, list(RAW_INCIDENT_SCHEMA))
    inputs.write_and_read_back(QUARANTINE, rejected)
    return cast_to_raw_schema(records.drop("file_path"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw history as CSV, overwrite it with a second export, and read it back."""
    raw_df = spread(read_table(spark, data_dir, "incidents"))
    output_dir = new_scratch_dir(spark)
    write_csv(raw_df, output_dir)
    write_csv(raw_df, output_dir, mode="overwrite")
    return read_csv(spark, output_dir, raw_df.schema)


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station list with typed coordinates and read it back."""
    return write_stations(
        new_scratch_dir(spark), read_table(spark, data_dir, "stations")
    ).read()


def scan_date_range(
    spark: SparkSession, data_dir: str, interval: Interval = LAST_STORED_MONTH
) -> DataFrame:
    """Read the typed incidents in a date range without a full table scan."""
    return filter_incidents_between(read_table(spark, data_dir, "incidents"), *interval)


def scan_trailing_year(
    spark: SparkSession, data_dir: str, day: date = TRAILING_YEAR_END
) -> DataFrame:
    """Read the typed incidents from the 365 days before `day`, including 00:00:00 on `day`."""
    scan_interval = Interval(Interval.days_before(day).start, day + timedelta(days=1))
    return scan_date_range(spark, data_dir, scan_interval).filter(
        F.col(DATE) <= history.start_of_day(day)
    )


def land_monthly_pull(
    spark: SparkSession, data_dir: str, interval: Interval = LATEST_MONTH
) -> DataFrame:
    """Land one month of the portal extract in the raw directory and read its records back."""
    landed_snapshot = _land_month(spark, data_dir, new_scratch_dir(spark), interval)
    records = (
        landed_snapshot.read()
        if landed_snapshot
        else inputs.incidents(spark, data_dir).filter("false")
    )
    return records.select(
        F.lit(interval.start.isoformat()[:7]).alias("month_folder"), "*"
    )


def load_first_year(
    spark: SparkSession, data_dir: str, run_day: date = FIRST_RUN_DAY
) -> DataFrame:
    """Run the initial history load, which covers a full year because no prior snapshot exists."""
    rolling_history = RollingHistory(spark, new_scratch_dir(spark))
    snapshot = rolling_history.pull_from(
        spread(read_table(spark, data_dir, "incidents")), run_day
    )
    return _with_run_date(snapshot.read(), run_day)


def merge_rolling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history snapshot after adding the monthly extract and dropping expired records."""
    base_dir = new_scratch_dir(spark)
    run_day = inputs.RUN_DAY
    existing_df = inputs.load_repartitioned_incidents(spark, data_dir)
    rolling_history = RollingHistory(spark, base_dir)
    rolling_history.advance(LATEST_MONTH.start, existing_df)
    landed_snapshot = _land_month(
        spark, data_dir, base_dir, rolling_history.interval_to_pull(run_day)
    )
    merged_df = (
        rolling_history.advance(run_day, landed_snapshot.read()).read()
        if landed_snapshot
        else existing_df.filter("false")
    )
    return _with_run_date(merged_df, run_day)


def backfill_monthly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill seven monthly runs and count each snapshot's records and arrests by month."""
    source_df = spread(read_table(spark, data_dir, "incidents"))
    snapshots = RollingHistory(spark, new_scratch_dir(spark)).backfill(
        source_df, BACKFILL_DAYS
    )
    run_dfs = [
        _with_run_date(snapshot.read(), date.fromisoformat(snapshot.key))
        for snapshot in snapshots
    ]
    return (
        reduce(DataFrame.union, run_dfs)
        .groupBy(RUN_DATE, month_key(F.col(DATE)).alias("incident_month"))
        .agg(F.count("*").alias("records"), F.count_if(LABEL).alias("arrests"))
    )


def upsert_revised_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract's new, late and revised records and return the latest row per incident."""
    table = CurrentIncidents(spark, new_scratch_dir(spark))
    table.load(inputs.load_repartitioned_incidents(spark, data_dir))
    table.merge(inputs.pages(spark, data_dir))
    return table.read()


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, late-arriving incidents and revisions missed by extracting on incident date."""
    return history.audit_late_records(inputs.incidents(spark, data_dir))


def _land_month(
    spark: SparkSession, data_dir: str, base_dir: str, interval: Interval
) -> Snapshot | None:
    stations = read_table(spark, data_dir, "stations")
    return land_extract(
        base_dir, interval.start, interval, inputs.pages(spark, data_dir), stations
    )


def _with_run_date(df: DataFrame, run_day: date) -> DataFrame:
    return df.selectExpr(f"DATE '{run_day}' AS {RUN_DATE}", "*")
