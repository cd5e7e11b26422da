"""Incident history operations: date intervals, rolling-window merges and record versioning."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.cluster import broadcast_if_small
from blotter.columns import DATE, INCIDENT_ID, LABEL, UPDATED_ON
from blotter.functions.calendar import month_key
from blotter.settings import DEFAULTS


def start_of_day(day: date) -> Column:
    """Return midnight on `day` as a TIMESTAMP_NTZ literal. A datetime is truncated to its date."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()[:10]} 00:00:00'")


class Interval(NamedTuple):
    """A half-open date interval from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    @classmethod
    def month_before(cls, day: date) -> "Interval":
        """Return the last full calendar month before `day`."""
        end = day.replace(day=1)
        return cls((end - timedelta(days=1)).replace(day=1), end)

    @classmethod
    def days_before(cls, day: date, days: int = DEFAULTS.window_days) -> "Interval":
        """Return the `days` days preceding `day`, excluding `day` itself."""
        return cls(day - timedelta(days=days), day)

    def holds(self, time_column: str = DATE) -> Column:
        """Return a predicate that is true when `time_column` falls within the interval."""
        timestamp = F.col(time_column)
        return (timestamp >= start_of_day(self.start)) & (
            timestamp < start_of_day(self.end)
        )


def drop_expired(
    incidents: DataFrame, day: date, days: int = DEFAULTS.window_days
) -> DataFrame:
    """Drop incidents more than `days` days old as of `day`. Future-dated rows are kept."""
    return incidents.filter(
        F.col(DATE) >= start_of_day(Interval.days_before(day, days).start)
    )


def merge_rolling_window(
    history_df: DataFrame,
    new_df: DataFrame,
    day: date,
    days: int = DEFAULTS.window_days,
) -> DataFrame:
    """Append new incidents to the history and drop expired ones, without deduplicating."""
    return drop_expired(
        history_df.unionByName(new_df, allowMissingColumns=True), day, days
    )


def get_latest_versions(
    versions: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per incident by `updated_on`, then `tie_breakers` descending.

    Spark also applies the rank limit before the shuffle, so an id with many rows causes no skew.
    """
    sort_cols = [F.desc(name) for name in (UPDATED_ON, *tie_breakers)]
    latest_first = Window.partitionBy(INCIDENT_ID).orderBy(*sort_cols)
    ranked_df = versions.withColumn("_rank", F.row_number().over(latest_first))
    return ranked_df.filter("_rank = 1").drop("_rank")


def upsert(current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert `changes_df` into `current_df`, recording each row's outcome in `change_type`.

    Both inputs must have one row per incident. A change replaces the whole current row, but only
    if it is strictly newer. If the changes are small enough to broadcast, `current_df` is not
    shuffled.
    """
    old_df, new_df = (
        df.select(INCIDENT_ID, F.struct(*current_df.columns).alias(side))
        for side, df in (("old", current_df), ("new", changes_df))
    )
    lookup_df = broadcast_if_small(new_df)
    existing_df = old_df.join(lookup_df, INCIDENT_ID, "left").selectExpr(
        f"if(new.{UPDATED_ON} > old.{UPDATED_ON}, 'updated', 'unchanged') AS change_type",
        "if(change_type = 'updated', new, old) AS merged",
    )
    matched_ids = current_df.select(INCIDENT_ID).join(
        lookup_df, INCIDENT_ID, "left_semi"
    )
    inserted_df = new_df.join(matched_ids, INCIDENT_ID, "left_anti").selectExpr(
        "'inserted'", "new"
    )
    return existing_df.union(inserted_df).select("merged.*", "change_type")


def audit_late_records(versions: DataFrame) -> DataFrame:
    """Count each month's late records and revisions that a pull at the start of the next misses.

    Each incident is assigned to a month by the date in its first version.
    """
    version_summary = versions.groupBy(INCIDENT_ID).agg(
        F.min_by(DATE, UPDATED_ON).alias(DATE),
        F.min(UPDATED_ON).alias("first_published"),
        F.max(UPDATED_ON).alias("last_published"),
        (F.max_by(LABEL, UPDATED_ON) & ~F.min_by(LABEL, UPDATED_ON)).alias(
            "arrest_gained"
        ),
    )
    return (
        version_summary.filter(f"{DATE} IS NOT NULL")
        .selectExpr("*", f"(last_day(date({DATE})) + 1)::timestamp_ntz AS pulled")
        .groupBy(month_key(F.col(DATE)).alias("incident_month"))
        .agg(
            F.expr("count(*) AS incidents"),
            F.expr("count_if(first_published >= pulled) AS late"),
            F.expr(
                "count_if(first_published < pulled AND last_published >= pulled)"
                " AS revised_after_pull"
            ),
            F.expr("count_if(arrest_gained) AS arrests_gained"),
        )
    )
