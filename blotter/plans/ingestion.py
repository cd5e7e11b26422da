"""Ingest extracted records into the raw landing zone, the rolling history and the current table."""

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.cluster import checkpoint
from blotter.columns import DATE, INCIDENT_ID, UPDATED_ON, VERSION_KEY
from blotter.operators.fitted import JsonSerializable
from blotter.operators.history import (
    Interval,
    get_latest_versions,
    start_of_day,
    merge_rolling_window,
    upsert,
)
from blotter.settings import DEFAULTS
from blotter.sources import files
from blotter.sources.incidents import (
    filter_incidents_between,
    parse_raw_incidents,
    parse_sites,
)
from blotter.sources.portal import read_pages
from blotter.sources.snapshots import (
    QUARANTINE,
    ROWS,
    PendingSnapshot,
    Snapshot,
    SnapshotStore,
)
from blotter.sources.tables import RAW_INCIDENT_SCHEMA, ValidationResult

log = logging.getLogger(__name__)

STATIONS = "stations"

_LINEAGE_COLUMNS = ("page_id", "record_index")
# Partition IDs wrap at this limit, so outlier incident IDs cannot create unbounded directories.
_MAX_RANGES = 2**17


def validate_extract(
    pages_df: DataFrame, required_cols: Sequence[str]
) -> ValidationResult:
    """Parse an extract and accept the records with no nulls in `required_cols`.

    Invalid records and malformed pages are rejected with a `reason` and their raw `content`.
    """
    records_df, bad_pages_df = read_pages(pages_df)
    parsed_df = parse_raw_incidents(
        records_df.withColumn("content", F.to_json(F.struct(*RAW_INCIDENT_SCHEMA)))
    )
    reason = F.coalesce(
        *[F.when(F.isnull(name), f"no_{name}") for name in required_cols]
    )
    bad_records_df = parsed_df.select(
        *_LINEAGE_COLUMNS, reason.alias("reason"), "content"
    ).dropna(subset="reason")
    return ValidationResult(
        accepted=parsed_df.filter(reason.isNull()).drop("content"),
        rejected=bad_records_df.union(
            bad_pages_df.selectExpr("page_id", "NULL", "'bad_page'", "body")
        ),
    )


def write_stations(folder: str, stations_df: DataFrame) -> Snapshot:
    """Parse a raw station list and write it as the latest revision of the station table."""
    store = SnapshotStore(stations_df.sparkSession, f"{folder}/{STATIONS}", "revision")
    return store.put(store.next_number(), parse_sites(stations_df))


def land_extract(
    folder: str,
    month: date,
    interval: Interval,
    pages_df: DataFrame,
    stations_df: DataFrame,
) -> Snapshot | None:
    """Write the extract's records within `interval` and the stations to the month's raw partition.

    A month that has already landed is left unchanged. If there are no records, nothing is written
    and None is returned, so the month can be extracted again.
    """
    store = SnapshotStore(pages_df.sparkSession, f"{folder}/raw", "month")
    month_key = month.isoformat()[:7]
    if existing_snapshot := store.get(month_key):
        return existing_snapshot
    valid_df, rejected_df = validate_extract(pages_df, (INCIDENT_ID, DATE))
    in_interval_df = valid_df.filter(interval.holds()).drop(*_LINEAGE_COLUMNS)
    if in_interval_df.isEmpty():
        log.warning("no_data: the pull has no records from %s to %s", *interval)
        return None
    pending = store.draft(month_key)
    pending.write_all(
        {
            ROWS: in_interval_df,
            STATIONS: parse_sites(stations_df),
            QUARANTINE: rejected_df,
        }
    )
    return pending.commit()


class ExistingHistory(NamedTuple):
    """Parsed incidents stored elsewhere that serve as the snapshot for `run_date`."""

    run_date: date
    rows: DataFrame


class RollingHistory:
    """Maintains one snapshot of the trailing year of parsed incidents per run date.

    If `existing_history` is given, the first run builds on it without copying it first.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days: int = DEFAULTS.window_days,
        existing_history: ExistingHistory | None = None,
    ) -> None:
        self.snapshots = SnapshotStore(spark, f"{folder}/merged")
        self._days = days
        self._existing = existing_history

    def interval_to_pull(self, run_date: date) -> Interval:
        """Return the interval since the previous run, or the full window on the first run.

        Starting from the previous run means a missed run leaves no gap in the data.
        """
        if previous := self._before(run_date):
            return Interval(previous.run_date, run_date)
        return Interval.days_before(run_date, self._days)

    def advance(self, run_date: date, incremental_df: DataFrame) -> Snapshot:
        """Build the run's snapshot from the previous one plus `incremental_df`, minus expired rows.

        The first snapshot is `incremental_df` unchanged. An existing snapshot is reused.
        """

        def build(pending: PendingSnapshot) -> None:
            history_df = incremental_df
            if previous := self._before(run_date):
                history_df = merge_rolling_window(
                    previous.rows, incremental_df, run_date, self._days
                )
            pending.write(history_df)

        return self.snapshots.get_or_build(run_date, build)

    def pull_from(self, source_df: DataFrame, run_date: date) -> Snapshot:
        """Advance the history with the raw incidents in `source_df` within the run's interval."""
        return self.advance(
            run_date,
            filter_incidents_between(source_df, *self.interval_to_pull(run_date)),
        )

    def backfill(
        self, source_df: DataFrame, run_dates: Iterable[date]
    ) -> list[Snapshot]:
        """Replay past runs in order, each using only the records published before its run date."""
        return [
            self.pull_from(
                source_df.filter(F.col(UPDATED_ON) < start_of_day(run_date)), run_date
            )
            for run_date in sorted(run_dates)
        ]

    def _before(self, run_date: date) -> ExistingHistory | None:
        if previous := self.snapshots.latest(before=run_date):
            return ExistingHistory(date.fromisoformat(previous.key), previous.read())
        return self._existing


@dataclass(frozen=True)
class _RangeLayout(JsonSerializable):
    """Manifest of the ID range partitioning, with each partition's path relative to the store."""

    width: int
    schema: dict
    folders: dict[str, str]

    def number(self) -> Column:
        return F.expr(
            f"pmod({INCIDENT_ID} div {self.width}, {_MAX_RANGES}) AS id_range"
        )


class CurrentIncidents:
    """A table with the latest version of each incident, partitioned by ID range.

    A merge rewrites only the affected partitions and commits a revision that references the others
    in place. Commits are therefore atomic: readers see the old table or the new one, never a mix.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_range: int = 5_000_000
    ) -> None:
        self.revisions = SnapshotStore(spark, f"{folder}/current", "revision")
        self._spark = spark
        self._rows_per_range = rows_per_range

    def load(self, versions_df: DataFrame) -> None:
        """Initialize the table from parsed rows, deduplicating to each incident's latest version."""
        percentiles_expr = F.percentile_approx(
            F.col(INCIDENT_ID).cast("double"), [0.01, 0.99], 1000
        )
        row_count, id_bounds = versions_df.agg(F.count("*"), percentiles_expr).first()
        ids_per_row = (
            max((id_bounds[1] - id_bounds[0]) / row_count, 1) if id_bounds else 1
        )
        width = min(math.ceil(ids_per_row * self._rows_per_range), 2**63 - 1)
        layout = _RangeLayout(width, versions_df.schema.jsonValue(), {})
        latest_df = (
            get_latest_versions(versions_df)
            .select("*", layout.number())
            .hint("rebalance", "id_range")
        )
        self._commit(
            self.revisions.draft(self.revisions.next_number()), latest_df, layout
        )

    def read(self) -> DataFrame:
        """Read the table. `change_type` records how the last merge affected each row."""
        latest_revision = self.revisions.require_latest()
        layout = _RangeLayout.load(self._spark, latest_revision.path("ranges"))
        rewritten_ids = [
            partition_id
            for partition_id, path in layout.folders.items()
            if latest_revision.attempt in path
        ]
        unchanged_df = self._scan(layout, layout.folders.keys() - set(rewritten_ids))
        rewritten_df = self._scan(layout, rewritten_ids, "change_type")
        current_df = rewritten_df.unionByName(unchanged_df, allowMissingColumns=True)
        return current_df.fillna("unchanged", "change_type")

    def merge(self, pages_df: DataFrame) -> None:
        """Upsert an extract's new incidents and newer versions, regardless of incident date."""
        valid_df, rejected_df = validate_extract(pages_df, VERSION_KEY)
        changes_df = checkpoint(get_latest_versions(valid_df, _LINEAGE_COLUMNS))
        layout = _RangeLayout.load(
            self._spark, self.revisions.require_latest().path("ranges")
        )
        partition_ids_df = changes_df.select(layout.number()).distinct()
        affected_partitions = {str(row.id_range) for row in partition_ids_df.collect()}
        merged_df = upsert(
            self._scan(layout, affected_partitions & layout.folders.keys()), changes_df
        )
        pending = self.revisions.draft(self.revisions.next_number())
        pending.write(rejected_df, QUARANTINE)
        self._commit(pending, merged_df.select("*", layout.number()), layout)

    def _scan(
        self,
        layout: _RangeLayout,
        partition_ids: Iterable[str],
        *extra_string_cols: str,
    ) -> DataFrame:
        schema = StructType.fromJson(layout.schema)
        for name in extra_string_cols:
            schema.add(name, "string")
        paths = [
            f"{self.revisions.root}/{layout.folders[partition_id]}"
            for partition_id in partition_ids
        ]
        return self._spark.read.schema(schema).parquet(*paths)

    def _commit(
        self, pending: PendingSnapshot, df: DataFrame, layout: _RangeLayout
    ) -> None:
        df.write.partitionBy("id_range").parquet(pending.path(ROWS))
        written_paths = {
            path.rpartition("=")[2]: "/".join(path.split("/")[-4:])
            for path in files.glob(self._spark, f"{pending.path(ROWS)}/id_range=*")
        }
        replace(layout, folders=layout.folders | written_paths).save(
            self._spark, pending.path("ranges")
        )
        pending.commit()
