"""Streaming jobs for incoming incident files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blotter.cluster import checkpoint, create_small_df
from blotter.columns import DATE, UPDATED_ON, VERSION_KEY
from blotter.functions.calendar import month_key
from blotter.operators.history import Interval, drop_expired
from blotter.operators.profiling import daily_counts
from blotter.settings import DEFAULTS
from blotter.sources.incidents import parse_raw_incidents
from blotter.sources.ledger import KeyIndex
from blotter.sources.snapshots import PendingSnapshot
from blotter.sources.tables import SCHEMAS
from blotter.streaming.base import SnapshotStreamJob, StreamJob

MONTH_COL = "incident_month"

_UNDATED_PARTITION = "undated"
# Caps the files a batch adds per month partition, while spreading a skewed month across tasks.
_WRITERS_PER_MONTH = 16
_RAW_DATE_COL = "date_as_received"


class HistoryStream(StreamJob):
    """Appends parsed incidents to a history table partitioned by month.

    Rows without a valid date go to a separate partition of the same table, so a single commit
    covers both valid and quarantined rows.
    """

    source = "incidents"
    target = "history"

    def read(self) -> DataFrame:
        """Return the full history, excluding quarantined rows."""
        return (
            self._stored()
            .filter(F.col(MONTH_COL) != _UNDATED_PARTITION)
            .drop(_RAW_DATE_COL)
        )

    def read_window(self, as_of: date, days: int = DEFAULTS.window_days) -> DataFrame:
        """Return the rows within the retention window on `as_of`, pruning older partitions."""
        first_month = Interval.days_before(as_of, days).start.isoformat()[:7]
        return drop_expired(
            self.read().filter(F.col(MONTH_COL) >= first_month), as_of, days
        )

    def quarantine(self) -> DataFrame:
        """Return the rows without a valid date, including the raw date string."""
        return (
            self._stored()
            .filter(F.col(MONTH_COL) == _UNDATED_PARTITION)
            .drop(MONTH_COL)
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        salt = F.pmod(F.xxhash64(*VERSION_KEY), F.lit(_WRITERS_PER_MONTH))
        repartitioned = _with_month_partition(stream_df).repartition(MONTH_COL, salt)
        writer = repartitioned.writeStream.format("parquet").partitionBy(MONTH_COL)
        return writer.option("path", f"{self.folder}/{self.target}")

    def _stored(self) -> DataFrame:
        empty_df = _with_month_partition(
            create_small_df(self.spark, [], SCHEMAS[self.source])
        )
        stored = self.spark.read.schema(empty_df.schema).parquet(
            f"{self.folder}/{self.target}"
        )
        return stored.select(*empty_df.columns)


class DeduplicationStream(SnapshotStreamJob):
    """Parses and appends each incident version exactly once, however late its duplicates arrive.

    Seen keys are tracked in an index partitioned by publication date. Streaming `dropDuplicates`
    without a watermark would keep every key in state and send all copies of a row to one task.
    """

    source = "incidents"
    target = "versions"

    def _write_batch(self, batch: DataFrame, pending: PendingSnapshot) -> None:
        key_index = KeyIndex(self.batches, VERSION_KEY, UPDATED_ON)
        pending.write(parse_raw_incidents(key_index.admit(batch.distinct(), pending)))


class DailyCountStream(SnapshotStreamJob):
    """Maintains record and arrest counts per day and district.

    Each batch contains the new totals of the updated groups, which are upserted into the table.
    """

    source = "incidents"
    target = "daily_counts"

    def read(self) -> DataFrame:
        """Return the latest totals as `incident_day`, `district`, `records` and `arrests`."""
        return self.batches.require_latest().read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        totals = daily_counts(parse_raw_incidents(stream_df), by=["district"])
        return super()._writer(totals).outputMode("update")

    def _write_batch(self, batch: DataFrame, pending: PendingSnapshot) -> None:
        totals = checkpoint(batch)
        if previous := self.batches.get(int(pending.key) - 1) or self.batches.latest():
            stored = previous.read()
            join_cond = [
                stored[key].eqNullSafe(totals[key])
                for key in ("incident_day", "district")
            ]
            totals = stored.join(totals, join_cond, "left_anti").unionByName(totals)
        pending.write(totals.hint("rebalance"))


def _with_month_partition(raw_df: DataFrame) -> DataFrame:
    parsed = parse_raw_incidents(raw_df.withColumn(_RAW_DATE_COL, F.col(DATE)))
    return parsed.select(
        F.coalesce(month_key(F.col(DATE)), F.lit(_UNDATED_PARTITION)).alias(MONTH_COL),
        *raw_df.columns,
        F.when(F.isnull(DATE), F.col(_RAW_DATE_COL)).alias(_RAW_DATE_COL),
    )
