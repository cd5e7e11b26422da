"""Key index for deduplicating writes to an append-only store; cost scales with the new rows.

    <root>/ledger/month=2025-07/entry=<day bitmask>_<snapshot key>_<attempt>/

Duplicate rows share the same timestamp, so a batch only needs to be checked against entries that
overlap its days. An entry's name contains a bitmask with one bit per day of the month, and the
entry is ignored until the snapshot that wrote it is committed.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cluster import broadcast_if_small, checkpoint
from blotter.functions.calendar import month_key
from blotter.sources import files
from blotter.sources.snapshots import PendingSnapshot, SnapshotStore


class KeyIndex:
    """Tracks the row keys in a store's snapshots, indexed by the day of `time_col`."""

    def __init__(self, store: SnapshotStore, key: Sequence[str], time_col: str) -> None:
        self._store = store
        self._key = list(key)
        self._month = F.coalesce(month_key(F.col(time_col)), F.lit("none")).alias(
            "month"
        )
        self._day_bit = F.expr(f"shiftleft(1L, nvl(day({time_col}), 0))")

    def admit(self, df: DataFrame, pending_snapshot: PendingSnapshot) -> DataFrame:
        """Drop rows whose key was ever committed, and index the rest under `pending_snapshot`."""
        df = checkpoint(df)
        day_masks = dict(df.groupBy(self._month).agg(F.bit_or(self._day_bit)).collect())
        # A pending snapshot supersedes earlier attempts at its snapshot key, so skip their entries.
        if entry_paths := [
            path
            for path in self.entries(day_masks)
            if f"_{pending_snapshot.key}_attempt" not in path
        ]:
            batch_keys_df = df.select(*self._key)
            stored_keys_df = self._store.spark.read.schema(
                batch_keys_df.schema
            ).parquet(*entry_paths)
            # Semi-join first so that a small batch does not force a shuffle of the stored keys.
            duplicate_keys_df = stored_keys_df.join(
                broadcast_if_small(batch_keys_df), self._key, "left_semi"
            )
            df = checkpoint(
                df.join(duplicate_keys_df, self._key, "left_anti").select(*df.columns)
            )

        entry_names = [
            f"{mask}_{pending_snapshot.key}_{pending_snapshot.attempt}"
            for mask in day_masks.values()
        ]
        entry_by_month = F.map_from_arrays(
            F.lit(list(day_masks)), F.lit(entry_names)
        ).cast("map<string,string>")
        index_df = df.select(*self._key, self._month).withColumn(
            "entry", entry_by_month[F.col("month")]
        )
        writer = index_df.hint("rebalance", "month").write.partitionBy("month", "entry")
        writer.parquet(f"{self._store.root}/ledger", mode="append")
        return df

    def entries(self, day_masks: dict[str, int]) -> Iterator[str]:
        """Yield the paths of committed entries that overlap the given per-month day bitmasks."""
        for month, mask in day_masks.items():
            month_dir = f"{self._store.root}/ledger/month={month}"
            for path in files.glob(self._store.spark, f"{month_dir}/entry=*"):
                entry_mask, snapshot_key, attempt = path.rpartition("=")[2].split("_")
                if int(entry_mask) & mask and self._store.is_committed(
                    snapshot_key, attempt
                ):
                    yield path
