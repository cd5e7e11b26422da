"""Atomically committed Parquet snapshots, keyed by run date, batch or version.

    <root>/run_date=2025-08-01/attempt-0002-<id>/{train, test, manifest.json}

Each attempt writes to its own directory and commits by writing the manifest last. Readers use the
latest committed attempt. Nothing is overwritten or deleted, so a job can safely stop at any point
and rewriting a key creates no duplicates. Retention is left to the storage lifecycle policy.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.cluster import run_concurrently
from blotter.columns import RUN_DATE
from blotter.errors import NotFoundError
from blotter.sources import files

# Name of the main table in snapshots that are not a train/test split.
ROWS = "rows"
# Name of the table that holds rejected input.
QUARANTINE = "quarantine"

_MANIFEST = "manifest.json"

Key = str | int | date


@dataclass
class Snapshot:
    """The tables stored under one key. `reused` is True if loaded rather than newly written."""

    spark: SparkSession
    key: str
    folder: str
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    reused: bool = False

    @property
    def attempt(self) -> str:
        """The name of the attempt that wrote this snapshot."""
        return self.folder.rpartition("/")[2]

    def path(self, name: str) -> str:
        """Return the path of a table or fitted artifact."""
        if relative_path := self.tables.get(name, {}).get("path"):
            return f"{self.folder.rsplit('/', 2)[0]}/{relative_path}"
        return f"{self.folder}/{name}"

    def schema(self, name: str = ROWS) -> StructType:
        """Return a table's schema from the manifest."""
        return StructType.fromJson(self.tables[name])

    def read(self, *names: str) -> DataFrame:
        """Read one table, or the union of several tables with the same schema."""
        names = names or (ROWS,)
        return self.spark.read.schema(self.schema(names[0])).parquet(
            *map(self.path, names)
        )

    def count(self, *names: str) -> int:
        """Return the tables' row count, which comes from Parquet metadata without a column scan."""
        return self.read(*names).count()


class PendingSnapshot(Snapshot):
    """An in-progress snapshot that is not visible to readers until `commit`."""

    def write(self, df: DataFrame, name: str = ROWS) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        df.write.parquet(self.path(name))
        self.tables[name] = df.schema.jsonValue()
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.write(tables[name], name), tables
        )

    def commit(self) -> Snapshot:
        """Write the manifest, publishing everything written so far as the key's snapshot."""
        files.write_json(self.spark, self.path(_MANIFEST), self.tables)
        return Snapshot(self.spark, self.key, self.folder, self.tables)


class SnapshotStore:
    """A directory with one snapshot per key. Date and integer keys sort in their natural order."""

    def __init__(
        self, spark: SparkSession, root: str, key_name: str = RUN_DATE
    ) -> None:
        self.spark = spark
        self.root = root
        self.key_name = key_name

    def keys(self) -> list[str]:
        """Return the keys that have a committed snapshot, in ascending order."""
        return sorted(self._committed("*"))

    def get(self, key: Key) -> Snapshot | None:
        """Return the key's snapshot, or None if it was never committed or a table is missing."""
        key = _format_key(key)
        folder = self._committed(key).get(key)
        if folder is None:
            return None
        tables = files.read_json(self.spark, f"{folder}/{_MANIFEST}")
        snapshot = Snapshot(self.spark, key, folder, tables, reused=True)
        return (
            snapshot
            if all(files.exists(self.spark, snapshot.path(name)) for name in tables)
            else None
        )

    def latest(self, before: Key | None = None) -> Snapshot | None:
        """Return the snapshot with the highest key, optionally limited to keys below `before`."""
        keys = [
            key for key in self.keys() if before is None or key < _format_key(before)
        ]
        return next(filter(None, map(self.get, reversed(keys))), None)

    def require_latest(self) -> Snapshot:
        """Return the snapshot with the highest key, or raise `NotFoundError` if there is none."""
        snapshot = self.latest()
        if snapshot is None:
            raise NotFoundError(f"nothing complete is stored in {self.root}")
        return snapshot

    def next_number(self) -> int:
        """Return the next key for a store with sequential integer keys starting at 1."""
        return max(map(int, self.keys()), default=0) + 1

    def draft(self, key: Key) -> PendingSnapshot:
        """Start a new attempt, which supersedes the key's snapshot once it is committed."""
        key = _format_key(key)
        prefix = f"{self.root}/{self.key_name}={key}/attempt-"
        attempts = [
            int(path.rsplit("-", 2)[1]) for path in files.glob(self.spark, f"{prefix}*")
        ]
        next_attempt = max(attempts, default=0) + 1
        return PendingSnapshot(
            self.spark, key, f"{prefix}{next_attempt:04d}-{uuid.uuid4().hex}"
        )

    def put(self, key: Key, df: DataFrame) -> Snapshot:
        """Commit `df` as the key's snapshot, superseding any existing one."""
        pending = self.draft(key)
        pending.write(df)
        return pending.commit()

    def put_each(self, df: DataFrame, date_col: str) -> None:
        """Commit one snapshot per date in `date_col`, using a single partitioned write."""
        bulk_dir = f"bulk-{uuid.uuid4().hex}"
        dated = df.withColumn("_day", F.col(date_col).cast("date")).dropna(
            subset="_day"
        )
        dated.hint("rebalance", "_day").write.partitionBy("_day").parquet(
            f"{self.root}/{bulk_dir}"
        )
        for path in files.glob(self.spark, f"{self.root}/{bulk_dir}/_day=*"):
            key = path.rpartition("=")[2]
            pending = self.draft(key)
            pending.tables[ROWS] = df.schema.jsonValue() | {
                "path": f"{bulk_dir}/_day={key}"
            }
            pending.commit()

    def get_or_build(
        self, key: Key, build: Callable[[PendingSnapshot], object]
    ) -> Snapshot:
        """Return the key's existing snapshot, or write a new one with `build` and commit it."""
        if existing := self.get(key):
            return existing
        pending = self.draft(key)
        build(pending)
        return pending.commit()

    def read_all(self, name: str = ROWS) -> DataFrame:
        """Read one table across all snapshots in a single scan, for append-only stores."""
        schema = self.require_latest().schema(name)
        paths = [f"{folder}/{name}" for folder in self._committed("*").values()]
        return self.spark.read.schema(schema).parquet(*paths)

    def is_committed(self, key: str, attempt: str) -> bool:
        """Return whether the given attempt for a key was committed."""
        return files.exists(
            self.spark, f"{self.root}/{self.key_name}={key}/{attempt}/{_MANIFEST}"
        )

    def _committed(self, key_pattern: str) -> dict[str, str]:
        """Map each matching key to its latest committed directory (later attempts sort last)."""
        pattern = f"{self.root}/{self.key_name}={key_pattern}/attempt-*/{_MANIFEST}"
        folders = [path.rsplit("/", 1)[0] for path in files.glob(self.spark, pattern)]
        return {folder.split("/")[-2].partition("=")[2]: folder for folder in folders}


def _format_key(key: Key) -> str:
    return f"{key:010d}" if isinstance(key, int) else str(key)
