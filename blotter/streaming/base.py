"""Base classes for streaming jobs: file source, checkpoint recovery and exactly-once batches."""

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.sources.snapshots import PendingSnapshot, SnapshotStore
from blotter.sources.tables import SCHEMAS


@dataclass
class StreamJob(ABC):
    """Streams Parquet files from the `inbox` directory into a table in `folder`.

    The checkpoint is also stored in `folder`, so a restarted job resumes without losing or
    duplicating rows. No job sets a watermark, because late data must never be dropped.
    """

    # Names of the input table, which defines the schema of incoming files, and the output table.
    source: ClassVar[str]
    target: ClassVar[str]

    spark: SparkSession
    inbox: str
    folder: str
    _: KW_ONLY
    files_per_batch: int = 1000

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process the available files and stop, or trigger at an `interval` such as '1 minute'."""
        stream_df = (
            self.spark.readStream.schema(SCHEMAS[self.source])
            .option("maxFilesPerTrigger", self.files_per_batch)
            # By default, Spark skips files that are more than a week older than the newest one.
            .option("maxFileAge", "36500d")
            .parquet(self.inbox)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = f"{self.folder}/progress/{self.target}"
        return (
            self._writer(stream_df)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_dir)
        )

    def catch_up(self) -> None:
        """Process all available files, blocking until done."""
        self.start().awaitTermination()

    def replay(self, df: DataFrame) -> None:
        """Backfill by appending `df` to the input directory as new files and processing them."""
        df.write.mode("append").parquet(self.inbox)
        self.catch_up()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class SnapshotStreamJob(StreamJob):
    """A job that commits each batch's tables atomically and exactly once, even on replay."""

    @property
    def batches(self) -> SnapshotStore:
        """The store that holds one snapshot per committed batch."""
        return SnapshotStore(self.spark, f"{self.folder}/{self.target}", "batch")

    def read(self) -> DataFrame:
        return self.batches.read_all()

    @abstractmethod
    def _write_batch(self, batch: DataFrame, pending: PendingSnapshot) -> None:
        """Write the output tables of one micro-batch."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._commit_once)

    def _commit_once(self, batch: DataFrame, batch_id: int) -> None:
        if self.batches.get_or_build(
            batch_id, partial(self._write_batch, batch)
        ).reused:
            # A replayed batch must still be evaluated so that Spark updates the state store.
            batch.write.format("noop").mode("append").save()
