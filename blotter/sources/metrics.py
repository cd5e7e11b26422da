"""Metrics table for job-reported metrics, with one row per run and metric name."""

import logging
from collections.abc import Mapping, Sequence
from numbers import Real

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from blotter.cluster import create_small_df
from blotter.functions.sql_text import quoted
from blotter.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)

_SCHEMA = "run string, name string, value double, text string"


class MetricsTable:
    """Stores numeric metrics in the `value` column and all other metrics in `text`.

    Metrics are written one report at a time. Writing a report again replaces the previous version,
    so reruns are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._reports = SnapshotStore(spark, f"{folder}/metrics", "report")

    def record(self, run: str, metrics: Mapping[str, object]) -> None:
        """Write the metrics of a single run."""
        log.info("%s: %s", run, metrics)
        rows = [
            (run, name, *_to_value_and_text(metric)) for name, metric in metrics.items()
        ]
        self._reports.put(run, create_small_df(self._spark, rows, _SCHEMA).coalesce(1))

    def record_rows(self, report: str, df: DataFrame, by: Sequence[str] = ()) -> None:
        """Write a report with one row per run, naming each run from `report` and `by` values."""
        run = F.concat_ws(
            "_", F.lit(report), *[F.col(name).cast("string") for name in by]
        )
        self.record_runs(report, df.withColumn("run", run).drop(*by))

    def record_runs(self, report: str, df: DataFrame) -> None:
        """Unpivot and write a report that already has a `run` column."""
        stack_args = [
            (
                f"'{column.name}', double({quoted(column.name)}), string(NULL)"
                if isinstance(column.dataType, NumericType)
                else f"'{column.name}', double(NULL), string({quoted(column.name)})"
            )
            for column in df.schema
            if column.name != "run"
        ]
        metrics = F.expr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (name, value, text)"
        )
        self._reports.put(report, df.select("run", metrics))

    def has(self, report: str) -> bool:
        """Return whether a report with this name exists."""
        return self._reports.get(report) is not None

    def read(self) -> DataFrame:
        """Return all stored metrics as `run`, `name`, `value` and `text`."""
        return self._reports.read_all()


def _to_value_and_text(metric: object) -> tuple[float | None, str | None]:
    if isinstance(metric, Real):
        return float(metric), None
    return None, None if metric is None else str(metric)
