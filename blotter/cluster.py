"""Cluster utilities: shared scratch storage, checkpointing and size-checked broadcasts."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.errors import ConfigurationError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MIN_BROADCAST_BYTES = 2**20
_MAX_CONCURRENT_JOBS = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which all executors can reach.

    A local session without the setting gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="blotter-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for jobs with no working directory."""
    return f"{get_shared_dir(spark)}/workspace-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint `df` as Parquet, which is slower to write but allows column pruning on read."""
    spark = df.sparkSession
    path = new_scratch_dir(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def get_free_cache_bytes(spark: SparkSession) -> int:
    """Return the free on-heap storage memory across all executors, in bytes."""
    sc = spark.sparkContext._jsc.sc()
    return sum(
        status.onHeapMemRemaining().get()
        for status in sc.env().blockManager().master().getStorageStatus()
        if sc.isLocal() or not status.blockManagerId().isDriver()
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, above which operators use a fallback strategy.

    This is `spark.sql.autoBroadcastJoinThreshold` with a 1 MiB minimum. That setting is often
    disabled because Spark's size estimates are unreliable, whereas the sizes here are measured.
    """
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return max(threshold, _MIN_BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if its size is within the threshold."""
    df = checkpoint(df)
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    return (
        F.broadcast(df)
        if size_bytes <= get_broadcast_threshold(df.sparkSession)
        else df
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run `job` for each item in a thread pool, so that short stages keep the cluster busy."""
    with ThreadPoolExecutor(min(max_workers, _MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
