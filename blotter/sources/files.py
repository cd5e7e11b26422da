"""Helpers for small JSON files and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON value written by `write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a value to a new JSON file."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()
    rename(spark, temp_path.toString(), path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, failing if the destination already exists."""
    fs, dest_path = _resolve_hadoop_path(spark, new_path)
    if fs.exists(dest_path) or not fs.rename(
        _resolve_hadoop_path(spark, path)[1], dest_path
    ):
        raise FileExistsError(new_path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
