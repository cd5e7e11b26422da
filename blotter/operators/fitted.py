"""JSON serialization for small fitted state."""

from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from blotter.sources import files


class JsonSerializable:
    """Mixin that adds JSON persistence to a dataclass of numbers, strings, lists and dicts."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state to `<path>.json`."""
        files.write_json(spark, f"{path}.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an instance from `<path>.json`."""
        return cls(**files.read_json(spark, f"{path}.json"))
