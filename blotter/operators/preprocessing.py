"""The transformers fitted during a feature build, bundled for scoring new incidents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.encoding import IncidentEncoder
from blotter.operators.imputation import GapFiller
from blotter.operators.scaling import StandardScaler


@dataclass(frozen=True)
class Preprocessor:
    """Transforms enriched incidents into features, with one output row per input row.

    Steps that add or remove rows (deduplication, trimming, balancing) apply only to training.
    """

    filler: GapFiller
    encoder: IncidentEncoder
    scaler: StandardScaler

    def transform(self, enriched_df: DataFrame) -> DataFrame:
        """Apply imputation, encoding and scaling, in that order."""
        return self.scaler.transform(
            self.encoder.transform(self.filler.transform(enriched_df))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save each fitted transformer under `path`."""
        self.filler.save(spark, f"{path}/filler")
        self.encoder.save(spark, f"{path}/encoder")
        self.scaler.save(spark, f"{path}/scaler")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load a preprocessor written by `save`."""
        return cls(
            GapFiller.load(spark, f"{path}/filler"),
            IncidentEncoder.load(spark, f"{path}/encoder"),
            StandardScaler.load(spark, f"{path}/scaler"),
        )
