"""The training set and base classifier, with shared scoring and persistence logic."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import checkpoint
from blotter.columns import LABEL, PREDICTION, PROBABILITY, ROW_ID
from blotter.functions.numeric import all_finite
from blotter.operators.validation import require_feature_columns
from blotter.settings import DECISION_THRESHOLD
from blotter.sources import files

FEATURES_COL = "_features"
LABEL_COL = "_label"
METADATA_FILE = "classifier.json"

# With n partitions, each holds about n times this many rows. Training makes hundreds of passes, so
# this keeps task scheduling and merge overhead proportional to the work done per task.
_LAYOUT_ROWS = 4_000
# Declare the label as binary so that MLlib skips a pass to infer the number of classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble `features`, in the given order, into an MLlib vector column."""
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="keep"
    )
    return assembler.transform(df)


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with no missing values, partitioned and checkpointed for reuse across fits."""

    rows: DataFrame
    features: list[str]
    size: int
    positives: int

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        num_partitions: int | None = None,
    ) -> "TrainingSet":
        """Partition and sort by `row_id`, making fits independent of input layout and cluster.

        MLlib samples per partition, so `num_partitions` acts as a hyperparameter of seeded models.
        It defaults to sqrt(row count / 4,000): 5 for 100,000 rows and 5,000 for 10^11.
        """
        require_feature_columns(train_df, features, LABEL)
        num_rows, num_positives = train_df.agg(F.count("*"), F.count_if(LABEL)).first()
        num_partitions = num_partitions or max(
            math.ceil(math.sqrt(num_rows / _LAYOUT_ROWS)), 1
        )
        df = train_df.select(ROW_ID, *features, LABEL).repartition(
            num_partitions, ROW_ID
        )
        return cls(
            checkpoint(df.sortWithinPartitions(ROW_ID)),
            list(features),
            num_rows,
            num_positives,
        )

    @property
    def has_both_classes(self) -> bool:
        """Whether the set contains both positive and negative examples."""
        return 0 < self.positives < self.size

    def vectors(self) -> DataFrame:
        """Return `row_id`, the feature vector and the label cast to double."""
        label = (
            F.col(LABEL)
            .cast("double")
            .alias(LABEL_COL, metadata=_BINARY_LABEL_METADATA)
        )
        return with_feature_vector(self.rows, self.features).select(
            ROW_ID, FEATURES_COL, label
        )


@dataclass(frozen=True)
class Classifier(ABC):
    """A fitted binary classifier and its ordered feature names."""

    features: list[str]

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `prediction`; both are null where a feature is not finite."""
        require_feature_columns(df, self.features)
        scored_df = self._with_probability(df)
        is_valid = all_finite(self.features)
        return scored_df.withColumns(
            {
                PROBABILITY: F.when(is_valid, F.col(PROBABILITY)),
                PREDICTION: F.when(is_valid, self._decision()),
            }
        )

    def importances(self) -> dict[str, float]:
        """Return normalised gain-based feature importances, sorted descending and then by name."""
        importances = zip(self.features, map(float, self._gain_shares()), strict=True)
        return dict(sorted(importances, key=lambda item: (-item[1], item[0])))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its feature order to a new directory for `load_classifier`."""
        metadata = {"kind": type(self).__name__, "state": self._save_parts(spark, path)}
        files.write_json(spark, f"{path}/{METADATA_FILE}", metadata)

    @classmethod
    def from_saved(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        """Restore the model from the state and artifacts produced by `_save_parts`."""
        return cls(**state)

    @abstractmethod
    def _with_probability(self, df: DataFrame) -> DataFrame:
        """Add `probability`. Rows with missing features may get any value but must not raise."""

    def _decision(self) -> Column:
        return F.col(PROBABILITY) >= DECISION_THRESHOLD

    def _gain_shares(self) -> Sequence[float]:
        return [0.0] * len(self.features)

    def _save_parts(self, spark: SparkSession, path: str) -> dict[str, Any]:
        """Write any model artifacts under `path` and return the JSON-serialisable state."""
        return asdict(self)


@dataclass(frozen=True)
class ConstantClassifier(Classifier):
    """A constant-probability fallback for empty or single-class training sets."""

    probability: float

    @classmethod
    def fit(cls, train: TrainingSet) -> "ConstantClassifier":
        """Use the positive class rate as the probability, or 0.5 if the training set is empty."""
        return cls(train.features, train.positives / train.size if train.size else 0.5)

    def _with_probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PROBABILITY, F.lit(self.probability))
