"""Wrappers for MLlib's gradient-boosted tree, random forest and decision tree classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from blotter.columns import PROBABILITY
from blotter.models.base import (
    LABEL_COL,
    FEATURES_COL,
    Classifier,
    ConstantClassifier,
    TrainingSet,
    with_feature_vector,
)

_MODEL_TYPES = {
    model_type.__name__: model_type
    for model_type in (
        GBTClassificationModel,
        RandomForestClassificationModel,
        DecisionTreeClassificationModel,
    )
}
_CLASS_PROBABILITIES_COL = "_class_probabilities"

# The default 32 bins are too coarse to separate frequency-encoded categories with similar values.
TREE_PARAMETERS = {"featuresCol": FEATURES_COL, "labelCol": LABEL_COL, "maxBins": 128}


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with log loss. `feature_share` applies per node."""

    max_depth: int = 3
    learning_rate: float = 0.2
    trees: int = 100
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    seed: int = 1337


DEFAULT_BOOSTING = BoostingSettings()


@dataclass(frozen=True)
class TreeClassifier(Classifier):
    """A classifier backed by an MLlib gradient-boosted, random forest or decision tree model."""

    model: Model

    @classmethod
    def from_saved(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        return cls(
            state["features"], _MODEL_TYPES[state["model_type"]].load(f"{path}/trees")
        )

    def _with_probability(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(with_feature_vector(df, self.features))
        probability = vector_to_array(scored_df[_CLASS_PROBABILITIES_COL])[1]
        return scored_df.withColumn(PROBABILITY, probability).drop(
            FEATURES_COL, _CLASS_PROBABILITIES_COL
        )

    def _gain_shares(self) -> Sequence[float]:
        return self.model.featureImportances.toArray()

    def _save_parts(self, spark: SparkSession, path: str) -> dict[str, Any]:
        self.model.save(f"{path}/trees")
        return {"features": self.features, "model_type": type(self.model).__name__}


def fit_boosted_trees(
    train: TrainingSet, settings: BoostingSettings = DEFAULT_BOOSTING
) -> Classifier:
    """Fit gradient-boosted trees. MLlib truncates lineage using the shared checkpoint directory."""
    estimator = GBTClassifier(
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        maxIter=settings.trees,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
        checkpointInterval=20,
        **TREE_PARAMETERS,
    )
    return _fit(estimator, train)


def fit_random_forest(
    train: TrainingSet, trees: int = 20, max_depth: int = 10, seed: int = 42
) -> Classifier:
    """Fit a random forest. Trees are trained in parallel, with one pass per level."""
    estimator = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, seed=seed, **TREE_PARAMETERS
    )
    return _fit(estimator, train)


def fit_decision_tree(
    train: TrainingSet, max_depth: int = 10, seed: int = 42
) -> Classifier:
    """Fit a single decision tree."""
    return _fit(
        DecisionTreeClassifier(maxDepth=max_depth, seed=seed, **TREE_PARAMETERS), train
    )


def _fit(estimator: Estimator, train: TrainingSet) -> Classifier:
    if not train.has_both_classes:
        return ConstantClassifier.fit(train)
    estimator.setProbabilityCol(_CLASS_PROBABILITIES_COL).setRawPredictionCol(
        ""
    ).setPredictionCol("")
    return TreeClassifier(train.features, estimator.fit(train.vectors()))
