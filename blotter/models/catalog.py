"""Trainers with default hyperparameters for each classifier type, and a loader for saved models."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from blotter.models.adaboost import AdaBoostClassifier, fit_adaboost
from blotter.models.base import (
    METADATA_FILE,
    Classifier,
    ConstantClassifier,
    TrainingSet,
)
from blotter.models.knn import KnnClassifier, fit_knn
from blotter.models.linear import LinearSvmClassifier, LogisticClassifier
from blotter.models.newton import fit_bagged_logistic, fit_linear_svm, fit_logistic
from blotter.models.trees import (
    BoostingSettings,
    TreeClassifier,
    fit_boosted_trees,
    fit_decision_tree,
    fit_random_forest,
)
from blotter.sources import files

Trainer = Callable[[TrainingSet], Classifier]

TRAINERS: dict[str, Trainer] = {
    "logistic": fit_logistic,
    "knn": fit_knn,
    "linear_svm": fit_linear_svm,
    "decision_tree": fit_decision_tree,
    "random_forest": fit_random_forest,
    "bagged_logistic": fit_bagged_logistic,
    "adaboost": fit_adaboost,
    "boosted_trees": partial(fit_boosted_trees, settings=BoostingSettings(seed=42)),
}

_CLASSIFIER_TYPES = {
    classifier_type.__name__: classifier_type
    for classifier_type in (
        AdaBoostClassifier,
        ConstantClassifier,
        KnnClassifier,
        LinearSvmClassifier,
        LogisticClassifier,
        TreeClassifier,
    )
}


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the classifier saved at `path`, using the type recorded in its metadata."""
    metadata = files.read_json(spark, f"{path}/{METADATA_FILE}")
    return _CLASSIFIER_TYPES[metadata["kind"]].from_saved(
        spark, path, metadata["state"]
    )
