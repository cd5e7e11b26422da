"""Feature selection by mutual information with the label and by pairwise correlation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from blotter.columns import REDUNDANT_FEATURES, LABEL
from blotter.operators.correlation import correlation_matrix
from blotter.operators.fitted import JsonSerializable
from blotter.operators.information import mutual_information
from blotter.settings import DEFAULTS, FeatureSettings


@dataclass(frozen=True)
class FeatureSelection(JsonSerializable):
    """Selects the features whose mutual information with the label exceeds a threshold.

    `scores` is in descending order and omits the features that were dropped before scoring.
    """

    candidates: list[str]
    scores: dict[str, float]
    threshold: float
    label: str = LABEL

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        redundant: Sequence[str] = REDUNDANT_FEATURES,
        settings: FeatureSettings = DEFAULTS,
        label_col: str = LABEL,
    ) -> "FeatureSelection":
        """Score all features except the `redundant` ones (see `find_redundant_features`)."""
        features_to_score = [name for name in features if name not in redundant]
        scores = mutual_information(
            train_df, features_to_score, label_col, settings.information_seed
        )
        return cls(list(features), scores, settings.information_threshold, label_col)

    @property
    def kept(self) -> list[str]:
        """The selected features, highest score first. May be empty."""
        return [name for name, score in self.scores.items() if score > self.threshold]

    @property
    def dropped(self) -> list[str]:
        """The features that were not selected, sorted by name."""
        return sorted(set(self.candidates) - set(self.kept))

    def transform(self, df: DataFrame) -> DataFrame:
        """Select the non-feature columns, the selected features and the label, in that order."""
        passthrough_cols = [
            name for name in df.columns if name not in {*self.candidates, self.label}
        ]
        return df.select(*passthrough_cols, *self.kept, self.label)

    def figures(self) -> dict[str, int | float | str]:
        """Return the counts and names of the selected and dropped features as metrics."""
        return {
            "original_features": len(self.candidates),
            "selected_features": len(self.kept),
            "dropped_features": len(self.dropped),
            "feature_reduction_pct": 100
            * len(self.dropped)
            / max(len(self.candidates), 1),
            "selected_list": ",".join(self.kept),
            "dropped_list": ",".join(self.dropped),
        }


class Redundancy(NamedTuple):
    """The retained feature that a redundant one correlates with, and their signed correlation."""

    kept_feature: str
    correlation: float


def find_redundant_features(
    train_df: DataFrame,
    features: Sequence[str],
    threshold: float = DEFAULTS.correlation_threshold,
) -> dict[str, Redundancy]:
    """Find features whose absolute correlation with an earlier retained one exceeds `threshold`."""
    correlations = {
        (row.feature_a, row.feature_b): row.correlation
        for row in correlation_matrix(train_df, features).dropna().collect()
    }
    retained: list[str] = []
    redundant = {}
    for name in features:
        correlated = [
            other
            for other in retained
            if abs(correlations.get((other, name), 0)) > threshold
        ]
        if correlated:
            redundant[name] = Redundancy(
                correlated[0], correlations[correlated[0], name]
            )
        else:
            retained.append(name)
    return redundant
