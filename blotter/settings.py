"""Tunable parameters for the feature pipeline and scoring."""

from dataclasses import dataclass

# A probability at or above this threshold is classified as an arrest.
DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for the monthly feature pipeline. Both sampling ratios are minority to majority."""

    window_days: int = 365
    test_share: float = 0.2
    split_seed: int = 42
    outlier_sigmas: float = 3.0
    oversample_ratio: float = 0.5
    undersample_ratio: float = 0.8
    smote_neighbours: int = 5
    # Values below 1 make SMOTE use approximate rather than exact nearest neighbours.
    smote_reach: float = 1.0
    balance_seed: int = 17
    information_threshold: float = 0.05
    information_seed: int = 42
    correlation_threshold: float = 0.65


DEFAULTS = FeatureSettings()
