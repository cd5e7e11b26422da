"""Train/test pairs and selection of the latest complete run from stored feature rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.columns import FEATURES, LABEL, RUN_DATE, SPLIT, TEST, TRAIN
from blotter.functions.numeric import all_finite
from blotter.operators.validation import require_feature_columns
from blotter.sources.snapshots import Snapshot


@dataclass(frozen=True)
class Pair:
    """A train set and a test set. Whatever is fitted is fitted on `train` alone."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Pair":
        """Split `df` into train and test sets by its `split` column."""
        return cls(df.filter(df[SPLIT] == TRAIN), df.filter(df[SPLIT] == TEST))

    @classmethod
    def stored_in(cls, snapshot: Snapshot) -> "Pair":
        """Read the train and test tables from a stage's snapshot."""
        return cls(snapshot.read(TRAIN), snapshot.read(TEST))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Pair":
        """Apply the same transformation to both sets."""
        return Pair(func(self.train), func(self.test))


@dataclass(frozen=True)
class FeatureRun:
    """One run's train and test data: complete `rows`, and those `omitted` for missing values."""

    run_date: date | None
    rows: DataFrame
    omitted: DataFrame

    @property
    def pair(self) -> Pair:
        """The complete rows, split into train and test sets."""
        return Pair.of(self.rows)


def get_latest_complete_run(
    features_df: DataFrame, features: Sequence[str] = FEATURES
) -> FeatureRun:
    """Return the latest run that has both splits, skipping partially written runs.

    If there is no such run, `run_date` is None and all DataFrames are empty. The date is applied
    as a literal filter, which enables partition pruning on a table partitioned by run date.
    """
    require_feature_columns(features_df, features, LABEL)
    run_date = (
        features_df.groupBy(RUN_DATE)
        .agg(
            F.expr(
                f"bool_or({SPLIT} = '{TRAIN}') AND bool_or({SPLIT} = '{TEST}') AS complete"
            )
        )
        .filter("complete")
        .agg(F.max(RUN_DATE))
        .first()[0]
    )
    run_df = features_df.filter(
        (F.col(RUN_DATE) == run_date) & F.col(SPLIT).isin(TRAIN, TEST)
    )
    is_complete = all_finite(features) & F.isnotnull(LABEL)
    return FeatureRun(run_date, run_df.filter(is_complete), run_df.filter(~is_complete))
