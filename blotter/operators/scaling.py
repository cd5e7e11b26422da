"""Transformers fitted from a mean and standard deviation: outlier removal and standardization."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.numeric import all_finite
from blotter.functions.sql_text import double, quoted
from blotter.operators.fitted import JsonSerializable
from blotter.settings import DEFAULTS


@dataclass(frozen=True)
class SigmaBounds(JsonSerializable):
    """Outlier bounds at mean +/- N sample standard deviations; None with fewer than two values."""

    column: str
    lower: float | None
    upper: float | None

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, num_stddevs: float = DEFAULTS.outlier_sigmas
    ) -> "SigmaBounds":
        """Fit the bounds on finite values only, since a single infinity would invalidate them."""
        finite_df = df.filter(all_finite([column]))
        mean, stddev = _compute_mean_and_stddev(finite_df, [column], "stddev_samp")[
            column
        ]
        if stddev is None:
            return cls(column, None, None)
        return cls(column, mean - num_stddevs * stddev, mean + num_stddevs * stddev)

    def holds(self) -> Column:
        """Return a predicate for values within the bounds, inclusive. Nulls evaluate to false."""
        return F.col(self.column).between(self.lower, self.upper).eqNullSafe(True)

    def as_columns(self) -> list[Column]:
        """Return `lower_bound` and `upper_bound` as literal columns for reports."""
        bounds = {"lower_bound": self.lower, "upper_bound": self.upper}
        return [
            F.lit(bound).cast("double").alias(name) for name, bound in bounds.items()
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop the outliers."""
        return df.filter(self.holds())


@dataclass(frozen=True)
class StandardScaler(JsonSerializable):
    """Replaces each column with `<name>_standardized`, with mean 0 and population stddev 1.

    MLlib's scaler operates on vectors and uses the sample standard deviation instead.
    """

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "StandardScaler":
        """Fit all columns in one pass. A standard deviation of 0 is replaced with 1."""
        stats = _compute_mean_and_stddev(train_df, columns, "stddev_pop")
        return cls(
            means={name: mean or 0.0 for name, (mean, _) in stats.items()},
            deviations={name: stddev or 1.0 for name, (_, stddev) in stats.items()},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the standardized columns and drop the originals."""
        standardized_exprs = [
            f"({quoted(name)} - {double(mean)}) / {double(self.deviations[name])}"
            f" AS {quoted(name + '_standardized')}"
            for name, mean in self.means.items()
        ]
        return df.selectExpr("*", *standardized_exprs).drop(*self.means)


def _compute_mean_and_stddev(
    df: DataFrame, columns: Sequence[str], stddev_func: str
) -> dict[str, tuple[float | None, float | None]]:
    """Return each column's mean and stddev, with no floating-point error for constant columns."""
    stats = df.selectExpr(
        *[
            f"if(min({name}) = max({name}), array(double(min({name})), 0 * {stddev_func}({name})),"
            f" array(avg({name}), {stddev_func}({name})))"
            for name in map(quoted, columns)
        ]
    ).first()
    return {
        name: tuple(column_stats)
        for name, column_stats in zip(columns, stats, strict=True)
    }
