"""Numeric functions that Spark lacks, and division that is safe for zero in ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.sql_text import quoted

_DIGAMMA_SHIFT = 6


def all_finite(columns: Sequence[str]) -> Column:
    """Check that no column is null, NaN or infinite. Relies on Spark sorting NaN above infinity."""
    conditions = [f"abs(double({quoted(name)})) < double('inf')" for name in columns]
    return F.expr(f"({' AND '.join(conditions) or 'true'}) IS TRUE")


def fill_nulls_with_zero(columns: Sequence[str]) -> dict[str, Column]:
    """Return copies of the columns with nulls replaced by 0, keyed by new column names.

    Arithmetic on non-nullable columns needs no null checks, which keeps Spark's generated code for
    long expressions under the JVM's method size limit for JIT compilation.
    """
    return {
        f"_{name}_or_zero": F.expr(f"coalesce({quoted(name)}, 0D)") for name in columns
    }


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if `denominator` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or 0 if `total` is 0."""
    return ratio_or_zero(part * 100.0, total)


def digamma(column: str) -> Column:
    """Compute the digamma function for values >= 1, accurate to nine decimal places.

    The recurrence psi(x) = psi(x + 1) - 1/x shifts x to where the asymptotic series is accurate.
    """
    x = f"double({quoted(column)})"
    y = f"({x} + {_DIGAMMA_SHIFT})"
    correction = " + ".join(f"1 / ({x} + {offset})" for offset in range(_DIGAMMA_SHIFT))
    y_sq = f"({y} * {y})"
    series = (
        f"1 / (2 * {y}) + (1 - (0.1D - 1 / (21 * {y_sq})) / {y_sq}) / (12 * {y_sq})"
    )
    return F.expr(f"ln({y}) - ({series}) - ({correction})")
