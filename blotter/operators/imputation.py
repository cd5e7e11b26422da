"""Impute missing values with constants, medians or modes."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from blotter.columns import UNKNOWN
from blotter.functions.numeric import all_finite
from blotter.functions.sql_text import quoted
from blotter.operators.fitted import JsonSerializable
from blotter.operators.ordering import values_at_ranks
from blotter.operators.profiling import value_counts


@dataclass(frozen=True)
class GapFiller(JsonSerializable):
    """Imputes nulls with the per-column values in `fills`. A float makes the column a double."""

    fills: dict[str, str | float | None]

    @classmethod
    def with_medians(cls, df: DataFrame, columns: Sequence[str]) -> "GapFiller":
        """Fit the exact median of each column, or None if it has no finite values.

        An even count uses the mean of the two middle values. Spark's `median` is avoided because
        it would hold all of a column's distinct values in a single task.
        """
        as_doubles = F.array(*columns).cast("array<double>")
        values_df = df.select(F.posexplode(as_doubles).alias("group", "value"))
        midpoints = values_at_ranks(
            values_df.filter(all_finite(["value"])),
            lambda sizes: {
                group: [(n + 1) // 2, n // 2 + 1] for group, n in sizes.items()
            },
        )
        return cls(
            {
                name: fmean(midpoints[i]) if i in midpoints else None
                for i, name in enumerate(columns)
            }
        )

    @classmethod
    def with_modes(cls, df: DataFrame, columns: Sequence[str]) -> "GapFiller":
        """Fit the mode of each column, breaking ties by the smallest value.

        A column with no values falls back to 'UNKNOWN' for strings and 0 otherwise.
        """
        return cls.with_modes_of(value_counts(df, columns), columns)

    @classmethod
    def with_modes_of(cls, counts_df: DataFrame, columns: Sequence[str]) -> "GapFiller":
        """Fit modes as in `with_modes`, from precomputed `value_counts` that include `columns`."""
        modes_df = counts_df.selectExpr(
            *[
                f"min_by({name}, struct(-records, {name})) FILTER (WHERE {name} IS NOT NULL)"
                for name in map(quoted, columns)
            ]
        )
        fill_values = dict(zip(columns, modes_df.first(), strict=True))
        for name in columns:
            if fill_values[name] is None:
                is_string = isinstance(counts_df.schema[name].dataType, StringType)
                fill_values[name] = UNKNOWN if is_string else 0
        return cls(fill_values)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute nulls in the fitted columns, skipping any that `df` does not have."""
        null_double = F.lit(None).cast("double")
        return df.withColumns(
            {
                name: F.coalesce(
                    name, null_double if fill_value is None else F.lit(fill_value)
                )
                for name, fill_value in self.fills.items()
                if name in df.columns
            }
        )
