"""Deduplicate records, impute nulls and drop rows that remain incomplete."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cluster import checkpoint_to_parquet
from blotter.columns import (
    MEDIAN_IMPUTED_COLUMNS,
    UNKNOWN_IMPUTED_COLUMNS,
    INCIDENT_ID,
    ROW_ID,
    UNKNOWN,
    existing_columns,
)
from blotter.functions.sql_text import quoted
from blotter.operators.imputation import GapFiller


def collapse_duplicates(df: DataFrame, id_column: str = INCIDENT_ID) -> DataFrame:
    """Deduplicate on all columns except the id, keeping the smallest id and adding a `copies` count.

    Ids repeat across versions and station ties, so each row also gets a surrogate `row_id`: a
    hash of its values, which are distinct at this point. It seeds downstream random sampling.
    """
    value_columns = [name for name in df.columns if name != id_column]
    # xxhash64 skips nulls, so null flags are needed to distinguish which column a value is in.
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, value_columns)
    )
    min_id_aggs = [
        F.min(name).alias(name) for name in existing_columns(df, [id_column])
    ]
    return (
        df.groupBy(*value_columns)
        .agg(*min_id_aggs, F.count("*").alias("copies"))
        .selectExpr(
            f"xxhash64({hash_args}) AS {ROW_ID}", *map(quoted, df.columns), "copies"
        )
    )


@dataclass(frozen=True)
class Cleaning:
    """The result of cleaning a dataset: cleaned rows, fitted imputer and summary statistics."""

    distinct: DataFrame
    filler: GapFiller

    @classmethod
    def of(
        cls,
        enriched_df: DataFrame,
        unknown_columns: Sequence[str] = UNKNOWN_IMPUTED_COLUMNS,
        median_columns: Sequence[str] = MEDIAN_IMPUTED_COLUMNS,
    ) -> "Cleaning":
        """Deduplicate the input and fit the imputer on the deduplicated rows."""
        # Materialize the null check as one flag so later passes need not scan every column.
        is_imputable = _all_not_null(
            [
                name
                for name in enriched_df.columns
                if name not in {*unknown_columns, *median_columns}
            ]
        )
        deduped_df = checkpoint_to_parquet(
            collapse_duplicates(enriched_df).withColumn("fillable", is_imputable)
        )
        median_imputer = GapFiller.with_medians(
            deduped_df, existing_columns(deduped_df, median_columns)
        )
        constant_fills = dict.fromkeys(
            existing_columns(deduped_df, unknown_columns), UNKNOWN
        )
        return cls(deduped_df, GapFiller(constant_fills | median_imputer.fills))

    @property
    def rows(self) -> DataFrame:
        """The deduplicated, imputed rows, excluding any that would still contain nulls."""
        complete_df = self.distinct.filter(self._ends_complete())
        return self.filler.transform(complete_df.drop("copies", "fillable"))

    def figures(self) -> dict[str, int]:
        """Count input records, removed duplicates, imputed nulls per column and dropped rows."""
        imputed_columns = [
            name
            for name, fill_value in self.filler.fills.items()
            if fill_value is not None
        ]
        counts_df = self.distinct.agg(
            F.expr("coalesce(sum(copies), 0) AS input_records"),
            F.expr("coalesce(sum(copies - 1), 0) AS duplicates_removed"),
            *[
                F.count_if(F.isnull(name)).alias(f"filled_{name}")
                for name in imputed_columns
            ],
            F.count_if(~self._ends_complete()).alias("incomplete_removed"),
        )
        return counts_df.first().asDict()

    def _ends_complete(self) -> Column:
        """Return a predicate for rows that have no nulls after imputation.

        A column without a median is entirely null, in which case no row is complete.
        """
        return F.col("fillable") & F.lit(None not in self.filler.fills.values())


def _all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )
