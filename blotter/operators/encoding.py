"""Categorical feature encoders that are fitted on training data and can be saved and loaded."""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.cluster import get_broadcast_threshold, checkpoint, run_concurrently
from blotter.columns import (
    DISTANCE,
    ENCODED_FEATURES,
    FREQUENCY_ENCODED_COLUMNS,
    INDICATOR_FEATURES,
    ONE_HOT_COLUMNS,
    existing_columns,
)
from blotter.functions.calendar import weekday_sine
from blotter.functions.sql_text import quoted
from blotter.operators.fitted import JsonSerializable
from blotter.operators.imputation import GapFiller
from blotter.operators.profiling import value_counts
from blotter.sources import files

# A column has at most 1 / _HOT_KEY_MIN_FREQUENCY hot keys, which bounds the broadcast size.
_HOT_KEY_MIN_FREQUENCY = 1e-4
_BYTES_PER_ENTRY = 32


@dataclass(frozen=True)
class OneHotEncoder(JsonSerializable):
    """One-hot encodes columns, dropping the smallest training category of each as the baseline.

    Nulls and unseen categories are encoded as all zeros.
    """

    categories: dict[str, list[str | int]]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "OneHotEncoder":
        """Collect the categories of all columns in a single pass."""
        return cls.of_counts(value_counts(train_df, columns), columns)

    @classmethod
    def of_counts(cls, counts_df: DataFrame, columns: Sequence[str]) -> "OneHotEncoder":
        """Fit from `value_counts` output. Collects about one value per indicator to the driver."""
        category_table = (
            counts_df.filter(F.col("column_name").isin(*columns))
            .select(*columns)
            .toArrow()
        )
        return cls(
            {
                name: sorted(category_table[name].drop_null().to_pylist())
                for name in columns
            }
        )

    def indicators(self) -> dict[str, Column]:
        """Return indicator expressions keyed by `<column>_<value>` in snake case.

        Values that normalize to the same name share an indicator.
        """
        conditions_by_name = defaultdict(list)
        for column in self.categories:
            for value, name in self._names(column).items():
                conditions_by_name[name].append(
                    F.equal_null(F.col(column), F.lit(value))
                )
        return {
            name: reduce(or_, conditions).cast("double")
            for name, conditions in conditions_by_name.items()
        }

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add one column per indicator."""
        return rows.withColumns(self.indicators())

    def as_map(self) -> Column:
        """Return all indicators as a map column whose expression tree does not grow with them."""
        names_by_column = {column: self._names(column) for column in self.categories}
        zeros = {
            name: 0.0
            for names_by_value in names_by_column.values()
            for name in names_by_value.values()
        }
        name_lookups = [
            _constant_map(names_by_value, "string")[F.col(column).cast("string")]
            for column, names_by_value in names_by_column.items()
        ]

        def build_indicator_map(active_names: Column) -> Column:
            return F.transform_values(
                _constant_map(zeros, "double"),
                lambda name, zero: F.when(
                    F.array_contains(active_names, name), 1.0
                ).otherwise(zero),
            )

        # Wrap in a single-element array so the lookups run once per row, not once per indicator.
        return F.transform(F.array(F.array(*name_lookups)), build_indicator_map)[0]

    def _names(self, column: str) -> dict[str | int, str]:
        values = self.categories[column][1:]
        return {
            value: f"{column}_{value}".lower().replace(" ", "_") for value in values
        }


def _constant_map(entries: dict, value_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(entries)), f"map<string,{value_type}>")


@dataclass(frozen=True)
class FrequencyEncoder:
    """Adds `<column>_freq`, the value's relative frequency among non-null training values.

    Nulls and unseen values are encoded as 0. The frequencies stay distributed in `shares`. `sizes`
    holds the size in bytes of each column's lookup table, which determines the join strategy.
    """

    shares: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "FrequencyEncoder":
        """Compute the value frequencies of all columns in a single pass."""
        return cls.of_counts(checkpoint(value_counts(train_df, columns)), columns)

    @classmethod
    def of_counts(
        cls, counts_df: DataFrame, columns: Sequence[str]
    ) -> "FrequencyEncoder":
        """Fit from materialized `value_counts` output that covers `columns`."""
        counts_df = counts_df.filter(F.col("column_name").isin(*columns))
        summary_df = counts_df.groupBy("column_name").agg(
            F.sum("records"), F.sum(F.octet_length("category") + _BYTES_PER_ENTRY)
        )
        totals = dict.fromkeys(columns, 1)
        sizes = dict.fromkeys(columns, 0)
        for name, record_count, size_bytes in summary_df.collect():
            totals[name], sizes[name] = record_count, size_bytes
        totals_map = F.map_from_arrays(
            F.lit(list(totals)), F.lit(list(totals.values()))
        )
        frequency = F.col("records") / totals_map[F.col("column_name")]
        return cls(counts_df.select(*columns, frequency.alias("share")), sizes)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add `<column>_freq` for each fitted column by joining its lookup table."""
        broadcast_threshold = get_broadcast_threshold(rows.sparkSession)
        for name, size_bytes in self.sizes.items():
            lookup_df = self.shares.filter(f"{quoted(name)} IS NOT NULL").selectExpr(
                f"{quoted(name)} AS _value", f"share AS {quoted(name + '_freq')}"
            )
            join_fn = (
                _join_broadcast if size_bytes <= broadcast_threshold else _join_skewed
            )
            rows = join_fn(rows, name, lookup_df)
        return rows.fillna(0.0, [f"{name}_freq" for name in self.sizes])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the frequencies as Parquet and their metadata as JSON."""
        self.shares.write.parquet(f"{path}/shares")
        metadata = {"sizes": self.sizes, "schema": self.shares.schema.jsonValue()}
        files.write_json(spark, f"{path}/layout.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FrequencyEncoder":
        """Load an encoder written by `save`."""
        metadata = files.read_json(spark, f"{path}/layout.json")
        frequencies_df = spark.read.schema(
            StructType.fromJson(metadata["schema"])
        ).parquet(f"{path}/shares")
        return cls(frequencies_df, metadata["sizes"])


def _join_broadcast(rows: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    join_condition = F.expr(f"{quoted(column)} = _value")
    return rows.join(F.broadcast(lookup_df), join_condition, "left").drop("_value")


def _join_skewed(rows: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Broadcast-join the hot keys and shuffle-join the rare keys to avoid skew.

    Rows with a null or already matched key are salted to spread them across partitions, and match
    nothing in the shuffle join.
    """
    output_column = f"{column}_freq"
    hot_keys_df = lookup_df.filter(
        F.col(output_column) >= _HOT_KEY_MIN_FREQUENCY
    ).withColumnRenamed(output_column, "_common")
    rare_keys_df = lookup_df.filter(
        F.col(output_column) < _HOT_KEY_MIN_FREQUENCY
    ).withColumn("_unsalted", F.hash("_value"))
    needs_lookup = F.isnull("_common") & F.isnotnull(column)
    salt = F.when(needs_lookup, F.hash(column)).otherwise(F.spark_partition_id())
    return (
        _join_broadcast(rows, column, hot_keys_df)
        .withColumn("_salt", salt)
        .join(
            rare_keys_df,
            F.expr(f"{quoted(column)} = _value AND _salt = _unsalted"),
            "left",
        )
        .withColumn(output_column, F.coalesce("_common", output_column))
        .drop("_value", "_common", "_salt", "_unsalted")
    )


@dataclass(frozen=True)
class IncidentEncoder:
    """Encodes the modelling columns of cleaned incidents as numeric features.

    Distance is log-transformed, weekday is sine-encoded, season and period of day are one-hot
    encoded, `domestic` becomes 0 or 1, and high-cardinality columns are frequency encoded. The
    output always has the same six indicator columns, regardless of the training categories.
    """

    modes: GapFiller
    one_hot: OneHotEncoder
    frequencies: FrequencyEncoder

    @classmethod
    def fit(cls, train_df: DataFrame) -> "IncidentEncoder":
        """Fit in one pass over the training data, skipping missing frequency-encoded columns."""
        imputed_columns = ["day_of_week", *ONE_HOT_COLUMNS]
        frequency_columns = existing_columns(train_df, FREQUENCY_ENCODED_COLUMNS)
        counts_df = checkpoint(
            value_counts(train_df, [*imputed_columns, *frequency_columns])
        )
        fit_fns = [
            partial(GapFiller.with_modes_of, columns=imputed_columns),
            partial(OneHotEncoder.of_counts, columns=ONE_HOT_COLUMNS),
            partial(FrequencyEncoder.of_counts, columns=frequency_columns),
        ]
        return cls(
            *run_concurrently(
                train_df.sparkSession, lambda fit_fn: fit_fn(counts_df), fit_fns
            )
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace the source columns with their encodings and pass all other columns through."""
        indicators = self.one_hot.indicators()
        encoded_df = self.frequencies.transform(self.modes.transform(rows)).withColumns(
            {
                DISTANCE: F.log1p(DISTANCE),
                "day_of_week_sin": weekday_sine(F.col("day_of_week")),
                **{
                    name: indicators.get(name, F.lit(0.0))
                    for name in INDICATOR_FEATURES
                },
                "domestic_tag": F.expr("int(domestic IS TRUE)"),
            }
        )
        source_columns = {
            "day_of_week",
            "domestic",
            *ONE_HOT_COLUMNS,
            *FREQUENCY_ENCODED_COLUMNS,
        }
        passthrough_columns = [
            name for name in rows.columns if name not in source_columns
        ]
        return encoded_df.select(
            *passthrough_columns, *existing_columns(encoded_df, ENCODED_FEATURES)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the imputer and both encoders under `path`."""
        self.modes.save(spark, f"{path}/modes")
        self.one_hot.save(spark, f"{path}/categories")
        self.frequencies.save(spark, f"{path}/frequencies")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IncidentEncoder":
        """Load an encoder written by `save`."""
        return cls(
            GapFiller.load(spark, f"{path}/modes"),
            OneHotEncoder.load(spark, f"{path}/categories"),
            FrequencyEncoder.load(spark, f"{path}/frequencies"),
        )
