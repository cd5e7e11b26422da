"""Mix corpus sources to target weights by upsampling and downsampling their documents."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cluster import get_broadcast_threshold
from blotter.errors import ConfigurationError
from blotter.functions.draws import uniform
from blotter.llm.frames import WORD_PATTERN, salted_join, settle, unique_column_name
from blotter.operators.ordering import with_row_number

Weights = Mapping[str | None, float] | Sequence[float]

_BYTES_PER_SOURCE = 64


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Mixture:
    """Per-source sampling rates for a corpus.

    `rates` has one row per `source`, with `documents`, `source_size`, `weight`, `target` and `rate`.
    A null source is treated as its own group, and a null size counts as 0.
    """

    source: str
    rates: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        size: Column,
        weights: Weights,
        budget: float = 1.0,
        max_repeats: float = 4.0,
        source: str = "source",
    ) -> "Mixture":
        """Allocate `budget` times the total `size` across sources in proportion to their weights.

        `weights` is either a mapping from source to weight, where missing sources get 0, or a
        sequence assigned round-robin to the sources in code point order with nulls last. Each target
        is capped at `max_repeats` times the source size. The excess is redistributed by weight, and
        is left unallocated only if all weighted sources are capped. A source of size 0 has rate 0.
        """
        values = list(weights.values() if isinstance(weights, Mapping) else weights)
        if not values or not all(
            0 <= value < math.inf for value in [*values, budget, max_repeats]
        ):
            raise ConfigurationError(
                "weights, budget and repeats must be finite and not negative"
            )
        totals_df = documents.groupBy(F.col(source).alias("source")).agg(
            F.count("*").alias("documents"),
            F.coalesce(F.sum(size), F.lit(0)).alias("source_size"),
        )
        weighted_df = _with_weights(settle(totals_df), weights)
        size_cap = F.col("source_size") * float(max_repeats)
        target = F.least(
            size_cap,
            F.col("weight") * _allocation_per_weight(weighted_df, size_cap, budget),
        )
        rate = F.least(
            F.zeroifnull(F.try_divide(target, "source_size")), F.lit(float(max_repeats))
        )
        return cls(
            source, settle(weighted_df.withColumns({"target": target, "rate": rate}))
        )

    def plan(
        self, documents: DataFrame, key: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Add each document's number of `copies`, along with its source's `source_size` and `target`.

        A document gets floor(rate) copies, plus one with probability equal to the fractional part of
        the rate. The draw is a hash of the seed and key, so it is the same across reruns and for rows
        with the same key, including null. Documents from unknown sources get no copies. Existing
        columns with the output names are overwritten.
        """
        join_key = unique_column_name("source", documents)
        rate_col = unique_column_name("share", documents)
        count_col = unique_column_name("documents", documents)
        keyed_df = documents.withColumn(join_key, F.array(self.source))
        rates_df = self.rates.select(
            F.array("source").alias(join_key),
            F.struct("source_size", "target", "rate").alias(rate_col),
            F.col("documents").alias(count_col),
        )
        name_bytes = F.zeroifnull(F.octet_length("source"))
        table_bytes = (
            self.rates.agg(F.sum(name_bytes + _BYTES_PER_SOURCE)).first()[0] or 0
        )
        if table_bytes <= get_broadcast_threshold(documents.sparkSession):
            joined_df = keyed_df.join(F.broadcast(rates_df), join_key, "left")
        else:
            joined_df = salted_join(
                keyed_df, rates_df, [join_key], count_col, key, "left"
            )
        rate = F.zeroifnull(F.col(rate_col)["rate"])
        has_extra_copy = uniform(seed, "mix", key) < rate - F.floor(rate)
        return joined_df.withColumns(
            {
                "source_size": F.col(rate_col)["source_size"],
                "target": F.col(rate_col)["target"],
                "copies": F.floor(rate) + has_extra_copy.cast("long"),
            }
        ).drop(join_key, rate_col, count_col)

    def transform(
        self, documents: DataFrame, key: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Replicate each row by its `copies` count from `plan`, preserving the input columns."""
        row_col = unique_column_name("row", documents)
        nested_df = documents.select(key, self.source, F.struct("*").alias(row_col))
        copies = F.col("copies").cast("int")
        return self.plan(nested_df, key, seed).select(
            F.inline(F.array_repeat(row_col, copies))
        )


def _with_weights(totals_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_json = json.dumps(
            [{"name": name, "weight": float(weights[name])} for name in weights]
        )
        weights_array = F.from_json(
            F.lit(weights_json), "array<struct<name:string,weight:double>>"
        )
        weights_df = totals_df.sparkSession.range(1).select(F.inline(weights_array))
        joined_df = totals_df.join(
            F.broadcast(weights_df), F.expr("source <=> name"), "left"
        )
        return joined_df.drop("name").fillna({"weight": 0.0})
    numbered_df = with_row_number(totals_df, "number", F.asc_nulls_last("source"))
    weight_cycle = F.lit([float(weight) for weight in weights])
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered_df.withColumn("weight", weight_cycle[weight_index]).drop("number")


def _allocation_per_weight(
    sources_df: DataFrame, size_cap: Column, budget: float
) -> float:
    """Compute the allocation per unit of weight, redistributing capped sources' excess (water-filling)."""
    allocation = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (size_cap <= F.col("weight") * allocation)
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, size_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        candidate = (
            (budget * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else allocation
        )
        if candidate <= allocation:
            return allocation
        allocation = candidate
