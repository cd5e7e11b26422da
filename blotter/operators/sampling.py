"""Seeded sampling with exact sizes: train/test split, k-fold assignment and undersampling.

`randomSplit` and `sampleBy` give only approximate sizes, and their results depend on partitioning.
Here each row gets a pseudo-random value derived from its unique key, and the per-class cutoffs are
found by counting. Applying a cutoff is a simple comparison, so the rows are never sorted or
shuffled. The input is scanned several times, so it should be materialized or checkpointed.
"""

import itertools
import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.columns import LABEL, ROW_ID, SPLIT, TEST, TRAIN
from blotter.functions.draws import random_long
from blotter.operators.ordering import values_at_ranks
from blotter.settings import DEFAULTS

FOLD_COL = "fold"

ClassCounts = dict[Hashable, int]


@dataclass(frozen=True)
class ClassSizes:
    """Minority and majority class counts for a boolean label. On a tie, true is the minority."""

    minority_label: bool
    minority: int
    majority: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str = LABEL) -> "ClassSizes":
        """Count the rows in each class."""
        positives, negatives = df.agg(
            F.count_if(label_col), F.count_if(~F.col(label_col))
        ).first()
        return cls(
            positives <= negatives, min(positives, negatives), max(positives, negatives)
        )


def to_exact_fraction(value: float) -> Fraction:
    """Convert a float via its decimal string, so that 4 / 0.8 is exactly 5 and not just below."""
    return Fraction(str(value))


def stratified_split(
    df: DataFrame,
    test_fraction: float = DEFAULTS.test_share,
    seed: int = DEFAULTS.split_seed,
    label_col: str = LABEL,
    key_col: str = ROW_ID,
) -> DataFrame:
    """Add a stratified `split` column, assigning `test_fraction` of the rows (rounded up) to test.

    Test rows are allocated to classes by the largest remainder method. If the label column is
    absent, all rows are treated as one class.
    """

    def compute_test_sizes(counts: ClassCounts) -> dict[Hashable, list[int]]:
        total = sum(counts.values())
        num_test = math.ceil(total * to_exact_fraction(test_fraction))
        sizes = {label: num_test * count // total for label, count in counts.items()}
        by_remainder = sorted(
            counts, key=lambda c: (-(num_test * counts[c] % total), str(c))
        )
        rounded_up = by_remainder[: num_test - sum(sizes.values())]
        return {label: [size + (label in rounded_up)] for label, size in sizes.items()}

    strata = F.col(label_col) if label_col in df.columns else F.lit(True)
    split_index = _assign_strata_splits(
        df, strata, random_long(seed, "split", key_col), compute_test_sizes
    )
    return df.withColumn(SPLIT, F.when(split_index == 0, TEST).otherwise(TRAIN))


def split_by_date(df: DataFrame, timestamp_col: str, test_start_date: str) -> DataFrame:
    """Add a `split` column: train before `test_start_date`, otherwise test (including nulls)."""
    is_train = F.col(timestamp_col) < F.lit(test_start_date).cast("timestamp_ntz")
    return df.withColumn(SPLIT, F.when(is_train, TRAIN).otherwise(TEST))


def stratified_folds(
    df: DataFrame,
    num_folds: int = 3,
    seed: int = DEFAULTS.split_seed,
    label_col: str = LABEL,
    key_col: str = ROW_ID,
) -> DataFrame:
    """Add a zero-based `fold` column. Fold sizes differ by at most one, per class and overall."""

    def compute_fold_sizes(counts: ClassCounts) -> dict[Hashable, list[int]]:
        # Distribute remainder rows round-robin, continuing the cycle across classes.
        fold_cycle = itertools.cycle(range(num_folds))
        sizes = {}
        for label in sorted(counts, key=str):
            base_size, remainder = divmod(counts[label], num_folds)
            larger_folds = set(itertools.islice(fold_cycle, remainder))
            sizes[label] = [
                base_size + (fold in larger_folds) for fold in range(num_folds - 1)
            ]
        return sizes

    fold = _assign_strata_splits(
        df, F.col(label_col), random_long(seed, "folds", key_col), compute_fold_sizes
    )
    return df.withColumn(FOLD_COL, fold)


def undersample(
    df: DataFrame,
    ratio: float = DEFAULTS.undersample_ratio,
    seed: int = DEFAULTS.balance_seed,
    label_col: str = LABEL,
    key_col: str = ROW_ID,
    sizes: ClassSizes | None = None,
) -> DataFrame:
    """Add a `kept` flag, true for all minority rows and as many majority rows as `ratio` allows.

    Pass `sizes` to override the class counts when the minority is about to be oversampled.
    """
    sizes = sizes or ClassSizes.of(df, label_col)
    sample_size = min(
        sizes.majority, math.floor(sizes.minority / to_exact_fraction(ratio))
    )
    is_minority = F.col(label_col) == sizes.minority_label
    split_index = _assign_strata_splits(
        df.filter(~is_minority),
        F.lit(True),
        random_long(seed, "undersample", key_col),
        lambda counts: dict.fromkeys(counts, [sample_size]),
    )
    return df.withColumn("kept", is_minority | (split_index == 0))


def _assign_strata_splits(
    df: DataFrame,
    strata: Column,
    random_value: Column,
    compute_sizes: Callable[[ClassCounts], Mapping[Hashable, Sequence[int]]],
) -> Column:
    """Return each row's split index, assigned within its stratum by ascending `random_value`.

    `compute_sizes` returns each stratum's split sizes, omitting the last split, which gets the
    remaining rows.
    """
    cumulative_sizes: dict[Hashable, list[int]] = {}

    def compute_cutoff_ranks(counts: ClassCounts) -> dict[Hashable, list[int]]:
        for stratum, sizes in compute_sizes(counts).items():
            cumulative_sizes[stratum] = list(itertools.accumulate(sizes))
        return {
            stratum: [rank for rank in ranks if rank > 0]
            for stratum, ranks in cumulative_sizes.items()
        }

    random_df = df.select(strata.alias("group"), random_value.alias("value"))
    split_index = F.when(F.lit(False), 0)
    for stratum, cutoffs in values_at_ranks(random_df, compute_cutoff_ranks).items():
        num_empty_splits = F.lit(len(cumulative_sizes[stratum]) - len(cutoffs))
        cutoffs_exceeded = sum(
            ((random_value > cutoff).cast("int") for cutoff in cutoffs),
            num_empty_splits,
        )
        split_index = split_index.when(strata.eqNullSafe(stratum), cutoffs_exceeded)
    return split_index.otherwise(0)
