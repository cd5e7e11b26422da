"""Tests for train/test splits, cross-validation folds and class rebalancing."""

from collections import Counter

import numpy as np
import pytest

from blotter.errors import DataQualityError
from blotter.operators import balancing
from blotter.operators.balancing import balance, smote
from blotter.operators.sampling import stratified_folds, stratified_split, undersample
from tests.support import assert_rows_equal, get_executed_plan, to_sorted_tuples

FEATURES = ["x", "y"]


@pytest.fixture
def classes(spark):
    """Return a factory for DataFrames with the given class sizes and pseudo-random features."""

    def make_labelled_df(num_negatives, num_positives):
        return spark.range(num_negatives + num_positives).selectExpr(
            "id AS row_id",
            "hash(id, 1) / 1e9 AS x",
            "hash(id, 2) / 1e9 AS y",
            f"id >= {num_negatives} AS arrest",
        )

    return make_labelled_df


def _counts(df, *columns):
    return Counter(to_sorted_tuples(df.select(*columns)))


@pytest.mark.parametrize(
    "sizes, in_test",
    [
        ((843, 158), (169, 32)),
        ((9, 1), (2, 0)),
        ((15, 0), (3, 0)),
        ((0, 1), (0, 1)),
        ((0, 0), (0, 0)),
    ],
)
def test_split_sizes_are_exact(classes, sizes, in_test):
    counts = _counts(stratified_split(classes(*sizes)), "split", "arrest")
    assert (counts["test", False], counts["test", True]) == in_test
    assert counts.total() == sum(sizes)


def test_split_is_random_reproducible_and_avoids_shuffle(classes):
    df = classes(20_000, 4000)
    split_df = stratified_split(df)
    assert "Exchange" not in get_executed_plan(split_df)
    assert_rows_equal(
        stratified_split(df.repartition(3, "x")), to_sorted_tuples(split_df)
    )
    blocks_df = split_df.where("split = 'test'").selectExpr("row_id DIV 2000 AS block")
    assert all(330 < count < 470 for count in _counts(blocks_df, "block").values())
    assert to_sorted_tuples(stratified_split(df, seed=1)) != to_sorted_tuples(split_df)


def test_split_without_label_column_is_unstratified(classes):
    assert (
        _counts(stratified_split(classes(8, 3).drop("arrest")), "split")["test",] == 3
    )


@pytest.mark.parametrize("sizes", [(100, 31), (101, 32), (4, 1), (1, 1)])
def test_fold_sizes_differ_by_at_most_one(classes, sizes):
    counts = _counts(stratified_folds(classes(*sizes)), "fold", "arrest")
    fold_sizes = np.array(
        [[counts[fold, label] for fold in range(3)] for label in (False, True)]
    )
    assert tuple(fold_sizes.sum(axis=1)) == sizes
    assert np.ptp(fold_sizes, axis=1).max() <= 1 and np.ptp(fold_sizes.sum(axis=0)) <= 1


@pytest.mark.parametrize(
    "sizes, kept",
    [((100, 12), (15, 12)), ((7, 100), (7, 8)), ((10, 9), (10, 9)), ((5, 0), (0, 0))],
)
def test_undersample_caps_majority_to_minority_ratio_at_five_to_four(
    classes, sizes, kept
):
    counts = _counts(undersample(classes(*sizes)), "kept", "arrest")
    assert (counts[True, False], counts[True, True]) == kept


@pytest.mark.parametrize(
    "sizes, balanced",
    [
        ((1000, 150), (625, 500)),
        ((6, 100), (50, 62)),
        ((100, 5), (6, 5)),
        ((20, 20), (20, 20)),
    ],
    ids=["usual", "false is the minority", "too few to synthesise", "balanced already"],
)
def test_balance_reaches_target_class_ratios(classes, sizes, balanced):
    balanced_pdf = balance(classes(*sizes), FEATURES).toArrow().to_pandas()
    assert ((~balanced_pdf.arrest).sum(), balanced_pdf.arrest.sum()) == balanced
    assert balanced_pdf.synthetic.sum() == min(balanced) - min(sizes)
    assert balanced_pdf.row_id.is_unique


def test_balance_rejects_missing_values(classes):
    with pytest.raises(DataQualityError, match="gaps: x"):
        balance(
            classes(9, 9).selectExpr("row_id", "double('nan') AS x", "y", "arrest"),
            FEATURES,
        )


def test_smote_interpolates_between_base_and_one_of_five_nearest_neighbours(
    classes, many_ranges
):
    df = classes(8000, 40)
    minority_pdf = (
        df.where("arrest").toArrow().to_pandas().set_index("row_id")[FEATURES]
    )
    synthetic = smote(df, FEATURES).toArrow()
    assert_rows_equal(
        smote(df.repartition(3, "x"), FEATURES), to_sorted_tuples(synthetic)
    )

    synthetic = synthetic.to_pandas()
    base = minority_pdf.loc[synthetic.base_id].values
    neighbour = minority_pdf.loc[synthetic.neighbour_id].values
    assert np.allclose(
        synthetic[FEATURES], base + synthetic.gap.values[:, None] * (neighbour - base)
    )
    distances = np.linalg.norm(base[:, None] - minority_pdf.values, axis=2)
    ranks = (distances < np.linalg.norm(base - neighbour, axis=1)[:, None]).sum(axis=1)
    assert np.bincount(ranks) / len(synthetic) == pytest.approx(
        [0, *[0.2] * 5], abs=0.03
    )
    assert (
        synthetic.base_id.value_counts()
        .reindex(minority_pdf.index)
        .between(60, 140)
        .all()
    )
    assert synthetic.gap.mean() == pytest.approx(0.5, abs=0.02)


def test_smote_searches_neighbours_only_for_sampled_base_rows(spark, monkeypatch):
    search_sizes = []
    original_with_neighbours = balancing.with_neighbours

    def spy_with_neighbours(queries, points, *args):
        search_sizes.append((queries.count(), points.count()))
        return original_with_neighbours(queries, points, *args)

    monkeypatch.setattr(balancing, "with_neighbours", spy_with_neighbours)
    df = spark.range(340).selectExpr(
        "id row_id", "sin(id) x", "cos(id) y", "id < 100 arrest"
    )
    base_ids = [row.base_id for row in smote(df, FEATURES).collect()]
    assert len(base_ids) == 20 and search_sizes == [(len(set(base_ids)), 100)]
