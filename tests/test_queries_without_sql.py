"""Tests for sampling and approximate queries, using brute-force references and invariants."""

import math

import numpy as np
import pytest

from blotter.columns import FEATURES, REDUNDANT_FEATURES
from blotter.queries import evaluation, feature_sets, profiles
from blotter.queries.evaluation_sql import ROC_AUC
from blotter.queries.feature_sets_sql import LATEST_TRAIN_TEST, LATEST_TRAIN_SET
from blotter.queries.ingestion_sql import TYPED_INCIDENTS
from tests.support import estimate_mutual_info_with_noise, query_duckdb

ALL_FEATURE_COLS = list(FEATURES)


@pytest.fixture
def run(spark, odd_dir):
    return lambda query: query(spark, odd_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def train(odd_dir):
    return query_duckdb(odd_dir, LATEST_TRAIN_SET).set_index("row_id")


@pytest.fixture(scope="module")
def nearest_five(train):
    """Map each minority-class row ID to the distances to its five nearest minority neighbours."""
    minority_pdf = train[train.arrest][ALL_FEATURE_COLS]
    distances = np.linalg.norm(
        minority_pdf.values[:, None] - minority_pdf.values, axis=2
    )
    return dict(zip(minority_pdf.index, np.sort(distances)[:, 1:6], strict=True))


def _compute_distances(train, ids, other_ids):
    return np.linalg.norm(
        train.loc[ids, ALL_FEATURE_COLS].values
        - train.loc[other_ids, ALL_FEATURE_COLS].values,
        axis=1,
    )


def test_stratified_folds_and_undersampling_cover_all_train_rows(run, train):
    folds = run(feature_sets.stratified_folds)
    undersampled = run(feature_sets.undersample_majority)
    assert sorted(folds.row_id) == sorted(undersampled.row_id) == sorted(train.index)
    assert (
        np.ptp(
            folds.groupby(["arrest", "fold"]).size().values.reshape(2, 3), axis=1
        ).max()
        <= 1
    )
    class_counts = undersampled.groupby("arrest").kept.sum()
    assert (class_counts[True], class_counts[False]) == (
        train.arrest.sum(),
        5 * train.arrest.sum() // 4,
    )


@pytest.mark.parametrize(
    "query, hit_rate",
    [
        (feature_sets.minority_neighbours, 1.0),
        (feature_sets.approx_minority_neighbours, 0.9),
    ],
)
def test_minority_neighbours_match_brute_force(
    run, train, nearest_five, query, hit_rate
):
    actual = run(query).sort_values(["row_id", "neighbour_rank"])
    assert list(actual.neighbour_rank) == [1, 2, 3, 4, 5] * len(nearest_five)
    assert not actual.duplicated(["row_id", "neighbour_id"]).any()
    assert (actual.row_id != actual.neighbour_id).all() and train.arrest[
        actual.neighbour_id
    ].all()
    assert np.allclose(
        actual.distance, _compute_distances(train, actual.row_id, actual.neighbour_id)
    )
    expected_distances = np.concatenate(
        [nearest_five[row_id] for row_id in sorted(nearest_five)]
    )
    assert np.isclose(actual.distance, expected_distances).mean() >= hit_rate


def test_smote_interpolates_between_nearest_neighbours(run, train, nearest_five):
    synthetic = run(feature_sets.smote_oversample)
    assert (
        len(synthetic) == (~train.arrest).sum() // 2 - train.arrest.sum()
        and synthetic.arrest.all()
    )
    max_distances = [nearest_five[row_id][-1] + 1e-12 for row_id in synthetic.base_id]
    assert (
        _compute_distances(train, synthetic.base_id, synthetic.neighbour_id)
        <= max_distances
    ).all()
    base = train.loc[synthetic.base_id, ALL_FEATURE_COLS].values
    neighbour = train.loc[synthetic.neighbour_id, ALL_FEATURE_COLS].values
    assert np.allclose(
        synthetic[ALL_FEATURE_COLS],
        base + synthetic.gap.values[:, None] * (neighbour - base),
    )


def test_balance_train_preserves_original_rows_and_interpolates_synthetic_rows(
    run, train
):
    balanced = run(feature_sets.balance_train)
    original = balanced[~balanced.synthetic]
    synthetic = balanced[balanced.synthetic]
    assert original.row_id.is_unique and original.neighbour_id.isna().all()
    assert (
        original[[*ALL_FEATURE_COLS, "arrest"]].values
        == train.loc[original.row_id, [*ALL_FEATURE_COLS, "arrest"]].values
    ).all()
    endpoints = [
        train.loc[ids, ALL_FEATURE_COLS].values
        for ids in (synthetic.row_id, synthetic.neighbour_id)
    ]
    offsets = synthetic[ALL_FEATURE_COLS].values - np.stack(endpoints)
    segment_lengths = _compute_distances(
        train, synthetic.row_id, synthetic.neighbour_id
    )
    assert np.allclose(np.linalg.norm(offsets, axis=2).sum(axis=0), segment_lengths)


def test_mutual_information_selection_matches_report(run, odd_dir, train):
    ranked = run(feature_sets.mutual_information).sort_values("score_rank")
    scores = dict(zip(ranked.feature, ranked.mi_score, strict=True))
    reference_scores = {
        name: estimate_mutual_info_with_noise(train[name].values, train.arrest.values)
        for name in ALL_FEATURE_COLS
    }
    assert scores == pytest.approx(
        reference_scores, abs=0.002 + 1 / math.sqrt(len(train))
    )
    assert list(scores) == sorted(scores, key=lambda name: (-scores[name], name))

    [report] = run(feature_sets.selection_report).itertuples()
    candidates = [name for name in scores if name not in REDUNDANT_FEATURES]
    selected = [name for name in candidates if scores[name] > 0.05]
    assert (report.selected_list, list(report.top_features)) == (
        ",".join(selected),
        candidates[:10],
    )
    assert report.dropped_list == ",".join(
        sorted(set(ALL_FEATURE_COLS) - set(selected))
    )

    actual = run(feature_sets.select_features).sort_values("row_id")
    train_test_pdf = query_duckdb(odd_dir, LATEST_TRAIN_TEST).sort_values("row_id")
    assert set(map(tuple, actual.feature_names)) == {tuple(selected)}
    assert np.array_equal(
        np.stack(actual.feature_values), train_test_pdf[selected].values
    )


def test_pruning_drops_features_correlated_with_earlier_selected_feature(run, train):
    correlations = train[ALL_FEATURE_COLS].corr()
    selected = []
    for row in run(feature_sets.prune_correlated_features).itertuples():
        correlated = [
            name for name in selected if abs(correlations[name][row.feature]) > 0.65
        ]
        assert (row.kept, row.redundant_with) == (
            not correlated,
            correlated[0] if correlated else None,
        )
        if correlated:
            assert row.correlation == pytest.approx(
                correlations[correlated[0]][row.feature]
            )
        else:
            selected.append(row.feature)
    assert 10 < len(selected) < len(ALL_FEATURE_COLS)


def test_approx_distinct_counts_are_within_five_percent(spark, medium_dir):
    incidents_pdf = query_duckdb(medium_dir, TYPED_INCIDENTS)
    incidents_by_period = dict(
        list(incidents_pdf.groupby(incidents_pdf.incident_date.dt.strftime("%Y-%m")))
    ) | {"all": incidents_pdf}
    estimates = profiles.approx_distinct_counts(spark, medium_dir).collect()
    assert len(estimates) == 5 * len(incidents_by_period)
    for month, column, non_null_count, estimate in estimates:
        values = incidents_by_period[month][column]
        assert (non_null_count, estimate) == (
            values.count(),
            pytest.approx(values.nunique(), rel=0.05),
        )


def test_approx_medians_are_within_rank_error_bound(spark, medium_dir):
    incidents_pdf = query_duckdb(medium_dir, TYPED_INCIDENTS)
    estimates = profiles.approx_fill_medians(spark, medium_dir).collect()
    assert len(estimates) == 5
    for column, non_null_count, null_count, median in estimates:
        values = incidents_pdf[column].dropna()
        assert (non_null_count, null_count) == (
            len(values),
            len(incidents_pdf) - len(values),
        )
        assert (values == median).any()
        assert (
            max((values < median).sum(), (values > median).sum())
            <= 0.501 * non_null_count + 1
        )


def test_approx_auc_is_close_to_exact_auc(run, odd_dir):
    exact = query_duckdb(odd_dir, ROC_AUC)
    approx = run(evaluation.approx_roc_auc)
    joined = exact.merge(approx, on=["run_id", "split", "positives", "negatives"])
    assert len(joined) == len(exact) == len(approx)
    assert np.allclose(joined.auc, joined.auc_estimate, atol=0.0025, equal_nan=True)
