"""Tests for evaluation metrics, model comparison and alias updates."""

import math

import numpy as np
import pyarrow as pa
import pytest

from blotter.errors import NotFoundError
from blotter.models.registry import AliasTable
from blotter.operators import comparison, evaluation
from blotter.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows_equal, compute_pairwise_auc


def test_metrics_match_hand_computed_values(frame):
    scores_df = frame(
        [(False, 0.2), (False, 0.6), (True, 0.5), (True, 0.9)],
        "arrest boolean, probability double",
    )
    result = (
        evaluation.evaluate(evaluation.with_prediction(scores_df), []).first().asDict()
    )
    expected = {
        "accuracy": 0.75,
        "weighted_precision": (1 + 2 / 3) / 2,
        "weighted_f1": (2 / 3 + 0.8) / 2,
        "mcc": 2 / math.sqrt(12),
        "auc": 0.75,
        "average_precision": 5 / 6,
        "pr_area": 0.5 + 0.5 * (1 / 2 + 2 / 3) / 2,
        "log_loss": -math.log(0.8 * 0.4 * 0.5 * 0.9) / 4,
    }
    assert {name: result[name] for name in expected} == pytest.approx(expected)


def test_decision_metrics_handle_very_large_and_zero_counts(frame):
    counts_df = frame(
        [(2 * 10**12, 10**12, 0, 10**12), (0, 0, 1, 3)],
        "tp bigint, fp bigint, fn bigint, tn bigint",
    )
    metrics_df = evaluation.with_decision_metrics(counts_df).select(
        "mcc", "weighted_precision"
    )
    assert_rows_equal(metrics_df, [(2 / math.sqrt(12), 5 / 6), (0.0, 0.75 * 0.75)])


def test_exact_and_approx_auc_match_pairwise_auc(spark, many_ranges):
    rng = np.random.default_rng(1)
    labels = rng.random(6000) < 0.2
    probs = 1 / (1 + np.exp(-rng.normal(size=len(labels)) - labels))
    model_scores = {
        "smooth": probs,
        "tied": np.round(probs, 1),
        "crowded": 0.5 + probs * 1e-9,
    }
    tables = [
        pa.table(
            {"model": [name] * len(labels), "arrest": labels, "probability": scores}
        )
        for name, scores in model_scores.items()
    ]
    tables.append(
        pa.table({"model": ["one class"], "arrest": [True], "probability": [0.5]})
    )
    scores_df = evaluation.with_prediction(
        spark.createDataFrame(pa.concat_tables(tables))
    )

    expected = {
        name: compute_pairwise_auc(labels, values)
        for name, values in model_scores.items()
    }
    exact_auc = dict(
        evaluation.evaluate(scores_df, ["model"]).select("model", "auc").collect()
    )
    estimates_df = evaluation.estimate_auc(scores_df, ["model"])
    approx_auc = dict(estimates_df.select("model", "auc_estimate").collect())
    assert exact_auc.pop("one class") is None and approx_auc.pop("one class") is None
    assert exact_auc == pytest.approx(expected, abs=1e-12)
    assert approx_auc == pytest.approx(expected, abs=0.0025)


def test_promotion_and_rollback_only_update_aliases_of_selected_models(
    spark, frame, folder
):
    unaffected = [
        ("a", "Champion", 9),
        ("b", "champion", 1),
        ("b", "challenger", 2),
        ("c", "champion", 1),
    ]
    initial = [
        ("a", "previous_champion", 1),
        ("a", "champion", 2),
        ("a", "challenger", 3),
    ]
    table = AliasTable(spark, folder)
    table.replace(frame([*initial, *unaffected], SCHEMAS["model_aliases"]))
    selected_df = frame([("a",), ("c",)], "model_name string")

    table.promote(selected_df)
    assert_rows_equal(
        table.read(), [("a", "previous_champion", 2), ("a", "champion", 3), *unaffected]
    )
    table.roll_back(selected_df)
    assert_rows_equal(
        table.read(), [("a", "previous_champion", 2), ("a", "champion", 2), *unaffected]
    )

    versions_df = frame([("d",)], "model_name string")
    assert_rows_equal(
        comparison.find_incomparable_models(table.read(), versions_df),
        [("a", True, False), ("c", True, False), ("d", False, False)],
    )


def test_promotion_is_idempotent(spark, small_dir):
    aliases_df, versions_df, metrics_df = (
        read_table(spark, small_dir, name)
        for name in ("model_aliases", "model_versions", "run_metrics")
    )

    def get_promotable(aliases_df):
        comparison_df = comparison.compare_stored(aliases_df, versions_df, metrics_df)
        return comparison.recommend_promotion(comparison_df, "test_mcc").filter(
            "recommendation = 'PROMOTE'"
        )

    assert not get_promotable(aliases_df).isEmpty()
    assert get_promotable(
        comparison.promote_challengers(aliases_df, get_promotable(aliases_df))
    ).isEmpty()


def test_compare_named_models_requires_both_aliases(frame):
    alias_rows = [("trees", "champion", 1), ("forest", "challenger", 2)]
    aliases_df = frame(alias_rows, SCHEMAS["model_aliases"])
    versions_df = frame(
        [("forest", 2, "run", "READY", None)], SCHEMAS["model_versions"]
    )
    metrics_df = frame([("run", "test_mcc", 0.5, 0, None)], SCHEMAS["run_metrics"])
    comparison_df = comparison.compare_named_models(
        aliases_df, versions_df, metrics_df, "trees", "forest"
    )
    expected = [(0.5, "Challenger", "PROMOTE")] + [(0.0, "Tie", "PROMOTE")] * 5
    assert_rows_equal(
        comparison_df.select("improvement", "winner", "recommendation"), expected
    )
    with pytest.raises(NotFoundError, match="forest has the alias 'champion'"):
        comparison.compare_named_models(
            aliases_df, versions_df, metrics_df, "forest", "trees"
        )


def test_rollback_returns_skipped_models(spark, frame, folder):
    aliases_df = frame(
        [("a", "previous_champion", 1), ("b", "champion", 2)], SCHEMAS["model_aliases"]
    )
    table = AliasTable(spark, folder)
    table.replace(aliases_df)
    assert_rows_equal(table.roll_back(aliases_df), [("b",)])
