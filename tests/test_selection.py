"""Tests for mutual information, correlation and feature selection."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from blotter.operators import information
from blotter.operators.correlation import correlation_matrix
from blotter.operators.information import mutual_information
from blotter.operators.selection import FeatureSelection, find_redundant_features
from tests.support import estimate_mutual_info_with_noise, watching_jobs


def test_mutual_information_matches_reference_without_ties(spark, many_ranges):
    rng = np.random.default_rng(1)
    labels = rng.random(1500) < 0.1
    noise = rng.normal(size=(3, len(labels)))
    features = {
        "apart": noise[0] + 20 * labels,
        "shifted": noise[1] + labels,
        "wide": noise[2],
    }
    features["wide"] *= np.where(labels, 300, 1)
    df = spark.createDataFrame(pa.table(features | {"arrest": labels}))
    expected = {
        name: estimate_mutual_info_with_noise(values, labels)
        for name, values in features.items()
    }
    assert mutual_information(df, list(features)) == pytest.approx(expected, abs=1e-8)


def test_mutual_information_with_ties_matches_mean_of_jittered_estimates(
    spark, many_ranges
):
    rng = np.random.default_rng(2)
    labels = rng.random(40_000) < 0.3
    signal = rng.normal(size=len(labels)) + labels
    features = {
        "constant": np.ones(len(labels)),
        "coin": rng.integers(2, size=len(labels)).astype(float),
        "flag": (signal > 0.5).astype(float),
        "coarse": np.round(signal, 2),
        "fine": np.round(signal * 3000) / 3000,
        "spiked": np.where(
            rng.random(len(labels)) < np.where(labels, 0.0002, 0.5), 0.25, signal
        ),
    }
    df = spark.createDataFrame(pa.table(features | {"arrest": labels}))
    expected = {
        name: np.mean(
            [
                estimate_mutual_info_with_noise(values, labels, seed)
                for seed in range(10)
            ]
        )
        for name, values in features.items()
    }
    scores = mutual_information(df, list(features))
    assert scores == pytest.approx(expected, abs=0.003)
    repartitioned_scores = mutual_information(df.repartition(3), list(features))
    assert list(repartitioned_scores.items()) == list(scores.items())


def test_mutual_information_runs_few_jobs_and_is_independent_of_range_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    labels = rng.random(400) < 0.08
    signal = rng.normal(size=len(labels)) + 2 * labels
    features = {"plain": signal, "tied": np.round(signal * 20)}
    df = spark.createDataFrame(pa.table(features | {"arrest": labels}))
    with watching_jobs(spark) as get_jobs:
        scores = mutual_information(df, list(features))
    assert len(get_jobs()) <= 12 and min(scores.values()) > 0
    monkeypatch.setattr(information, "_CELLS_PER_RANGE", 25)
    assert mutual_information(df, list(features)) == scores


@pytest.mark.parametrize("positives", [0, 1, 2, 3])
def test_mutual_information_handles_tiny_minority_class(spark, positives):
    values = np.sort(np.random.default_rng(3).normal(size=20))
    labels = np.arange(20) < positives
    df = spark.createDataFrame(pa.table({"x": values, "arrest": labels}))
    expected = estimate_mutual_info_with_noise(values, labels) if positives > 1 else 0.0
    assert mutual_information(df, ["x"])["x"] == pytest.approx(expected, abs=1e-8)


def test_selection_keeps_informative_features_ordered_by_score(spark, folder):
    df = spark.range(2000).selectExpr(
        "id < 1000 AS arrest",
        "double(id < 700) AS fair",
        "double(arrest) AS perfect",
        "perfect AS repeated",
        "double(hash(id)) AS noise",
        "id",
    )
    features = ["fair", "perfect", "repeated", "noise"]
    FeatureSelection.fit(df, features, redundant=["repeated"]).save(spark, folder)
    selection = FeatureSelection.load(spark, folder)
    assert selection.scores["perfect"] == pytest.approx(math.log(2), abs=1e-3)
    assert selection.transform(df).columns == ["id", "perfect", "fair", "arrest"]
    assert selection.figures()["dropped_list"] == "noise,repeated"


@pytest.fixture(params=[10_000, 9], ids=["one batch", "many batches"])
def batch_rows(spark, request):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, request.param)
    yield
    spark.conf.unset(conf_key)


def test_correlation_uses_pairwise_finite_rows(spark, batch_rows):
    rng = np.random.default_rng(4)
    base = np.round(rng.normal(size=600) * 64) / 64
    pdf = pd.DataFrame(
        {"plain": base, "offset": 1e9 - base + rng.integers(2, size=600)}
    )
    pdf["gappy"] = np.where(base > 1, np.nan, base + rng.normal(size=600))
    pdf["constant_beside_gappy"] = np.where(base > 1, 1e12, 0.1)
    pdf["empty"] = np.inf
    features = list(pdf)
    pdf["run"] = np.where(np.arange(600) < 599, "many", "one")
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(7)

    matrix = correlation_matrix(df, features, by="run").collect()
    assert len(matrix) == 2 * len(features) ** 2
    pdf["offset"] -= 1e9
    for run, a, b, pair_count, correlation in matrix:
        finite_pdf = pdf[(pdf.run == run) & np.isfinite(pdf[a]) & np.isfinite(pdf[b])]
        is_defined = finite_pdf[a].nunique() > 1 and finite_pdf[b].nunique() > 1
        assert pair_count == len(finite_pdf)
        assert correlation == (
            pytest.approx(finite_pdf[a].corr(finite_pdf[b]), abs=1e-8)
            if is_defined
            else None
        )


def test_dropping_redundant_feature_does_not_cascade(spark):
    first, last = np.random.default_rng(5).normal(size=(2, 500))
    table = pa.table(
        {"first": first, "middle": -first - last, "last": last, "flat": np.ones(500)}
    )
    redundant = find_redundant_features(
        spark.createDataFrame(table), table.column_names
    )
    assert redundant == {"middle": ("first", pytest.approx(-0.707, abs=0.05))}
