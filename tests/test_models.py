"""Tests for classifiers and the model registry, using a small synthetic dataset."""

import json
import math
import threading

import numpy as np
import pyarrow as pa
import pytest

from blotter.errors import DataQualityError, NotFoundError
from blotter.models.base import ConstantClassifier, TrainingSet
from blotter.models.newton import (
    bootstrap_samples,
    fit_bagged_logistic,
    fit_linear_svm,
    fit_logistic,
)
from blotter.models.registry import ModelRegistry
from tests.support import fit_reference_logistic_regression, to_sorted_tuples

FEATURES = ["x", "y"]
SCHEMA = "row_id bigint, x double, y double, arrest boolean"


@pytest.fixture(scope="module")
def rows(spark):
    x, y, noise = np.random.default_rng(1).normal(size=(3, 900))
    data = {
        "row_id": np.arange(900),
        "x": x,
        "y": y / 10,
        "arrest": x + y + noise / 3 > 0.5,
    }
    return spark.createDataFrame(pa.table(data))


@pytest.fixture(scope="module")
def train(rows):
    return TrainingSet.of(rows.where("row_id < 600"), FEATURES)


def test_scoring_fails_on_missing_feature_column(rows):
    with pytest.raises(DataQualityError, match="missing feature columns: y"):
        ConstantClassifier(FEATURES, 0.5).score(rows.drop("y"))


@pytest.mark.parametrize(
    "second",
    ["y", "y * 1e-7", "0.1D", "if(row_id = 0, -1e6, y)", "double(arrest)"],
    ids=["plain", "tiny", "constant", "outlier", "separating"],
)
def test_logistic_regression_converges_to_regularised_optimum(rows, second):
    train = TrainingSet.of(
        rows.selectExpr("row_id", "x", f"{second} AS y", "arrest"), FEATURES
    )
    train_pdf = train.rows.toArrow().to_pandas()
    expected = fit_reference_logistic_regression(
        train_pdf[FEATURES].values, train_pdf.arrest.values
    )
    assert fit_logistic(train).members[0] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("size", [600, 4])
def test_each_bagged_member_matches_reference_fit_on_its_bootstrap_sample(rows, size):
    train = TrainingSet.of(rows.where(f"row_id < {size}"), FEATURES)
    members = fit_bagged_logistic(train, members=8, seed=3).members
    samples = bootstrap_samples(train.rows, members=8, seed=3).toArrow().to_pandas()
    assert samples.copies.sum() == pytest.approx(8 * size, abs=12 * size**0.5)
    for member, sample in samples.loc[samples.index.repeat(samples.copies)].groupby(
        "member"
    ):
        if sample.arrest.nunique() == 1:
            assert members[member] == [
                math.inf if sample.arrest.all() else -math.inf,
                0,
                0,
            ]
        else:
            expected = fit_reference_logistic_regression(
                sample[FEATURES].values, sample.arrest.values
            )
            assert members[member] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "second", ["y", "100 * double(arrest)"], ids=["plain", "separating"]
)
def test_linear_svm_converges_to_zero_gradient(rows, second):
    train = TrainingSet.of(
        rows.selectExpr("row_id", "x", f"{second} AS y", "arrest"), FEATURES
    )
    intercept, *weights = fit_linear_svm(train).coefficients
    train_pdf = train.rows.toArrow().to_pandas()
    signed_labels = np.where(train_pdf.arrest, 1, -1)
    neg_loss_grad = (
        2
        * signed_labels
        * np.maximum(
            1 - signed_labels * (intercept + train_pdf[FEATURES].values @ weights), 0
        )
    )
    assert [
        neg_loss_grad.sum(),
        *(neg_loss_grad @ train_pdf[FEATURES].values),
    ] == pytest.approx([0, *weights], abs=1e-6)


def test_registry_increments_versions_and_updates_aliases(spark, folder):
    registry = ModelRegistry(spark, folder)
    for action in (registry.load, registry.promote, registry.roll_back):
        with pytest.raises(NotFoundError, match="alias"):
            action()
    with pytest.raises(NotFoundError, match="no version 1"):
        registry.set_alias("champion", 1)

    model_v1 = ConstantClassifier(FEATURES, 0.1)
    model_v2 = ConstantClassifier(FEATURES, 0.9)
    assert [
        registry.register(model_v1, "champion"),
        registry.register(model_v2, "challenger"),
    ] == [1, 2]
    registry.promote()
    assert (registry.load().classifier, registry.version_of("challenger")) == (
        model_v2,
        None,
    )
    registry.roll_back()
    assert registry.load().classifier == model_v1
    with pytest.raises(NotFoundError, match="without fitted encoders"):
        registry.load().preprocessor()
