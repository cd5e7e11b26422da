"""Tests for model training queries, covering holdout accuracy and cross-query consistency."""

import json
import threading

import numpy as np
import pandas as pd
import pytest
from blotter.columns import SERVING_FEATURES
from blotter.errors import NotFoundError
from blotter.queries import training
from blotter.queries.feature_sets_sql import LATEST_TRAIN_TEST
from blotter.queries.ingestion_sql import LANDED_MONTH
from blotter.queries.scoring_sql import REQUEST_STATUSES
from blotter.sources.tables import read_table
from tests.support import fit_reference_logistic_regression, query_duckdb

SERVING_FEATURE_COLS = list(SERVING_FEATURES)
MIN_AUC = 0.75


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        name: str(tmp_path_factory.mktemp(name))
        for name in ("selected", "balanced", "saved")
    }


@pytest.fixture(scope="module")
def pair(medium_dir):
    return dict(
        list(
            query_duckdb(medium_dir, LATEST_TRAIN_TEST)
            .set_index("row_id")
            .groupby("split")
        )
    )


@pytest.fixture(scope="module")
def logistic(pair):
    """Fit the reference logistic regression and return a function that predicts probabilities."""
    train_pdf = pair["train"]
    intercept, *weights = fit_reference_logistic_regression(
        train_pdf[SERVING_FEATURE_COLS].values, train_pdf.arrest.values
    )
    return lambda pdf: 1 / (
        1
        + np.exp(-intercept - pdf[SERVING_FEATURE_COLS].astype(float).values @ weights)
    )


@pytest.fixture(scope="module")
def valid_requests(medium_dir):
    sql = f"FROM ({REQUEST_STATUSES}) NATURAL JOIN (SELECT DISTINCT * FROM scoring_requests)"
    return query_duckdb(medium_dir, f"{sql} WHERE status = 'ok'")


def test_training_job_fails_when_test_split_is_missing(spark, small_dir, folder):
    train_only_df = read_table(spark, small_dir, "feature_rows").where(
        "split = 'train'"
    )
    train_only_df.write.parquet(f"{folder}/feature_rows.parquet")
    with pytest.raises(NotFoundError, match="both a train set and a test set"):
        training.train_and_register(spark, folder)
