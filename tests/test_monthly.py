"""End-to-end tests for the monthly feature pipeline and cycle, using the smallest tables."""

import math
import re
import shutil
import threading
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from blotter.columns import (
    DISTANCE,
    FEATURES,
    MEDIAN_IMPUTED_COLUMNS,
    PLANAR_COORDINATES,
    TRAIN,
)
from blotter.operators.pairs import Pair
from blotter.plans.features import FeaturePipeline
from blotter.queries import inputs
from blotter.queries.enrichment_sql import enriched
from blotter.queries.ingestion_sql import LANDED_MONTH, MERGED_YEAR
from blotter.queries.preparation_sql import clean_incidents_sql
from blotter.sources.tables import read_table
from tests.support import query_duckdb, to_sorted_tuples


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        name: str(tmp_path_factory.mktemp(name))
        for name in ("unbroken", "resumed", "cycle")
    }


@pytest.fixture(scope="module")
def expected_counts(odd_dir):
    statements = [
        LANDED_MONTH,
        MERGED_YEAR,
        enriched(MERGED_YEAR),
        clean_incidents_sql(enriched(MERGED_YEAR)),
    ]
    return [len(query_duckdb(odd_dir, statement)) for statement in statements]


def test_stages_skip_columns_missing_from_source(spark, folder, small_dir):
    missing_cols = ("incident_id", "iucr", *PLANAR_COORDINATES, *MEDIAN_IMPUTED_COLUMNS)
    incidents_df = inputs.incidents(spark, small_dir).drop(*missing_cols)
    pipeline = FeaturePipeline(spark, folder, date(2025, 8, 1))
    stage = pipeline.split(
        pipeline.enrich(incidents_df, inputs.stations(spark, small_dir)).read()
    )
    for step in (pipeline.trim, pipeline.encode, pipeline.scale):
        stage = step(Pair.stored_in(stage))
    train_pdf = stage.read(TRAIN).toArrow().to_pandas()
    distance = train_pdf[f"{DISTANCE}_standardized"]
    assert len(
        train_pdf.columns.intersection(FEATURES)
    ) == 15 and train_pdf.notna().all(axis=None)
    assert [distance.mean(), distance.std(ddof=0)] == pytest.approx([0, 1], abs=1e-9)
