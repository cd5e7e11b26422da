"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from blotter import cluster
from blotter.session import build_session
from tests.odd_rows import copy_tables_with_edge_cases

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Return the path of the smallest test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path of a dataset large enough to train models on."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return the path of a copy of the smallest dataset with edge-case rows added."""
    return copy_tables_with_edge_cases(Path(small_dir), tmp_path_factory.mktemp("odd"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return lambda rows, schema: cluster.create_small_df(spark, rows, schema)


@pytest.fixture
def folder(tmp_path):
    """Return a fresh output path."""
    return str(tmp_path / "out")


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so shuffles keep multiple partitions, as at scale."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins so that tests exercise the code paths for large tables."""
    monkeypatch.setattr(cluster, "_MIN_BROADCAST_BYTES", 0)
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)
