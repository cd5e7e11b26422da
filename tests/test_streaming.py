"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from blotter.models.base import ConstantClassifier
from blotter.models.registry import ModelRegistry
from blotter.sources.incidents import parse_sites
from blotter.sources.tables import SCHEMAS, read_table
from blotter.streaming.incidents import (
    DailyCountStream,
    HistoryStream,
    DeduplicationStream,
)
from blotter.streaming.pages import EnrichmentStream
from blotter.streaming.requests import ScoringStream
from tests.odd_rows import incident, instance, make_page_body
from tests.support import assert_rows_equal, get_executed_plan

NOW = datetime(2025, 7, 1)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(frame):
    """Return a helper that streams rows as one file, simulating a pre-commit crash and restart."""

    def process_with_restart(job, *rows):
        values = [row.values() if isinstance(row, dict) else row for row in rows]
        job.replay(frame(values, SCHEMAS[job.source]).coalesce(1))
        commits_dir = next(Path(job.folder).glob("progress/*/commits"))
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()
        job.catch_up()

    return process_with_restart


def test_history_accepts_late_rows_and_quarantines_invalid_dates(
    spark, inbox, folder, deliver
):
    job = HistoryStream(spark, inbox, folder)
    future_dated = incident(1, incident_date="2052-01-01 00:00:00")
    deliver(job, future_dated, incident(2, incident_date="soon"))
    deliver(
        job, incident(3), incident(3), incident(4, incident_date="2024-06-30 23:59:59")
    )
    window_df = job.read_window(date(2025, 7, 1))
    expected = [("2052-01", 1), ("2024-09", 3), ("2024-09", 3)]
    assert_rows_equal(window_df.select("incident_month", "incident_id"), expected)
    assert_rows_equal(
        job.quarantine().select("incident_id", "date_as_received"), [(2, "soon")]
    )
    assert "PartitionFilters: [isnotnull(incident_month" in get_executed_plan(window_df)


def test_duplicates_are_dropped_regardless_of_lateness(spark, inbox, folder, deliver):
    job = DeduplicationStream(spark, inbox, folder)
    old = incident(1, updated_on=datetime(2001, 1, 1))
    new = incident(1, updated_on=NOW)
    deliver(job, old, new, new)
    deliver(job, old, incident(2, updated_on=datetime(2000, 1, 1)))
    versions_df = job.read().selectExpr("incident_id", "year(updated_on)")
    assert_rows_equal(versions_df, [(1, 2001), (1, 2025), (2, 2000)])


def test_late_rows_update_daily_counts(spark, inbox, folder, deliver):
    job = DailyCountStream(spark, inbox, folder)
    deliver(
        job,
        incident(1, district=None),
        incident(2, incident_date="2052-01-01 00:00:00"),
    )
    deliver(
        job, incident(1, district=None, arrest="true"), incident(3, incident_date=None)
    )
    assert_rows_equal(
        job.read(), [(date(2024, 9, 10), None, 2, 1), (date(2052, 1, 1), 1, 1, 0)]
    )


def test_malformed_page_is_quarantined_without_stopping_stream(
    spark, inbox, folder, deliver, small_dir
):
    stations_df = parse_sites(read_table(spark, small_dir, "stations"))
    job = EnrichmentStream(spark, inbox, folder, stations_df)
    deliver(job, (1, NOW, "[{"))
    deliver(
        job, (2, NOW, make_page_body(incident(7, x_coordinate=None), incident(None)))
    )
    assert_rows_equal(
        job.read().select("page_id", "record_index", "season"), [(2, 1, "Autumn")]
    )
    assert_rows_equal(job.quarantine(), [(1, "[{")])


def test_new_champion_model_scores_only_new_requests(spark, inbox, folder, deliver):
    registry = ModelRegistry(spark, folder)
    job = ScoringStream(spark, inbox, folder, registry)
    first_request, second_request = (
        (key, NOW, "/predict", json.dumps(instance())) for key in (1, 2)
    )

    registry.register(ConstantClassifier([], 0.49996), "champion")
    deliver(job, first_request, (9, NOW, "/predict", "{}"))
    registry.register(ConstantClassifier([], 0.53125), "champion")
    deliver(job, first_request, second_request)
    assert_rows_equal(
        job.read().select("request_id", "prediction", "probability", "model_version"),
        [(1, False, 0.5, "1"), (2, True, 0.5312, "2")],
    )
    assert_rows_equal(
        job.quarantine().select("request_id", "status"), [(9, "bad_feature")]
    )
