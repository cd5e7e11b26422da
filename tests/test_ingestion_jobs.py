"""Tests for extract landing, the rolling history and the current incidents table."""

from datetime import date, datetime
from pathlib import Path

import pytest

from blotter.operators.history import Interval, upsert
from blotter.plans.ingestion import (
    STATIONS,
    CurrentIncidents,
    RollingHistory,
    land_extract,
)
from blotter.sources.incidents import parse_raw_incidents
from blotter.sources.snapshots import QUARANTINE, PendingSnapshot
from blotter.sources.tables import SCHEMAS, read_table
from tests.odd_rows import incident, make_page_body
from tests.support import assert_rows_equal, get_executed_plan

JULY = Interval(date(2025, 7, 1), date(2025, 8, 1))


@pytest.fixture
def pages(frame):
    return lambda *bodies: frame(enumerate(bodies), "page_id bigint, body string")


@pytest.fixture
def raw(frame):
    return lambda *rows: frame([row.values() for row in rows], SCHEMAS["incidents"])


@pytest.fixture
def stations(spark, small_dir):
    return read_table(spark, small_dir, "stations")


def _make_incident_on(day, incident_id, **overrides):
    return incident(incident_id, incident_date=f"{day}T00:00:00", **overrides)


def _read_incident_ids(snapshot):
    return sorted(row.incident_id for row in snapshot.read().collect())


def test_land_extract_filters_to_month_and_quarantines_invalid_records(
    folder, pages, stations
):
    in_range = _make_incident_on("2025-07-01", 1)
    out_of_range = _make_incident_on("2025-08-01", 2)
    invalid_date = _make_incident_on("2025-07-32", 3)
    extract_df = pages(
        make_page_body(
            in_range,
            in_range,
            out_of_range,
            invalid_date,
            _make_incident_on("2025-07-02", None),
        ),
        "<html>",
    )
    snapshot = land_extract(folder, JULY.start, JULY, extract_df, stations)
    assert _read_incident_ids(snapshot) == [1, 1]
    assert snapshot.count(STATIONS) == stations.count()
    assert_rows_equal(
        snapshot.read(QUARANTINE).drop("content"),
        [(0, 3, "no_incident_date"), (0, 4, "no_incident_id"), (1, None, "bad_page")],
    )

    rerun_snapshot = land_extract(
        folder, JULY.start, JULY, pages(make_page_body(in_range)), stations
    )
    assert rerun_snapshot.reused and _read_incident_ids(rerun_snapshot) == [1, 1]


def test_empty_extract_writes_nothing(folder, pages, stations):
    extract_df = pages(make_page_body(_make_incident_on("2025-06-30", 1)), None)
    assert land_extract(folder, JULY.start, JULY, extract_df, stations) is None
    assert not Path(folder).exists()


def test_backfill_resumes_from_first_missing_run(spark, folder, raw):
    source_df = raw(
        _make_incident_on("2024-01-01", 1),
        _make_incident_on("2024-01-02", 2),
        _make_incident_on("2024-12-31", 3, updated_on=datetime(2025, 1, 1)),
        _make_incident_on("2025-01-01", 4),
        _make_incident_on("2024-02-02", 5),
    )
    history = RollingHistory(spark, folder)
    run_dates = [date(2025, 1, 1), date(2025, 2, 1)]
    history.backfill(source_df, run_dates[:1])
    snapshots = history.backfill(source_df, run_dates)
    assert [snapshot.reused for snapshot in snapshots] == [True, False]
    assert list(map(_read_incident_ids, snapshots)) == [[2, 5], [4, 5]]


def test_missed_run_leaves_no_gap_in_history(spark, folder, raw):
    source_df = raw(
        _make_incident_on("2024-12-31", 1),
        _make_incident_on("2025-01-15", 2),
        _make_incident_on("2025-02-15", 3),
    )
    run_dates = [date(2025, 1, 1), date(2025, 3, 1)]
    assert list(
        map(
            _read_incident_ids,
            RollingHistory(spark, folder).backfill(source_df, run_dates),
        )
    ) == [[1], [1, 2, 3]]


def test_merge_is_atomic_and_idempotent(spark, folder, raw, pages, monkeypatch):
    table = CurrentIncidents(spark, folder)
    versions_df = raw(
        incident(1), incident(2), incident(2, updated_on=datetime(2020, 1, 1))
    )
    table.load(parse_raw_incidents(versions_df))
    updated_incident = incident(1, updated_on=datetime(2025, 1, 1), ward=None)
    extract_df = pages(
        make_page_body(
            updated_incident,
            incident(2, ward=9),
            incident(3, ward=3),
            incident(3, ward=4),
        )
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PendingSnapshot, "commit", lambda snapshot: 1 / 0)
        table.merge(extract_df)
    assert_rows_equal(table.read().select("incident_id", "ward"), [(1, 1), (2, 1)])

    for change_types in (["updated", "unchanged", "inserted"], ["unchanged"] * 3):
        table.merge(extract_df)
        expected = zip([1, 2, 3], [None, 1, 4], change_types, strict=True)
        assert_rows_equal(
            table.read().select("incident_id", "ward", "change_type"), expected
        )


def test_merge_rewrites_only_affected_partitions(spark, folder, raw, pages):
    table = CurrentIncidents(spark, folder, rows_per_range=10)
    table.load(parse_raw_incidents(raw(*map(incident, range(40)))))
    update_time = datetime(2025, 1, 1)
    table.merge(pages(make_page_body(incident(35, updated_on=update_time))))
    table.merge(
        pages(make_page_body(incident(12, updated_on=update_time), incident(77)))
    )
    latest_dir = Path(table.revisions.require_latest().folder.removeprefix("file:"))
    assert {path.name for path in latest_dir.glob("rows/id*")} == {
        "id_range=1",
        "id_range=7",
    }
    change_types = dict.fromkeys(range(40), "unchanged") | {
        12: "updated",
        77: "inserted",
    }
    actual_df = table.read().selectExpr(
        "incident_id", "change_type", "year(updated_on) = 2025"
    )
    assert_rows_equal(
        actual_df,
        [(key, change, key in (12, 35)) for key, change in change_types.items()],
    )


def test_small_upsert_does_not_shuffle_target_table(spark):
    target_df = spark.range(1000).selectExpr("id AS incident_id", "0 AS updated_on")
    merged_df = upsert(target_df, target_df.filter("incident_id < 5"))
    assert (
        "Exchange hashpartitioning"
        not in get_executed_plan(merged_df).partition("LeftAnti")[0]
    )
