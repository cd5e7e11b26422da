"""Tests for the shared checkpoint directory, snapshot store and metrics table."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from blotter import cluster
from blotter.errors import ConfigurationError, NotFoundError
from blotter.sources import files
from blotter.sources.ledger import KeyIndex
from blotter.sources.metrics import MetricsTable
from blotter.sources.snapshots import SnapshotStore
from tests.support import assert_rows_equal, watching_jobs


def _make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_dirs_are_unique_and_under_configured_checkpoint_dir(spark):
    first_dir = cluster.new_scratch_dir(spark)
    second_dir = cluster.new_scratch_dir(spark)
    assert first_dir != second_dir
    assert spark.conf.get(cluster.CHECKPOINT_DIR_KEY) in first_dir


def test_cluster_session_uses_shared_dir_without_local_fallback():
    configured_session = _make_cluster_session("hdfs:///shared")
    cluster.get_shared_dir(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    with pytest.raises(ConfigurationError):
        cluster.get_shared_dir(_make_cluster_session(None))


def test_broadcast_hint_is_applied_only_to_small_data(spark):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(cluster.broadcast_if_small(spark.range(10)))
    large_df = spark.range(11).selectExpr("repeat('x', 1000000)")
    assert not has_broadcast_hint(cluster.broadcast_if_small(large_df))


def test_write_json_does_not_overwrite_existing_file(spark, folder):
    files.write_json(spark, f"{folder}/a.json", {"é": [1.5, None]})
    with pytest.raises(FileExistsError):
        files.write_json(spark, f"{folder}/a.json", {})
    assert files.read_json(spark, f"{folder}/a.json") == {"é": [1.5, None]}


def test_put_overwrites_only_the_given_key(spark, folder):
    store = SnapshotStore(spark, folder)
    store.put(date(2025, 1, 1), spark.range(1))
    store.put(date(2025, 2, 1), spark.range(2))
    store.put(date(2025, 2, 1), spark.range(3))
    assert store.keys() == ["2025-01-01", "2025-02-01"]
    assert store.latest().count() == 3
    assert store.latest(before=date(2025, 2, 1)).count() == 1
    assert store.read_all().count() == 4


def test_uncommitted_draft_is_not_visible(spark, folder):
    store = SnapshotStore(spark, folder, "revision")
    store.draft(1).write(spark.range(5))
    assert store.get(1) is None and store.next_number() == 1
    with pytest.raises(NotFoundError):
        store.read_all()

    built = store.get_or_build(1, lambda draft: draft.write(spark.range(2)))
    store.draft(1).write(spark.range(9))
    existing = store.get_or_build(1, pytest.fail)
    assert (built.reused, existing.reused, existing.count()) == (False, True, 2)


def test_snapshot_with_missing_table_is_treated_as_incomplete(spark, folder, tmp_path):
    store = SnapshotStore(spark, folder, "revision")
    for revision in (9, 10):
        draft = store.draft(revision)
        draft.write_all({"train": spark.range(1), "test": spark.range(0)})
        latest_snapshot = draft.commit()
    assert int(store.latest().key) == 10
    Path(urlparse(latest_snapshot.path("test")).path).rename(tmp_path / "elsewhere")
    assert int(store.latest().key) == 9


def test_metrics_table_keeps_one_row_per_run_and_name(spark, frame, folder):
    metrics = MetricsTable(spark, folder)
    for record_count in (1, 2):
        metrics.record(
            "load", {"records": record_count, "day": date(2025, 1, 1), "bound": None}
        )
        report_df = frame(
            [("a", record_count, True)], "model string, size int, passed boolean"
        )
        metrics.record_rows("check", report_df, by=["model"])
    assert_rows_equal(
        metrics.read(),
        [
            ("load", "records", 2.0, None),
            ("load", "day", None, "2025-01-01"),
            ("load", "bound", None, None),
            ("check_a", "size", 2.0, None),
            ("check_a", "passed", None, "true"),
        ],
    )


def test_put_each_job_count_is_independent_of_number_of_dates(spark, folder):
    def count_write_jobs(num_days):
        store = SnapshotStore(spark, f"{folder}/{num_days}")
        df = spark.range(120).selectExpr(
            "id", f"DATE '2025-01-01' + int(id % {num_days}) AS day"
        )
        with watching_jobs(spark) as get_jobs:
            store.put_each(df, "day")
        assert len(store.keys()) == num_days
        expected_latest = [
            (key, date(2025, 1, num_days)) for key in range(num_days - 1, 120, num_days)
        ]
        assert_rows_equal(store.require_latest().read(), expected_latest)
        return len(get_jobs())

    assert count_write_jobs(30) == count_write_jobs(2)


def test_key_index_reads_only_committed_keys_for_batch_dates(
    spark, frame, folder, monkeypatch
):
    store = SnapshotStore(spark, folder, "batch")
    entries_read = []
    key_index = KeyIndex(store, ["id"], "time")
    original_entries = key_index.entries
    monkeypatch.setattr(
        key_index,
        "entries",
        lambda days: entries_read.extend(original_entries(days)) or entries_read,
    )
    event_times = {
        1: datetime(2001, 1, 31),
        2: datetime(2025, 7, 1),
        3: datetime(2025, 7, 2),
        4: None,
    }

    def run_batch(*ids, commit=True):
        entries_read.clear()
        draft = store.draft(store.next_number())
        batch_df = frame(
            [(key, event_times[key]) for key in ids], "id int, time timestamp_ntz"
        )
        new_ids = sorted(row.id for row in key_index.admit(batch_df, draft).collect())
        if commit:
            draft.commit()
        return new_ids, len(entries_read)

    assert [run_batch(), run_batch(1, 2, 4), run_batch(3, commit=False)] == [
        ([], 0),
        ([1, 2, 4], 0),
        ([3], 0),
    ]
    assert [run_batch(2, 3), run_batch(1, 4)] == [([3], 1), ([], 2)]
