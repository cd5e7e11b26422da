"""Tests for individual stages of the feature pipeline."""

import threading
from datetime import date

from blotter.columns import DISTANCE, TEST, TRAIN
from blotter.operators.pairs import Pair
from blotter.plans.features import FeaturePipeline
from blotter.sources.snapshots import PendingSnapshot


def test_train_and_test_sets_are_written_concurrently(spark, folder, monkeypatch):
    barrier = threading.Barrier(2, timeout=60)
    original_write = PendingSnapshot.write

    def write_after_barrier(snapshot, df, *args):
        if args in [(TRAIN,), (TEST,)]:
            barrier.wait()
        return original_write(snapshot, df, *args)

    monkeypatch.setattr(PendingSnapshot, "write", write_after_barrier)
    df = spark.range(100).selectExpr(f"double(id) AS {DISTANCE}")
    train_test = Pair(df.filter(f"{DISTANCE} < 10"), df)
    stage = FeaturePipeline(spark, folder, date(2025, 8, 1)).trim(train_test)
    assert (stage.count(TRAIN), stage.count(TEST)) == (10, 14)
