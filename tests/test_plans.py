"""Tests that physical plans keep the optimisations needed to scale to large inputs."""

import re

from pyspark.sql import functions as F

from blotter.operators.history import get_latest_versions
from blotter.operators.profiling import estimate_distinct, estimate_medians
from blotter.queries import (
    enrichment,
    evaluation,
    feature_sets,
    ingestion,
    inputs,
    profiles,
)
from tests.support import get_executed_plan, watching_jobs


def test_date_range_filter_is_pushed_down(spark, small_dir):
    plan = get_executed_plan(ingestion.scan_date_range(spark, small_dir))
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(incident_date,2025-06-01\)", plan
    )


def test_run_date_filter_is_pushed_down(spark, small_dir):
    plan = get_executed_plan(feature_sets.assemble_features(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(run_date,", plan)


def test_type_casting_preserves_column_pruning(spark, small_dir):
    plan = get_executed_plan(profiles.daily_counts(spark, small_dir))
    assert "ReadSchema: struct<incident_date:string>" in plan


def test_station_summary_has_single_hash_shuffle_after_partial_aggregation(
    spark, small_dir
):
    plan = get_executed_plan(enrichment.station_season_summary(spark, small_dir))
    assert plan.count("hashpartitioning") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_count", plan)


def test_old_versions_are_dropped_before_shuffle(spark, small_dir):
    plan = get_executed_plan(get_latest_versions(inputs.incidents(spark, small_dir)))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_roc_windows_are_partitioned_by_range(spark, small_dir):
    plan = get_executed_plan(evaluation.roc_auc(spark, small_dir))
    window_specs = re.findall(r"windowspecdefinition\(([^)]*)probability", plan)
    assert window_specs and all(
        "_range" in partitioning for partitioning in window_specs
    )


def test_approximate_aggregations_preserve_scan_parallelism(spark):
    df = spark.range(0, 100_000, 1, 150)
    tracker = spark.sparkContext.statusTracker()
    for estimate_df, expected, tolerance in (
        (estimate_medians(df, ["id"]), 50_000, 100),
        (estimate_distinct(df, ["id"], F.lit(None)), 100_000, 3000),
    ):
        with watching_jobs(spark) as get_job_ids:
            assert abs(estimate_df.collect()[0][-1] - expected) < tolerance
        stage_ids = [
            stage_id
            for job_id in get_job_ids()
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        assert (
            max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
            >= 150
        )
