"""Shared test helpers."""

import contextlib
import math
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Keep this low: Spark aborts a stage after four consecutive failed attempts.
_LOSSES = 2


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def query_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a SQL query in DuckDB against the tables in `data_dir`."""
    return connect_duckdb(data_dir).sql(sql).df()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, converting maps to sorted key-value pairs."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            [sorted(cell) for cell in column.to_pylist()]
            if pa.types.is_map(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return sort_rows(zip(*columns, strict=True))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their exact values first, so that floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple[str, list[float]]:
        finite_floats = [
            cell for cell in row if isinstance(cell, float) and math.isfinite(cell)
        ]
        exact_values = [
            0 if isinstance(cell, float) and math.isfinite(cell) else cell
            for cell in row
        ]
        return repr(exact_values), [round(value, 5) for value in finite_floats]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats to about nine significant digits."""
    actual_rows = (
        to_sorted_tuples(actual) if isinstance(actual, DataFrame) else sort_rows(actual)
    )
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:9]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"\n   found {actual_row}\nexpected {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for the SQL query."""
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert (
        actual.columns == expected.column_names
    ), f"{actual.columns} {expected.column_names}"
    assert_rows_equal(actual, to_sorted_tuples(expected))


def compute_pairwise_auc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores, dtype=float)
    return float((np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2)


def estimate_mutual_info_with_noise(
    values: np.ndarray, labels: np.ndarray, seed: int = 0
) -> float:
    """Estimate mutual information with k-nearest neighbours, adding random jitter to break ties."""
    noise = np.random.default_rng(seed).normal(size=len(values))
    noisy_values = np.asarray(values, dtype=np.longdouble) + 1e-9 * noise
    digamma = (
        np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(values)))])
        - np.euler_gamma
    )
    sorted_values, total = np.sort(noisy_values), 0.0
    for label in (False, True):
        class_values = np.sort(noisy_values[labels == label])
        k = min(3, len(class_values) - 1)
        padded = np.pad(class_values, k, constant_values=np.inf)
        distances = np.abs(
            [
                padded[shift : shift + len(class_values)] - class_values
                for shift in range(2 * k + 1)
            ]
        )
        radius = np.sort(distances, axis=0)[k]
        tolerance = 4 * np.spacing(np.abs(class_values) + radius)
        lower = class_values - radius + tolerance
        upper = class_values + radius - tolerance
        neighbour_counts = np.searchsorted(
            sorted_values, upper, "right"
        ) - np.searchsorted(sorted_values, lower)
        total += (
            digamma[k]
            - digamma[len(class_values)]
            - digamma[np.maximum(neighbour_counts, k)]
        ).sum()
    return max(0.0, digamma[len(values)] + total / len(values))


def fit_reference_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the intercept and weights of a logistic regression (L2 penalty of 1, Newton's method)."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probabilities = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        gradient = design_matrix.T @ (probabilities - labels) + penalty @ coefficients
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
            + penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def get_executed_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def watching_jobs(spark: SparkSession) -> Iterator[Callable[[], list[int]]]:
    """Yield a function that lists the IDs of the Spark jobs started inside the block."""
    job_group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: sc.statusTracker().getJobIdsForGroup(job_group_id)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextlib.contextmanager
def losing_shuffle_outputs(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering shuffle outputs until Spark has to retry stages.

    Fails if no stage inside the block was affected.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    retried_stage_ids = set()

    def drop_shuffle_outputs() -> None:
        while len(retried_stage_ids) < _LOSSES and not stop_event.wait(0.02):
            active_jobs = [
                tracker.getJobInfo(job_id) for job_id in tracker.getActiveJobsIds()
            ]
            stages = [
                tracker.getStageInfo(stage_id)
                for job in active_jobs
                for stage_id in job.stageIds
            ]
            failed_stage_ids = {
                s.stageId
                for s in stages
                if s and (s.currentAttemptId or s.numFailedTasks)
            }
            retried_stage_ids.update(failed_stage_ids)
            if not failed_stage_ids:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert retried_stage_ids, "no stage lost its input"


def _values_match(actual: object, expected: object) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return False
