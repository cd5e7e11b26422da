"""Queries over stored feature rows: loading, validation, class balancing and feature selection.

Unless noted otherwise, queries use the complete rows of the latest run that has both splits.
"""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import checkpoint, new_scratch_dir, create_small_df
from blotter.columns import (
    FEATURES,
    LABEL,
    ROW_ID,
    RUN_DATE,
    SERVING_FEATURES,
    SPLIT,
    TEST,
    TRAIN,
)
from blotter.operators import (
    balancing,
    correlation,
    information,
    reports,
    sampling,
    validation,
)
from blotter.operators.pairs import FeatureRun, get_latest_complete_run
from blotter.operators.selection import FeatureSelection, find_redundant_features
from blotter.plans.features import load_feature_selection
from blotter.plans.training import first_rows
from blotter.queries import inputs
from blotter.sources.snapshots import QUARANTINE, SnapshotStore
from blotter.sources.tables import read_table

_STORED_COLUMNS = (ROW_ID, RUN_DATE, SPLIT, *FEATURES, LABEL)
_REPORTED_FEATURES = 10


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one snapshot per run date, then rewrite the latest snapshot and read it back."""
    df = _read_feature_rows(spark, data_dir).select(*_STORED_COLUMNS)
    store = SnapshotStore(spark, new_scratch_dir(spark))
    store.put_each(df, RUN_DATE)
    if latest := store.latest():
        store.put(latest.key, df.filter(F.col(RUN_DATE) == latest.key))
        df = store.require_latest().read()
    return df.withColumn("snapshots", F.lit(len(store.keys())))


def load_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest train and test rows, quarantining rows with missing values."""
    run = _load_latest_run(spark, data_dir)
    inputs.write_and_read_back(QUARANTINE, run.omitted)
    counts = run.rows.selectExpr(
        f"max({RUN_DATE}) AS {RUN_DATE}",
        f"count_if({SPLIT} = '{TRAIN}') AS train_size",
        f"count_if({SPLIT} = '{TEST}') AS test_size",
        f"count_if({SPLIT} = '{TRAIN}' AND {LABEL}) AS train_arrests",
        f"count_if({SPLIT} = '{TRAIN}' AND NOT {LABEL}) AS train_no_arrests",
    )
    inputs.create_metrics_table(spark).record_rows("loaded_pair", counts)
    return run.rows.select(*_STORED_COLUMNS)


def validate_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count nulls, NaNs and infinities in each feature and the label, for every run and split."""
    df = _read_feature_rows(spark, data_dir)
    return validation.validate_features(
        df, FEATURES, by=(RUN_DATE, SPLIT), strict=strict
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the serving features into an array in model order and cast the label to double."""
    return _load_latest_run(spark, data_dir).rows.select(
        ROW_ID,
        SPLIT,
        F.array(*SERVING_FEATURES).alias("features"),
        F.col(LABEL).cast("double").alias("label"),
    )


def input_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving features of the first five training rows."""
    return first_rows(_load_train(spark, data_dir), SERVING_FEATURES)


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and record the train and test sizes and class percentages for every run."""
    report = checkpoint(
        reports.split_report(_read_feature_rows(spark, data_dir), by=[RUN_DATE])
    )
    inputs.create_metrics_table(spark).record_rows("split", report, by=[RUN_DATE])
    return report


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to one of three stratified folds."""
    return sampling.stratified_folds(_load_train_labels(spark, data_dir))


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows kept after undersampling to a 5:4 majority-to-minority ratio."""
    return sampling.undersample(_load_train_labels(spark, data_dir))


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class training row."""
    return balancing.find_minority_neighbours(_load_train(spark, data_dir), FEATURES)


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per minority training row using a narrower search."""
    train_df = _load_train(spark, data_dir)
    return balancing.find_minority_neighbours(
        train_df, FEATURES, reach=balancing.APPROXIMATE_REACH
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the SMOTE rows that bring the training minority class up to half the majority."""
    return balancing.smote(_load_train(spark, data_dir), FEATURES).drop(ROW_ID)


def balance_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the balanced training set. Synthetic rows use their base row's `row_id`."""
    run = _load_latest_run(spark, data_dir)
    balanced_df = (
        inputs.create_feature_pipeline(spark, run.run_date)
        .balance(run.pair.train)
        .read()
    )
    source_row_id = F.coalesce("base_id", ROW_ID).alias(ROW_ID)
    return balanced_df.select(
        source_row_id, "neighbour_id", "synthetic", *FEATURES, LABEL
    )


def balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size and class distribution of the original and stored balanced training sets."""
    run = _load_latest_run(spark, data_dir)
    balanced_df = (
        inputs.create_feature_pipeline(spark, run.run_date)
        .balance(run.pair.train)
        .read()
    )
    return reports.balance_report(run.pair.train, balanced_df)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by their mutual information with the label."""
    scores = information.mutual_information(_load_train(spark, data_dir), FEATURES)
    ranked = [(*entry, rank) for rank, entry in enumerate(scores.items(), start=1)]
    return create_small_df(
        spark, ranked, "feature string, mi_score double, score_rank int"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the model-ready rows with the selected feature names and values."""
    run = _load_latest_run(spark, data_dir)
    stage = inputs.create_feature_pipeline(spark, run.run_date).select(run.pair)
    selected_features = load_feature_selection(stage).kept
    return stage.read(TRAIN, TEST).select(
        ROW_ID,
        SPLIT,
        F.lit(selected_features).cast("array<string>").alias("feature_names"),
        F.array(*selected_features).cast("array<double>").alias("feature_values"),
        LABEL,
    )


def selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return the selected and dropped features and the top ten by mutual information."""
    selection = FeatureSelection.fit(_load_train(spark, data_dir), FEATURES)
    top_scores = dict(islice(selection.scores.items(), _REPORTED_FEATURES))
    report = create_small_df(
        spark,
        [(*selection.figures().values(), list(top_scores), list(top_scores.values()))],
        "original_features int, selected_features int, dropped_features int,"
        " feature_reduction_pct double, selected_list string, dropped_list string,"
        " top_features array<string>, top_scores array<double>",
    )
    inputs.create_metrics_table(spark).record_rows("selection", report)
    return report


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations for every run, using rows where both are finite."""
    return correlation.correlation_matrix(
        _read_feature_rows(spark, data_dir), FEATURES, by=RUN_DATE
    )


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each feature as kept, or as redundant with an earlier feature in the training set."""
    redundant = find_redundant_features(_load_train(spark, data_dir), FEATURES)
    return create_small_df(
        spark,
        [
            (name, name not in redundant, *redundant.get(name, (None, None)))
            for name in FEATURES
        ],
        "feature string, kept boolean, redundant_with string, correlation double",
    )


def _read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def _load_latest_run(spark: SparkSession, data_dir: str) -> FeatureRun:
    return get_latest_complete_run(_read_feature_rows(spark, data_dir))


def _load_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_latest_run(spark, data_dir).pair.train


def _load_train_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(_load_train(spark, data_dir).select(ROW_ID, LABEL))
