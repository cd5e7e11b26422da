"""Queries that evaluate past models from their logged scores and recorded metrics.

Logged rows are deduplicated and filtered to those with a label and a probability in [0, 1].
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.cluster import checkpoint, new_scratch_dir
from blotter.columns import SPLIT, TEST
from blotter.models.registry import AliasTable
from blotter.operators import comparison, evaluation
from blotter.queries import inputs
from blotter.sources.tables import read_table

_GROUP_KEYS = ("run_id", SPLIT)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by actual and predicted class for each run and split."""
    return evaluation.confusion_matrix(_counts(spark, data_dir), _GROUP_KEYS)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and record accuracy, MCC and weighted precision, recall and F1 per run and split."""
    report_columns = (
        "records",
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
        "mcc",
    )
    metrics = evaluation.with_decision_metrics(_counts(spark, data_dir))
    report = checkpoint(metrics.select(*_GROUP_KEYS, *report_columns))
    inputs.create_metrics_table(spark).record_rows(
        "classification", report, by=_GROUP_KEYS
    )
    return report


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with averages, per run and split."""
    return evaluation.class_report(_counts(spark, data_dir), _GROUP_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run and split."""
    return _compute_metrics(spark, data_dir).select(
        *_GROUP_KEYS, "positives", "negatives", "auc"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC without sorting, for monitoring very large score logs."""
    return evaluation.estimate_auc(_scores(spark, data_dir), _GROUP_KEYS)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the step-wise area under the precision-recall curve for each run and split."""
    return _compute_metrics(spark, data_dir).select(
        *_GROUP_KEYS, "records", "positives", "average_precision"
    )


def log_loss_and_pr_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and interpolated PR AUC for each run and split."""
    return _compute_metrics(spark, data_dir).select(
        *_GROUP_KEYS, "records", "log_loss", "pr_area"
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise prediction agreement between runs on common cases, labelled or not."""
    logged_scores = read_table(spark, data_dir, "logged_scores")
    scores = evaluation.with_prediction(
        logged_scores.filter(evaluation.IS_VALID_PROBABILITY)
    )
    pairs = evaluation.agreement(scores, model="run_id", case="case_id")
    return pairs.withColumnsRenamed({"model_a": "run_a", "model_b": "run_b"})


def compare_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each champion with its challenger on the test cases that both scored."""
    aliases, versions, _ = _read_registry_tables(spark, data_dir)
    logged_scores = read_table(spark, data_dir, "logged_scores").filter(
        f"{SPLIT} = '{TEST}'"
    )
    scores = evaluation.with_prediction(
        logged_scores.filter(evaluation.IS_VALID_PROBABILITY).dropna()
    )
    common_scores = comparison.filter_to_common_cases(
        scores, comparison.get_comparison_runs(aliases, versions)
    )
    comparison_df = comparison.compare_scores(common_scores, by=["model_name"])
    return comparison_df.withColumnRenamed("records", "shared_cases")


def compare_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each champion with its challenger on recorded metrics.

    Models missing a champion or a challenger are reported in the metrics table.
    """
    aliases, versions, run_metrics = _read_registry_tables(spark, data_dir)
    incomparable_models = comparison.find_incomparable_models(aliases, versions)
    inputs.create_metrics_table(spark).record_rows(
        "uncontested", incomparable_models, by=["model_name"]
    )
    return comparison.compare_stored(aliases, versions, run_metrics)


def compare_across_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each champion with other models' challengers and add a promotion recommendation."""
    return comparison.compare_across(*_read_registry_tables(spark, data_dir))


def promote_challengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each challenger with a higher recorded MCC and return the updated aliases."""
    aliases, versions, run_metrics = _read_registry_tables(spark, data_dir)
    comparison_df = comparison.compare_stored(aliases, versions, run_metrics)
    recommendations = checkpoint(
        comparison.recommend_promotion(comparison_df, "test_mcc")
    )
    alias_table = AliasTable(spark, new_scratch_dir(spark))
    alias_table.replace(aliases)
    alias_table.promote(recommendations.filter("recommendation = 'PROMOTE'"))
    result = recommendations.join(
        comparison.versions_by_role(alias_table.read()), "model_name"
    )
    return result.withColumnRenamed("gain", "mcc_gain")


def roll_back_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the previous champion of every model that has one, and return the stored aliases.

    Models without a previous champion are reported in the metrics table.
    """
    aliases = read_table(spark, data_dir, "model_aliases")
    alias_table = AliasTable(spark, new_scratch_dir(spark))
    alias_table.replace(aliases)
    skipped = alias_table.roll_back(aliases).selectExpr(
        "model_name", "false AS has_previous_champion"
    )
    inputs.create_metrics_table(spark).record_rows(
        "not_rolled_back", skipped, by=["model_name"]
    )
    return alias_table.read()


def rank_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all model versions with READY status by their recorded test MCC."""
    aliases, versions, run_metrics = _read_registry_tables(spark, data_dir)
    return comparison.rank_versions(versions, aliases, run_metrics)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(read_table(spark, data_dir, "logged_scores"))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(_scores(spark, data_dir), _GROUP_KEYS)


def _compute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.evaluate(_scores(spark, data_dir), _GROUP_KEYS)


def _read_registry_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("model_aliases", "model_versions", "run_metrics")
    return [read_table(spark, data_dir, name) for name in table_names]
