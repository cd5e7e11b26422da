"""Queries that train classifiers on the latest complete train/test split.

Models use the seven serving features unless a query states otherwise.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import (
    checkpoint,
    run_concurrently,
    new_scratch_dir,
    create_small_df,
    spread,
)
from blotter.columns import (
    FEATURES,
    LABEL,
    PREDICTION,
    PROBABILITY,
    ROW_ID,
    SERVING_FEATURES,
    SPLIT,
)
from blotter.errors import NotFoundError
from blotter.models.adaboost import fit_adaboost
from blotter.models.base import Classifier, TrainingSet
from blotter.models.catalog import Trainer
from blotter.models.knn import KnnClassifier
from blotter.models.linear import MEMBER_PROBABILITIES
from blotter.models.newton import fit_bagged_logistic, fit_linear_svm, fit_logistic
from blotter.models.registry import ModelRegistry
from blotter.models.trees import (
    BoostingSettings,
    fit_boosted_trees,
    fit_decision_tree,
    fit_random_forest,
)
from blotter.models.tuning import (
    QUICK_SEARCH,
    SearchSpace,
    out_of_fold_scores,
    search_settings,
)
from blotter.operators.balancing import balance
from blotter.operators.comparison import CHALLENGER, CHAMPION
from blotter.operators.evaluation import evaluate
from blotter.operators.pairs import Pair, get_latest_complete_run
from blotter.operators.sampling import FOLD_COL
from blotter.plans.features import ML_READY, FeaturePipeline
from blotter.plans.promotion import compare_live
from blotter.plans.training import importance_table, train_leaderboard, train_version
from blotter.queries import inputs
from blotter.sources.snapshots import SnapshotStore
from blotter.sources.tables import read_table

_SCORE_COLUMNS = (ROW_ID, LABEL, PROBABILITY, PREDICTION)
_COUNT_COLUMNS = ("records", "positives", "tp", "fp", "fn", "tn")
_LEADERBOARD_METRICS = ("accuracy", "weighted_f1", "mcc", "auc")
_TOP_FEATURES = 20


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model of 100 boosted trees, and score the test set."""
    return _fit_and_score_test(spark, data_dir, fit_boosted_trees).select(
        *_SCORE_COLUMNS
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a 20-tree random forest (the usual challenger), and score the test set."""
    return _fit_and_score_test(spark, data_dir, fit_random_forest).select(
        *_SCORE_COLUMNS
    )


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a decision tree (the interpretable baseline), and score the test set."""
    return _fit_and_score_test(spark, data_dir, fit_decision_tree).select(
        *_SCORE_COLUMNS
    )


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear support vector machine, and classify the test set.

    The model is fitted on the class-balanced training set. It outputs no probability to tune a
    threshold on, and would almost never predict an arrest if fitted on the imbalanced data.
    """
    splits = _load_balanced_train_test(spark, data_dir)
    model = _save_model(
        spark, fit_linear_svm(inputs.build_serving_training_set(splits))
    )
    return model.score(splits.test).select(ROW_ID, LABEL, PREDICTION)


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression baseline to convergence, save it, and score the test set."""
    splits = inputs.load_latest_train_test(spark, data_dir)
    model = fit_logistic(inputs.build_serving_training_set(splits))
    inputs.create_metrics_table(spark).record(
        "logistic", {"iterations": model.iterations}
    )
    return _save_model(spark, model).score(splits.test).select(*_SCORE_COLUMNS)


def train_bagged_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save 20 logistic models on bootstrap samples, and average their test scores."""
    scores_df = _fit_and_score_test(spark, data_dir, fit_bagged_logistic)
    return scores_df.select(
        ROW_ID, LABEL, MEMBER_PROBABILITIES, PROBABILITY, PREDICTION
    )


def train_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save AdaBoost with 20 trees of depth 5, and score the test set by ensemble vote."""
    scores_df = _fit_and_score_test(spark, data_dir, fit_adaboost).select(
        *_SCORE_COLUMNS
    )
    return scores_df.withColumnRenamed(PROBABILITY, "vote_share")


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test row by majority vote of its ten nearest neighbours in the training set."""
    splits = inputs.load_latest_train_test(spark, data_dir)
    model = KnnClassifier(list(SERVING_FEATURES), splits.train, voters=10)
    test_df = spread(splits.test.select(ROW_ID, *SERVING_FEATURES, LABEL))
    return model.score(test_df.filter(F.lit(not splits.train.isEmpty()))).select(
        *_SCORE_COLUMNS
    )


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, search_space: SearchSpace = QUICK_SEARCH
) -> DataFrame:
    """Tune hyperparameters for cross-validated average precision and return the trials."""
    search_result = search_settings(
        inputs.load_latest_train_test(spark, data_dir).train,
        SERVING_FEATURES,
        search_space,
    )
    inputs.create_metrics_table(spark).record(
        "best_settings", asdict(search_result.best.settings)
    )
    return inputs.write_and_read_back("trials", search_result.to_frame(spark))


def cross_validate_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's out-of-fold probability, using 50 trees and per-fold balancing."""
    train_df = inputs.load_latest_train_test(spark, data_dir).train
    scores_df = out_of_fold_scores(
        train_df, FEATURES, SERVING_FEATURES, BoostingSettings(trees=50)
    )
    fold_metrics_df = evaluate(scores_df, [FOLD_COL]).select(
        FOLD_COL, "average_precision"
    )
    inputs.create_metrics_table(spark).record_rows(
        "fold", fold_metrics_df, by=[FOLD_COL]
    )
    return scores_df.drop(PREDICTION)


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 boosted trees on all 21 features and return the top 20 by importance."""
    training_set = TrainingSet.of(
        inputs.load_latest_train_test(spark, data_dir).train, FEATURES
    )
    importance_df = importance_table(spark, fit_boosted_trees(training_set))
    return importance_df.filter(F.col("importance_rank") <= _TOP_FEATURES)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save eight classifier types, and rank them by MCC on the test set."""
    splits = inputs.load_latest_train_test(spark, data_dir)
    leaderboard_df = train_leaderboard(new_scratch_dir(spark), splits, SERVING_FEATURES)
    return leaderboard_df.selectExpr(
        "model_name",
        "int(mcc_rank) AS mcc_rank",
        *_COUNT_COLUMNS,
        *_LEADERBOARD_METRICS,
    )


def balanced_model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select a champion and a challenger from eight classifiers fitted on class-balanced data.

    Models are ranked by MCC on the test set, which is not resampled. The result is empty if there
    are no training rows.
    """
    splits = _load_balanced_train_test(spark, data_dir)
    leaderboard_df = train_leaderboard(
        output_dir or new_scratch_dir(spark), splits, SERVING_FEATURES
    )
    summary_exprs = (
        "int(mcc_rank) AS mcc_rank",
        "model_alias",
        "fit_records",
        "fit_arrests",
    )
    return leaderboard_df.filter("fit_records > 0").selectExpr(
        "model_name", *summary_exprs, *_COUNT_COLUMNS, *_LEADERBOARD_METRICS
    )


def train_and_register(
    spark: SparkSession,
    data_dir: str,
    search_space: SearchSpace = QUICK_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the training job: tune, fit and register a champion, and return its metrics per split."""
    latest_run = get_latest_complete_run(read_table(spark, data_dir, "feature_rows"))
    if latest_run.run_date is None:
        raise NotFoundError("no run date has both a train set and a test set")
    search_result = search_settings(
        latest_run.pair.train, SERVING_FEATURES, search_space
    )
    metrics_df = train_version(
        output_dir or new_scratch_dir(spark),
        latest_run.pair,
        SERVING_FEATURES,
        search_result,
    )
    weighted_metrics = ("weighted_precision", "weighted_recall", "weighted_f1")
    return metrics_df.select(
        SPLIT,
        "model_version",
        *_COUNT_COLUMNS,
        "accuracy",
        *weighted_metrics,
        "mcc",
        "auc",
    )


def train_on_selected_features(
    spark: SparkSession,
    data_dir: str,
    search_space: SearchSpace = QUICK_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Balance classes, select features and save the splits, then tune and register a champion.

    Returns the reloaded model's test set scores along with each row's input feature values. If no
    features are selected, no model is trained and the result is empty.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    latest_run = get_latest_complete_run(read_table(spark, data_dir, "feature_rows"))
    scaled_splits = latest_run.pair.transform(
        lambda df: df.select(ROW_ID, *FEATURES, LABEL)
    )
    pipeline = FeaturePipeline(spark, output_dir, latest_run.run_date or inputs.RUN_DAY)
    balanced_df = (
        pipeline.balance(scaled_splits.train)
        .read()
        .select(*scaled_splits.train.columns)
    )
    pipeline.select(Pair(balanced_df, scaled_splits.test))

    ml_ready_splits = Pair.stored_in(
        SnapshotStore(spark, f"{output_dir}/{ML_READY}").require_latest()
    )
    features = [name for name in ml_ready_splits.train.columns if name in FEATURES]
    if not features:
        return create_small_df(
            spark,
            [],
            "row_id bigint, arrest boolean, feature_names array<string>, feature_values"
            " array<double>, fit_records bigint, probability double, prediction boolean",
        )
    train_version(
        output_dir,
        ml_ready_splits,
        features,
        search_settings(scaled_splits.train, features, search_space, FEATURES),
    )
    model = ModelRegistry(spark, output_dir).load(CHAMPION).classifier
    return model.score(ml_ready_splits.test).select(
        ROW_ID,
        LABEL,
        F.lit(model.features).alias("feature_names"),
        F.array(*model.features).alias("feature_values"),
        F.lit(ml_ready_splits.train.count()).cast("bigint").alias("fit_records"),
        PROBABILITY,
        PREDICTION,
    )


def compare_models_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a saved boosted-tree champion and random forest challenger on the same test set."""
    splits = inputs.load_latest_train_test(spark, data_dir)
    training_set = inputs.build_serving_training_set(splits)
    models = run_concurrently(
        spark,
        lambda trainer: trainer(training_set),
        (fit_boosted_trees, fit_random_forest),
    )
    registry = ModelRegistry(spark, new_scratch_dir(spark))
    for model, alias in zip(models, (CHAMPION, CHALLENGER), strict=True):
        registry.register(model, alias)
    comparison_df = compare_live(
        registry, lambda model: model.classifier.score(splits.test)
    )
    return comparison_df.drop("model_name").withColumnRenamed("records", "test_records")


def _load_balanced_train_test(spark: SparkSession, data_dir: str) -> Pair:
    splits = inputs.load_latest_train_test(spark, data_dir)
    balanced_df = balance(splits.train, FEATURES).select(
        ROW_ID, *SERVING_FEATURES, LABEL
    )
    return Pair(checkpoint(balanced_df), splits.test)


def _save_model(spark: SparkSession, model: Classifier) -> Classifier:
    model.save(spark, new_scratch_dir(spark))
    return model


def _fit_and_score_test(
    spark: SparkSession, data_dir: str, trainer: Trainer
) -> DataFrame:
    splits = inputs.load_latest_train_test(spark, data_dir)
    return _save_model(spark, trainer(inputs.build_serving_training_set(splits))).score(
        splits.test
    )
