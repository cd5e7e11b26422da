"""Compare champion and challenger models, and reassign registry aliases accordingly.

The registry has three tables: versions (`model_name`, `model_version`, `run_id`, `status`), aliases
(`model_name`, `model_alias`, `model_version`) and the metrics logged by training runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cluster import broadcast_if_small, checkpoint
from blotter.columns import LABEL, PREDICTION, PROBABILITY
from blotter.errors import NotFoundError
from blotter.functions.numeric import all_finite
from blotter.operators.evaluation import evaluate
from blotter.operators.ordering import with_row_number

CHAMPION = "champion"
CHALLENGER = "challenger"
PREVIOUS_CHAMPION = "previous_champion"
ROLE = "model_alias"

TEST_METRICS = (
    "test_mcc",
    "test_accuracy",
    "test_auc",
    "test_f1",
    "test_precision",
    "test_recall",
)
LIVE_METRICS = {
    "live_mcc": "mcc",
    "live_accuracy": "accuracy",
    "live_auc": "auc",
    "live_f1": "weighted_f1",
}

_ROLES = (CHAMPION, CHALLENGER, PREVIOUS_CHAMPION)
_VERSION_KEY = ["model_name", "model_version"]


def get_final_metrics(
    run_metrics: DataFrame, metric_names: Sequence[str] = TEST_METRICS
) -> DataFrame:
    """Pivot to one row per run with each metric's latest finite value, by step then timestamp."""
    latest = F.max(F.struct("step", "logged_at", "metric_value"))
    return (
        run_metrics.filter(
            F.col("metric_name").isin(*metric_names) & all_finite(["metric_value"])
        )
        .groupBy("run_id", "metric_name")
        .agg(latest.metric_value.alias("value"))
        .groupBy("run_id")
        .pivot("metric_name", list(metric_names))
        .max("value")
    )


def versions_by_role(aliases: DataFrame) -> DataFrame:
    """Return one row per model with a `<role>_version` column for each role, null if unset."""
    return aliases.groupBy("model_name").agg(
        *[
            F.expr(
                f"max(model_version) FILTER (WHERE {ROLE} = '{role}') AS {role}_version"
            )
            for role in _ROLES
        ]
    )


def find_incomparable_models(aliases: DataFrame, versions: DataFrame) -> DataFrame:
    """Return models missing a champion or a challenger, with a presence flag for each role."""
    return (
        versions.select("model_name")
        .distinct()
        .join(versions_by_role(aliases), "model_name", "full")
        .selectExpr(
            "model_name",
            "champion_version IS NOT NULL AS has_champion",
            "challenger_version IS NOT NULL AS has_challenger",
        )
        .filter("NOT (has_champion AND has_challenger)")
    )


def get_comparison_runs(aliases: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the champion and challenger `run_id` (nullable) for each model with both roles."""
    return (
        versions_by_role(aliases)
        .dropna(subset=["champion_version", "challenger_version"])
        .selectExpr(
            "model_name",
            f"stack(2, '{CHAMPION}', champion_version, '{CHALLENGER}', challenger_version)"
            f" AS ({ROLE}, model_version)",
        )
        .join(versions, _VERSION_KEY, "left")
        .select("model_name", ROLE, "run_id")
    )


def compare_stored(
    aliases: DataFrame, versions: DataFrame, run_metrics: DataFrame
) -> DataFrame:
    """Compare champion and challenger on logged test metrics, treating missing values as 0."""
    metrics_df = (
        get_comparison_runs(aliases, versions)
        .join(get_final_metrics(run_metrics), "run_id", "left")
        .unpivot(["model_name", ROLE], list(TEST_METRICS), "metric_name", "value")
    )
    return _pivot_by_role(metrics_df, ["model_name", "metric_name"], on_tie="Tie")


def compare_across(
    aliases: DataFrame,
    versions: DataFrame,
    run_metrics: DataFrame,
    min_gain: float = 0.0,
) -> DataFrame:
    """Compare each champion with the challengers of all other models on logged test metrics.

    Missing values are treated as 0. A pair's `recommendation` is 'PROMOTE' if the challenger's test
    MCC exceeds the champion's by more than `min_gain`, otherwise 'KEEP'.
    """
    metrics_df = checkpoint(
        aliases.filter(F.col(ROLE).isin(CHAMPION, CHALLENGER))
        .join(versions.select(*_VERSION_KEY, "run_id"), _VERSION_KEY, "left")
        .join(get_final_metrics(run_metrics), "run_id", "left")
        .fillna(0.0, list(TEST_METRICS))
        .withColumn("mcc", F.col("test_mcc"))
        .unpivot(
            [ROLE, *_VERSION_KEY, "mcc"], list(TEST_METRICS), "metric_name", "value"
        )
    )
    champions_df, challengers_df = (
        metrics_df.filter(F.col(ROLE) == role)
        .drop(ROLE)
        .toDF(f"{role}_model", f"{role}_version", f"{role}_mcc", "metric_name", role)
        for role in (CHAMPION, CHALLENGER)
    )
    gain = F.col("challenger_mcc") - F.col("champion_mcc")
    return (
        champions_df.join(challengers_df, "metric_name")
        .filter("champion_model <> challenger_model")
        .select(
            *(
                "champion_model",
                "champion_version",
                "challenger_model",
                "challenger_version",
            ),
            *("metric_name", CHAMPION, CHALLENGER, *_comparison_columns(on_tie="Tie")),
            F.when(gain > min_gain, "PROMOTE")
            .otherwise("KEEP")
            .alias("recommendation"),
        )
    )


def compare_named_models(
    aliases: DataFrame,
    versions: DataFrame,
    run_metrics: DataFrame,
    champion_name: str,
    challenger_name: str,
) -> DataFrame:
    """Compare the champion of `champion_name` with the challenger of `challenger_name`."""
    alias_dfs = []
    for name, role in ((champion_name, CHAMPION), (challenger_name, CHALLENGER)):
        alias_dfs.append(
            aliases.filter((F.col("model_name") == name) & (F.col(ROLE) == role))
        )
        if alias_dfs[-1].isEmpty():
            raise NotFoundError(f"no version of {name} has the alias '{role}'")
    compare_fn = compare_stored if champion_name == challenger_name else compare_across
    return compare_fn(alias_dfs[0].union(alias_dfs[1]), versions, run_metrics)


def compare_scores(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare both roles on their scores for the same `records`. The champion wins ties."""
    metrics_df = (
        evaluate(scores_df, [*by, ROLE])
        .withColumnsRenamed({source: name for name, source in LIVE_METRICS.items()})
        .unpivot([*by, ROLE, "records"], list(LIVE_METRICS), "metric_name", "value")
    )
    return _pivot_by_role(
        metrics_df, [*by, "metric_name", "records"], on_tie="Champion"
    )


def filter_to_common_cases(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Keep the scores for cases scored by both of a model's runs from `get_comparison_runs`."""
    outcome = F.struct(LABEL, PROBABILITY, PREDICTION)
    roles = [CHAMPION, CHALLENGER]
    return (
        scores_df.join(broadcast_if_small(runs_df), "run_id")
        .groupBy("model_name", "case_id")
        .agg(
            *[F.max(F.when(F.col(ROLE) == role, outcome)).alias(role) for role in roles]
        )
        .dropna(subset=roles)
        .unpivot("model_name", roles, ROLE, "outcome")
        .select("model_name", ROLE, "outcome.*")
    )


def recommend_promotion(
    comparison_df: DataFrame, metric: str, min_gain: float = 0.0
) -> DataFrame:
    """Return each challenger's `gain` in `metric`, recommending 'PROMOTE' above `min_gain`."""
    gain = F.col("improvement")
    return comparison_df.filter(F.col("metric_name") == metric).select(
        "model_name",
        gain.alias("gain"),
        F.when(gain > min_gain, "PROMOTE").otherwise("KEEP").alias("recommendation"),
    )


def promote_challengers(aliases: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return the aliases with the challenger of each model in `models_df` promoted to champion.

    The current champion becomes the previous champion, and the challenger alias is removed.
    """
    version_exprs = {
        CHAMPION: "challenger_version",
        PREVIOUS_CHAMPION: "champion_version",
        CHALLENGER: "NULL",
    }
    return _reassign_aliases(aliases, models_df, version_exprs)


def roll_back_champions(aliases: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return the aliases with each model in `models_df` rolled back to its previous champion."""
    return _reassign_aliases(
        aliases, models_df, {CHAMPION: "previous_champion_version"}
    )


def rank_versions(
    versions: DataFrame, aliases: DataFrame, run_metrics: DataFrame
) -> DataFrame:
    """Rank all ready versions by descending MCC, including their aliases and test metrics."""
    version_aliases_df = aliases.groupBy(*_VERSION_KEY).agg(
        F.sort_array(F.collect_set(ROLE)).alias("aliases")
    )
    ready_versions_df = (
        versions.filter("status = 'READY'")
        .join(version_aliases_df, _VERSION_KEY, "left")
        .join(get_final_metrics(run_metrics), "run_id", "left")
        .selectExpr(
            *_VERSION_KEY,
            "run_id",
            "coalesce(aliases, array()) AS aliases",
            *TEST_METRICS,
        )
    )
    ranked_df = with_row_number(
        ready_versions_df, "mcc_rank", F.desc_nulls_last("test_mcc"), *_VERSION_KEY
    )
    return ranked_df.withColumn("mcc_rank", F.col("mcc_rank").cast("int"))


def _pivot_by_role(metrics_df: DataFrame, by: Sequence[str], on_tie: str) -> DataFrame:
    role_aggs = [
        F.expr(f"coalesce(max(value) FILTER (WHERE {ROLE} = '{role}'), 0D) AS {role}")
        for role in (CHAMPION, CHALLENGER)
    ]
    return (
        metrics_df.groupBy(*by)
        .agg(*role_aggs)
        .select("*", *_comparison_columns(on_tie))
    )


def _comparison_columns(on_tie: str) -> list[Column]:
    return [
        F.expr("challenger - champion AS improvement"),
        F.expr(
            "CASE WHEN challenger > champion THEN 'Challenger'"
            f" WHEN challenger = champion THEN '{on_tie}' ELSE 'Champion' END AS winner"
        ),
    ]


def _reassign_aliases(
    aliases: DataFrame, models_df: DataFrame, version_exprs: dict[str, str]
) -> DataFrame:
    """Upsert aliases for the models in `models_df`, using one SQL version expression per role.

    A null version deletes the alias. Models whose new champion version would be null are skipped.
    """
    stack_args = ", ".join(
        f"'{role}', bigint({version})" for role, version in version_exprs.items()
    )
    updates_df = (
        versions_by_role(aliases)
        .join(models_df, "model_name", "left_semi")
        .filter(f"{version_exprs[CHAMPION]} IS NOT NULL")
        .selectExpr(
            "model_name",
            f"stack({len(version_exprs)}, {stack_args}) AS ({ROLE}, model_version)",
        )
    )
    unchanged_df = aliases.join(updates_df, ["model_name", ROLE], "left_anti")
    return unchanged_df.unionByName(updates_df.dropna())
