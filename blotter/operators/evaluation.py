"""Binary classification metrics, computed for any number of models at once.

The input has a boolean label, a `probability` and a boolean `prediction`; `by` lists the grouping
columns that identify models and splits. MLlib's evaluators handle one model at a time, bin the
scores, and lack both the Matthews correlation coefficient (MCC) and step-wise average precision.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.columns import LABEL, PREDICTION, PROBABILITY
from blotter.operators.ordering import with_running_totals
from blotter.settings import DECISION_THRESHOLD

CLASS_NAMES = ("No Arrest", "Arrest")
IS_VALID_PROBABILITY = f"{PROBABILITY} >= 0 AND {PROBABILITY} <= 1"

_CONFUSION_MATRIX_CONDITIONS = {
    "tp": f"{LABEL} AND {PREDICTION}",
    "fp": f"NOT {LABEL} AND {PREDICTION}",
    "fn": f"{LABEL} AND NOT {PREDICTION}",
    "tn": f"NOT {LABEL} AND NOT {PREDICTION}",
}
_MIN_LIKELIHOOD = 1e-16
# Number of quantiles per class, each with a relative rank error of at most 1 / _SKETCH_ACCURACY.
# The AUC estimation error is bounded by 1 / _NUM_QUANTILES + 2 / _SKETCH_ACCURACY = 0.0024.
_NUM_QUANTILES = 500
_SKETCH_ACCURACY = 5_000


def with_prediction(
    scores_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add `prediction`, which is true when the probability is at or above the threshold."""
    return scores_df.withColumn(PREDICTION, F.col(PROBABILITY) >= threshold)


def filter_valid_scores(scores_df: DataFrame, require_label: bool = True) -> DataFrame:
    """Return distinct scores with a valid probability and, if `require_label`, a non-null label."""
    valid_df = scores_df.filter(IS_VALID_PROBABILITY)
    if require_label:
        valid_df = valid_df.filter(f"{LABEL} IS NOT NULL")
    return with_prediction(valid_df.distinct())


def confusion_counts(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with `tp`, `fp`, `fn` and `tn` counts."""
    return scores_df.groupBy(*by).agg(
        *[
            F.expr(f"count_if({condition}) AS {cell}")
            for cell, condition in _CONFUSION_MATRIX_CONDITIONS.items()
        ]
    )


def confusion_matrix(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to four rows per group, including zero counts."""
    return counts_df.selectExpr(
        *by,
        "stack(4, false, false, tn, false, true, fp, true, false, fn, true, true, tp)"
        " AS (actual, predicted, records)",
    )


def with_decision_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, support-weighted metrics and MCC to confusion counts."""
    return counts_df.selectExpr(
        "*",
        "tp + fp + fn + tn AS records",
        "tp + fn AS positives",
        "tn + fp AS negatives",
        f"{_safe_divide_sql('tp + tn', 'records')} AS accuracy",
        f"{_weighted_metric_sql('precision')} AS weighted_precision",
        "accuracy AS weighted_recall",
        f"{_weighted_metric_sql('f1')} AS weighted_f1",
        # Cast to double: the product of four counts overflows a long at about 100,000 rows.
        _safe_divide_sql(
            "double(tp) * tn - double(fp) * fn",
            "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))",
        )
        + " AS mcc",
    )


def class_report(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus macro and weighted averages."""
    negative_metrics = _class_metrics_sql(False)
    positive_metrics = _class_metrics_sql(True)
    total_sql = "tp + fp + fn + tn"
    report_rows = {
        CLASS_NAMES[0]: [*negative_metrics.values(), "tn + fp"],
        CLASS_NAMES[1]: [*positive_metrics.values(), "tp + fn"],
        "macro avg": [
            *(
                f"({negative_metrics[name]} + {positive_metrics[name]}) / 2"
                for name in positive_metrics
            ),
            total_sql,
        ],
        "weighted avg": [*map(_weighted_metric_sql, positive_metrics), total_sql],
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(values)}" for name, values in report_rows.items()
    )
    return counts_df.selectExpr(
        *by,
        f"stack({len(report_rows)}, {stack_args})"
        " AS (class_name, precision_value, recall_value, f1_value, support)",
    )


def evaluate(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact metrics per group in a single pass over the scores.

    Returns the confusion counts and decision metrics, plus `auc` (ties count as 0.5; null with one
    class or no probabilities), `average_precision` (step-wise; 0 without positives), `pr_area`
    (trapezoidal; null without positives) and `log_loss`. Rows are aggregated per distinct score,
    and the curves are built from distributed running totals in descending score order.
    """
    score_counts_df = confusion_counts(scores_df, [*by, PROBABILITY]).selectExpr(
        "*", "tp + fn AS hits", "tn + fp AS misses"
    )
    curve_df = with_running_totals(
        score_counts_df,
        by,
        [F.desc(PROBABILITY)],
        {"hits_so_far": F.col("hits"), "rows_so_far": F.expr("hits + misses")},
    ).selectExpr(
        "*",
        "hits_so_far / rows_so_far AS precision_here",
        "coalesce(try_divide(hits_so_far - hits, rows_so_far - hits - misses), precision_here)"
        " AS precision_before",
    )
    totals_df = curve_df.groupBy(*by).agg(
        *[F.expr(f"sum({cell}) AS {cell}") for cell in _CONFUSION_MATRIX_CONDITIONS],
        # Twice the number of concordant pairs. Decimal arithmetic keeps it exact beyond 2^63.
        F.expr(
            "sum(misses::decimal(17, 0) * (2 * hits_so_far - hits))"
            f" FILTER (WHERE {PROBABILITY} IS NOT NULL) AS ordered"
        ),
        F.expr("sum(hits * precision_here) AS under_steps"),
        F.expr("sum(hits * (precision_here + precision_before) / 2) AS under_lines"),
        F.expr(
            f"sum(hits * ln(greatest({PROBABILITY}, {_MIN_LIKELIHOOD}))"
            f" + misses * ln(greatest(1 - {PROBABILITY}, {_MIN_LIKELIHOOD}))) AS likelihood"
        ),
    )
    return with_decision_metrics(totals_df).selectExpr(
        "* EXCEPT (ordered, under_steps, under_lines, likelihood)",
        "try_divide(double(ordered), 2D * positives * negatives) AS auc",
        f"{_safe_divide_sql('under_steps', 'positives')} AS average_precision",
        "try_divide(under_lines, positives) AS pr_area",
        "0 - likelihood / records AS log_loss",
    )


def estimate_auc(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate each group's ROC AUC to within 0.0025 from quantile sketches, without a full sort.

    Unlike fixed-width bins, quantiles adapt to skewed score distributions.
    """
    percentiles_sql = f"array({', '.join(f'{(i + 0.5) / _NUM_QUANTILES}D' for i in range(_NUM_QUANTILES))})"
    quantiles_df = (
        scores_df.groupBy(*by, LABEL)
        .agg(
            F.expr("count(*) AS size"),
            F.expr(
                f"percentile_approx({PROBABILITY}, {percentiles_sql}, {_SKETCH_ACCURACY}) AS quantiles"
            ),
        )
        .withColumn("score", F.explode("quantiles"))
    )
    asc_window = Window.partitionBy(*by).orderBy("score")
    desc_window = Window.partitionBy(*by).orderBy(F.desc("score"))
    negative_count = F.count_if(~F.col(LABEL))
    # Both window frames include ties, so each tied negative contributes 0.5 to the result.
    negatives_below = (
        _NUM_QUANTILES
        + negative_count.over(asc_window)
        - negative_count.over(desc_window)
    ) / 2
    return (
        quantiles_df.withColumn("beaten", negatives_below)
        .groupBy(*by)
        .agg(
            F.expr(f"max(if({LABEL}, size, 0)) AS positives"),
            F.expr(f"max(if({LABEL}, 0, size)) AS negatives"),
            F.expr(
                f"avg(beaten) FILTER (WHERE {LABEL}) / {_NUM_QUANTILES} AS auc_estimate"
            ),
        )
        .withColumn("auc_estimate", F.expr("if(negatives > 0, auc_estimate, NULL)"))
    )


def agreement(scores_df: DataFrame, model: str, case: str) -> DataFrame:
    """Compute the prediction agreement rate for each pair of models on the cases both scored.

    To avoid a self-join, each case is aggregated to an array of predictions, bounded in size by the
    number of models. Identical arrays are counted, and only distinct ones are exploded into pairs.
    Duplicate rows count once.
    """
    pattern_counts_df = (
        scores_df.groupBy(case)
        .agg(
            F.sort_array(F.collect_set(F.struct(model, PREDICTION))).alias("decisions")
        )
        .groupBy("decisions")
        .agg(F.expr("count(*) AS cases"))
    )
    return (
        pattern_counts_df.selectExpr("*", "posexplode(decisions) AS (position, a)")
        .selectExpr(
            "cases",
            "a",
            "explode(slice(decisions, position + 2, size(decisions))) AS b",
        )
        .groupBy(F.col("a")[model].alias("model_a"), F.col("b")[model].alias("model_b"))
        .agg(
            F.expr("sum(cases) AS shared_cases"),
            F.expr(f"sum(if(a.{PREDICTION} = b.{PREDICTION}, cases, 0)) AS agreed"),
        )
        .withColumn("agreement", F.expr("agreed / shared_cases"))
    )


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metrics_sql(label: bool) -> dict[str, str]:
    """Build SQL for one class's metrics from the confusion counts. Undefined metrics are 0."""
    true_pos, false_pos, false_neg = ("tp", "fp", "fn") if label else ("tn", "fn", "fp")
    return {
        "precision": _safe_divide_sql(true_pos, f"{true_pos} + {false_pos}"),
        "recall": _safe_divide_sql(true_pos, f"{true_pos} + {false_neg}"),
        "f1": _safe_divide_sql(
            f"2 * {true_pos}", f"2 * {true_pos} + {false_pos} + {false_neg}"
        ),
    }


def _weighted_metric_sql(metric: str) -> str:
    negative_sql = _class_metrics_sql(False)[metric]
    positive_sql = _class_metrics_sql(True)[metric]
    return _safe_divide_sql(
        f"(tn + fp) * {negative_sql} + (tp + fn) * {positive_sql}", "tp + fp + fn + tn"
    )
