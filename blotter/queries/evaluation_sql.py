"""DuckDB reference SQL for the evaluation queries."""

_TEST_METRICS = [
    f"test_{name}" for name in ("mcc", "accuracy", "auc", "f1", "precision", "recall")
]

_PREDICTIONS = """
    SELECT DISTINCT *, probability >= 0.5 AS predicted
    FROM logged_scores WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)"""
_LABELLED_SCORES = f"SELECT * FROM ({_PREDICTIONS}) WHERE arrest IS NOT NULL"


def _per_class_metrics_sql(scores: str, by: str) -> str:
    """Build SQL for per-class metrics: two rows per group, with `side` as the positive class."""
    return f"""
    SELECT {by}, side, count(*) FILTER (arrest = side) AS support,
        coalesce(avg((arrest = side)::INT) FILTER (predicted = side), 0) AS p,
        coalesce(avg((predicted = side)::INT) FILTER (arrest = side), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([false, true]) AS side FROM ({scores})) GROUP BY {by}, side"""


def _decision_metrics_sql(scores: str, by: str) -> str:
    return f"""
    SELECT {by}, records, accuracy, weighted_precision, weighted_recall, weighted_f1,
        coalesce(
            (tp * tn - fp * fn) / nullif(sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0
        ) AS mcc
    FROM (
        SELECT {by}, count(*) AS records, avg((arrest = predicted)::INT) AS accuracy,
            sum((arrest AND predicted)::DOUBLE) AS tp, sum((predicted > arrest)::DOUBLE) AS fp,
            sum((arrest > predicted)::DOUBLE) AS fn, records - tp - fp - fn AS tn
        FROM ({scores}) GROUP BY {by}
    ) JOIN (
        SELECT {by}, weighted_avg(p, support) AS weighted_precision,
            weighted_avg(r, support) AS weighted_recall, weighted_avg(f, support) AS weighted_f1
        FROM ({_per_class_metrics_sql(scores, by)}) GROUP BY {by}
    ) USING ({by})"""


def _roc_auc_sql(scores: str, by: str) -> str:
    """Build SQL that computes ROC AUC from the rank sum of the positives (Mann-Whitney U)."""
    return f"""
    SELECT {by}, count(*) FILTER (arrest) AS positives, count(*) FILTER (NOT arrest) AS negatives,
        (sum(mid_rank) FILTER (arrest) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
        FROM ({scores}) WINDOW ascending AS (PARTITION BY {by} ORDER BY probability)
    ) GROUP BY {by}"""


CONFUSION_MATRIX = f"""
    SELECT run_id, split, actual, said AS predicted,
        count(*) FILTER (arrest = actual AND cells.predicted = said) AS records
    FROM (
        SELECT *, unnest([false, false, true, true]) AS actual,
            unnest([false, true, false, true]) AS said
        FROM ({_LABELLED_SCORES})
    ) cells GROUP BY run_id, split, actual, said"""

DECISION_METRICS = _decision_metrics_sql(_LABELLED_SCORES, "run_id, split")

CLASS_REPORT = f"""
    WITH classes AS ({_per_class_metrics_sql(_LABELLED_SCORES, "run_id, split")})
    SELECT run_id, split, if(side, 'Arrest', 'No Arrest') AS class_name,
        p AS precision_value, r AS recall_value, f AS f1_value, support
    FROM classes
    UNION ALL
    SELECT run_id, split, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT run_id, split, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
        weighted_avg(f, support), sum(support)::BIGINT
    FROM classes GROUP BY run_id, split"""

ROC_AUC = _roc_auc_sql(_LABELLED_SCORES, "run_id, split")

AVERAGE_PRECISIONS = f"""
    SELECT run_id, split, count(*) AS records, count(*) FILTER (arrest) AS positives,
        coalesce(avg(so_far) FILTER (arrest), 0) AS average_precision
    FROM (
        SELECT *, avg(arrest::INT) OVER descending AS so_far FROM ({_LABELLED_SCORES})
        WINDOW descending AS (PARTITION BY run_id, split ORDER BY probability DESC)
    ) GROUP BY ALL"""

LOG_LOSS_AND_PR_AUC = f"""
    WITH scores AS ({_LABELLED_SCORES}
    ), points AS (
        SELECT DISTINCT run_id, split, probability, avg(arrest::INT) OVER descending AS p,
            sum(arrest::INT) OVER descending
                / nullif(sum(arrest::INT) OVER (PARTITION BY run_id, split), 0) AS r
        FROM scores WINDOW descending AS (PARTITION BY run_id, split ORDER BY probability DESC)
    ), strips AS (
        SELECT run_id, split,
            (r - lag(r, 1, 0) OVER downwards) * (p + coalesce(lag(p) OVER downwards, p)) / 2 AS area
        FROM points WINDOW downwards AS (PARTITION BY run_id, split ORDER BY probability DESC)
    )
    SELECT * FROM (
        SELECT run_id, split, count(*) AS records,
            avg(-ln(greatest(if(arrest, probability, 1 - probability), 1e-16))) AS log_loss
        FROM scores GROUP BY ALL
    ) NATURAL JOIN (SELECT run_id, split, sum(area) AS pr_area FROM strips GROUP BY ALL)"""

MODEL_AGREEMENT = f"""
    WITH decided AS ({_PREDICTIONS})
    SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_cases,
        count(*) FILTER (a.predicted = b.predicted) AS agreed,
        avg((a.predicted = b.predicted)::INT) AS agreement
    FROM decided a JOIN decided b ON a.case_id = b.case_id AND a.run_id < b.run_id GROUP BY ALL"""

_CHAMPION_CHALLENGER_PAIRS = """
    WITH named AS (FROM model_aliases LEFT JOIN model_versions USING (model_name, model_version))
    SELECT model_name, a.model_version AS champion_version, a.run_id AS champion_run,
        b.model_version AS challenger_version, b.run_id AS challenger_run
    FROM named a JOIN named b USING (model_name)
    WHERE a.model_alias = 'champion' AND b.model_alias = 'challenger'"""

_LATEST_METRIC_VALUES = """
    SELECT run_id, metric_name, last(metric_value ORDER BY step, logged_at, metric_value) AS value
    FROM run_metrics WHERE isfinite(metric_value) GROUP BY ALL"""

LOGGED_COMPARISONS = f"""
    WITH tested AS (FROM ({_LABELLED_SCORES}) WHERE split = 'test'
    ), shared AS (
        SELECT model_name, unnest(['champion', 'challenger']) AS role,
            unnest([a, b], recursive := true)
        FROM ({_CHAMPION_CHALLENGER_PAIRS})
        JOIN tested a ON a.run_id = champion_run
        JOIN tested b ON b.run_id = challenger_run AND a.case_id = b.case_id
    ), measured AS (
        SELECT model_name, role, records AS shared_cases,
            unnest(['live_mcc', 'live_accuracy', 'live_f1', 'live_auc']) AS metric_name,
            unnest([mcc, accuracy, weighted_f1, coalesce(auc, 0)]) AS value
        FROM ({_decision_metrics_sql("FROM shared", "model_name, role")})
        JOIN ({_roc_auc_sql("FROM shared", "model_name, role")}) USING (model_name, role)
    )
    SELECT model_name, metric_name, shared_cases,
        max(value) FILTER (role = 'champion') AS champion,
        max(value) FILTER (role = 'challenger') AS challenger, challenger - champion AS improvement,
        if(challenger > champion, 'Challenger', 'Champion') AS winner
    FROM measured GROUP BY model_name, metric_name, shared_cases"""

STORED_COMPARISONS = f"""
    WITH finals AS ({_LATEST_METRIC_VALUES})
    SELECT model_name, m.metric_name, coalesce(a.value, 0) AS champion,
        coalesce(b.value, 0) AS challenger, challenger - champion AS improvement,
        ['Champion', 'Tie', 'Challenger'][2 + sign(improvement)] AS winner
    FROM (SELECT *, unnest({_TEST_METRICS}) AS metric_name FROM ({_CHAMPION_CHALLENGER_PAIRS})) m
    LEFT JOIN finals a ON a.run_id = champion_run AND a.metric_name = m.metric_name
    LEFT JOIN finals b ON b.run_id = challenger_run AND b.metric_name = m.metric_name"""

CROSS_MODEL_COMPARISONS = f"""
    WITH sides AS (
        SELECT model_name, model_alias, model_version, metric_name, coalesce(value, 0) AS value
        FROM (SELECT *, unnest({_TEST_METRICS}) AS metric_name FROM model_aliases)
        LEFT JOIN model_versions USING (model_name, model_version)
        LEFT JOIN ({_LATEST_METRIC_VALUES}) USING (run_id, metric_name)
    )
    SELECT a.model_name AS champion_model, a.model_version AS champion_version,
        b.model_name AS challenger_model, b.model_version AS challenger_version, metric_name,
        a.value AS champion, b.value AS challenger, b.value - a.value AS improvement,
        ['Champion', 'Tie', 'Challenger'][2 + sign(improvement)] AS winner,
        if(bool_or(metric_name = 'test_mcc' AND b.value > a.value)
            OVER (PARTITION BY a.model_name, b.model_name), 'PROMOTE', 'KEEP') AS recommendation
    FROM sides a JOIN sides b USING (metric_name)
    WHERE a.model_alias = 'champion' AND b.model_alias = 'challenger'
        AND a.model_name <> b.model_name"""

PROMOTIONS = f"""
    SELECT model_name, improvement AS mcc_gain,
        if(improvement > 0, 'PROMOTE', 'KEEP') AS recommendation,
        if(improvement > 0, c.challenger_version, c.champion_version) AS champion_version,
        if(improvement > 0, NULL, c.challenger_version) AS challenger_version,
        if(improvement > 0, c.champion_version, model_version) AS previous_champion_version
    FROM ({_CHAMPION_CHALLENGER_PAIRS}) c
    JOIN ({STORED_COMPARISONS}) USING (model_name)
    LEFT JOIN (FROM model_aliases WHERE model_alias = 'previous_champion') USING (model_name)
    WHERE metric_name = 'test_mcc'"""

ROLLED_BACK_ALIASES = """
    WITH restored AS (
        SELECT model_name, 'champion' AS model_alias, model_version
        FROM model_aliases a WHERE a.model_alias = 'previous_champion'
    )
    FROM model_aliases ANTI JOIN restored USING (model_name, model_alias) UNION ALL FROM restored"""

_METRIC_COLUMNS = ", ".join(
    f"(SELECT value FROM finals WHERE run_id = v.run_id AND metric_name = '{name}') AS {name}"
    for name in _TEST_METRICS
)

RANKED_VERSIONS = f"""
    WITH finals AS ({_LATEST_METRIC_VALUES}
    ), described AS (
        SELECT model_name, model_version, run_id, (
            SELECT coalesce(list(model_alias ORDER BY model_alias), []) FROM model_aliases a
            WHERE a.model_name = v.model_name AND a.model_version = v.model_version
        ) AS aliases, {_METRIC_COLUMNS}
        FROM model_versions v WHERE status = 'READY'
    )
    SELECT *, (row_number() OVER ranking)::INT AS mcc_rank FROM described
    WINDOW ranking AS (ORDER BY test_mcc DESC NULLS LAST, model_name, model_version)"""
