"""DuckDB reference SQL for the feature set queries that do not depend on random sampling."""

from blotter.columns import FEATURES, SERVING_FEATURES

_FEATURE_COLUMNS = ", ".join(FEATURES)
_SERVING_COLUMNS = ", ".join(SERVING_FEATURES)
_FEATURE_NAME_LITERALS = ", ".join(f"'{name}'" for name in FEATURES)

LATEST_SNAPSHOT = """
    SELECT *, (SELECT count(DISTINCT run_date) FROM feature_rows)::INT AS snapshots
    FROM feature_rows WHERE run_date = (SELECT max(run_date) FROM feature_rows)"""

LATEST_TRAIN_TEST = f"""
    SELECT * FROM feature_rows
    WHERE split IN ('train', 'test') AND arrest IS NOT NULL AND isfinite(COLUMNS([{_FEATURE_NAME_LITERALS}]))
        AND run_date = (SELECT max(run_date) FROM (
            SELECT run_date FROM feature_rows WHERE split = 'train'
            INTERSECT SELECT run_date FROM feature_rows WHERE split = 'test'
        ))"""

LATEST_TRAIN_SET = f"SELECT * FROM ({LATEST_TRAIN_TEST}) WHERE split = 'train'"

FEATURE_MISSING_COUNTS = f"""
    SELECT run_date, split, column_name, count(*) AS records,
        count(*) FILTER (value IS NULL) AS null_count, count(*) FILTER (isnan(value)) AS nan_count,
        count(*) FILTER (isinf(value)) AS infinite_count,
        bool_and(coalesce(isfinite(value), false)) AS passed
    FROM (
        SELECT run_date, split, unnest([{_FEATURE_NAME_LITERALS}, 'arrest']) AS column_name,
            unnest([{_FEATURE_COLUMNS}, arrest::DOUBLE]) AS value
        FROM feature_rows
    )
    GROUP BY ALL"""

ASSEMBLED_FEATURES = f"""
    SELECT row_id, split, [{_SERVING_COLUMNS}] AS features, arrest::DOUBLE AS label FROM ({LATEST_TRAIN_TEST})"""

FIRST_TRAIN_ROWS = f"SELECT row_id, {_SERVING_COLUMNS} FROM ({LATEST_TRAIN_SET}) ORDER BY row_id LIMIT 5"

SPLIT_STATS = """
    SELECT run_date, count(*) FILTER (train) AS train_size, count(*) FILTER (test) AS test_size,
        avg(train::INT) FILTER (train OR test) AS train_test_ratio,
        coalesce(100 * avg(arrest::INT) FILTER (train), 0) AS train_arrest_pct,
        coalesce(100 * avg(1 - arrest::INT) FILTER (train), 0) AS train_no_arrest_pct,
        coalesce(100 * avg(arrest::INT) FILTER (test), 0) AS test_arrest_pct,
        coalesce(100 * avg(1 - arrest::INT) FILTER (test), 0) AS test_no_arrest_pct
    FROM (SELECT *, split = 'train' AS train, split = 'test' AS test FROM feature_rows)
    GROUP BY run_date"""

CLASS_BALANCE_STATS = f"""
    WITH counted AS (
        SELECT count(*) AS total, count(*) FILTER (arrest) AS positive FROM ({LATEST_TRAIN_SET})
    ), planned AS (
        SELECT *, least(positive, total - positive) AS few, total - few AS many,
            CASE WHEN few >= 6 THEN greatest(few, many // 2) ELSE few END AS grown,
            least(many, 5 * grown // 4) AS thinned
        FROM counted
    ), stages AS (
        SELECT 'original' AS stage, total AS records, positive AS arrests, total FROM planned
        UNION ALL
        SELECT 'balanced', grown + thinned, if(positive = few, grown, thinned), total FROM planned
    )
    SELECT stage, records, arrests, coalesce(100 * arrests / nullif(records, 0), 0) AS arrest_pct,
        coalesce(100 * (records - arrests) / nullif(records, 0), 0) AS no_arrest_pct,
        arrests / nullif(records - arrests, 0) AS class_ratio,
        coalesce(100 * (records - total) / nullif(total, 0), 0) AS size_change_pct
    FROM stages"""

CORRELATIONS = f"""
    WITH cells AS (
        SELECT row_id, run_date, unnest([{_FEATURE_NAME_LITERALS}]) AS feature, unnest([{_FEATURE_COLUMNS}]) AS value
        FROM feature_rows
    ), paired AS (
        SELECT a.run_date, a.feature AS feature_a, b.feature AS feature_b,
            isfinite(a.value) AND isfinite(b.value) AS usable,
            if(usable, a.value, NULL) AS x, if(usable, b.value, NULL) AS y
        FROM cells a JOIN cells b USING (row_id)
    )
    SELECT run_date, feature_a, feature_b, count(x) AS pairs,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM paired GROUP BY ALL"""
