"""DuckDB reference SQL for the scoring queries that do not require a model."""

from blotter.columns import SERVING_FEATURES

_JSON_NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_IS_COMPLETE = " AND ".join(
    f"""regexp_full_match(json_extract_string(item, '$.{name}'), '{_JSON_NUMBER}')
        AND isfinite(try_cast(json_extract_string(item, '$.{name}') AS DOUBLE))"""
    for name in SERVING_FEATURES
)

REQUEST_STATUSES = f"""
    WITH parsed AS (
        SELECT request_id, endpoint, CASE WHEN json_valid(body) THEN body::JSON END AS payload
        FROM (SELECT DISTINCT * FROM scoring_requests)
    ), listed AS (
        SELECT *, endpoint = '/predict/batch' AS batch,
            if(batch, json_extract(payload, '$.instances[*]'), [payload]) AS items
        FROM parsed
    )
    SELECT request_id, endpoint,
        CASE WHEN endpoint NOT IN ('/predict', '/predict/batch') THEN 'unknown_endpoint'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN batch AND json_type(payload, '$.instances') IS DISTINCT FROM 'ARRAY'
                THEN 'bad_shape'
            WHEN len(items) > 1000 THEN 'too_many'
            WHEN len([item FOR item IN items IF {_IS_COMPLETE}]) < len(items) THEN 'bad_feature'
            ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN len(items)::INT END AS instances
    FROM listed"""
