"""Brute-force DuckDB reference SQL for k-NN, the only classifier with no fitted parameters."""

from blotter.columns import SERVING_FEATURES
from blotter.queries.feature_sets_sql import LATEST_TRAIN_TEST

_SQUARED_DISTANCE = " + ".join(
    f"(asked.{name} - known.{name}) * (asked.{name} - known.{name})"
    for name in SERVING_FEATURES
)

NEIGHBOUR_VOTES = f"""
    WITH pair AS ({LATEST_TRAIN_TEST}
    ), voters AS (
        SELECT asked.row_id, asked.arrest, known.arrest AS vote
        FROM pair asked JOIN pair known ON asked.split = 'test' AND known.split = 'train'
        WINDOW nearest_first AS (PARTITION BY asked.row_id ORDER BY {_SQUARED_DISTANCE}, known.row_id)
        QUALIFY row_number() OVER nearest_first <= 10
    )
    SELECT row_id, arrest, avg(vote::INT) AS probability, avg(vote::INT) > 0.5 AS prediction
    FROM voters GROUP BY ALL"""
