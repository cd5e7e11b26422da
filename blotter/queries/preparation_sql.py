"""DuckDB reference SQL for the data preparation queries."""

from blotter.columns import (
    DISTANCE,
    FREQUENCY_ENCODED_COLUMNS,
    COLUMNS_TO_SCALE,
    STATION_DISTRICT,
    STATION_NAME,
)
from blotter.queries.enrichment_sql import (
    CALENDAR_COLUMNS_SQL,
    ENRICHED_INCIDENTS,
    NEAREST_STATIONS,
)
from blotter.queries.ingestion_sql import TYPED_INCIDENTS

_SPLIT = "CASE WHEN incident_date < TIMESTAMP '2025-03-01' THEN 'train' ELSE 'test' END AS split"
_TRAIN_FILTER = "FILTER (split = 'train')"


def _frequency_encode_sql(columns: list[str]) -> str:
    return ", ".join(
        f"""coalesce(count({name}) {_TRAIN_FILTER} OVER (PARTITION BY {name})
            / nullif(count({name}) {_TRAIN_FILTER} OVER (), 0), 0) AS {name}_freq"""
        for name in columns
    )


def _one_hot_encode_sql(column: str, *categories: str) -> str:
    return ", ".join(
        f"""coalesce({column} = '{category}' AND '{category}' > min({column}) {_TRAIN_FILTER} OVER ()
            AND bool_or({column} = '{category}') {_TRAIN_FILTER} OVER (), false)::DOUBLE
            AS {column}_{category.lower().replace(" ", "_")}"""
        for category in categories
    )


def _impute_mode_sql(column: str, fallback: str = "'UNKNOWN'") -> str:
    return f"""coalesce({column}, (
        SELECT {column} FROM dated WHERE split = 'train' AND {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1
    ), {fallback}) AS {column}"""


def _cleaning_ctes_sql(enriched_sql: str) -> str:
    return f"""
    WITH enriched AS ({enriched_sql}
    ), distinct_rows AS (
        SELECT min(incident_id) AS incident_id, * EXCLUDE (incident_id) FROM enriched GROUP BY ALL
    ), filled AS (
        SELECT * REPLACE (
            coalesce(location_description, 'UNKNOWN') AS location_description,
            coalesce(primary_type, 'UNKNOWN') AS primary_type,
            coalesce(fbi_code, 'UNKNOWN') AS fbi_code,
            coalesce({STATION_NAME}, 'UNKNOWN') AS {STATION_NAME},
            coalesce(beat, median(beat::DOUBLE) OVER ()) AS beat,
            coalesce(ward, median(ward::DOUBLE) OVER ()) AS ward,
            coalesce(community_area, median(community_area::DOUBLE) OVER ()) AS community_area
        ) FROM distinct_rows
    ), cleaned AS (
        SELECT * EXCLUDE (incident_date, description), {_SPLIT}
        FROM filled WHERE COLUMNS(*) IS NOT NULL
    ), bounds AS (
        SELECT avg({DISTANCE}) - 3 * stddev_samp({DISTANCE}) AS lower_bound,
            avg({DISTANCE}) + 3 * stddev_samp({DISTANCE}) AS upper_bound
        FROM cleaned WHERE split = 'train'
    ), trimmed AS (
        SELECT cleaned.* FROM cleaned JOIN bounds ON {DISTANCE} BETWEEN lower_bound AND upper_bound
    )"""


def clean_incidents_sql(enriched_sql: str) -> str:
    """Return SQL that cleans the enriched incidents produced by `enriched_sql`."""
    return f"{_cleaning_ctes_sql(enriched_sql)} SELECT * EXCLUDE (split) FROM cleaned"


_CLEANING_CTES = _cleaning_ctes_sql(ENRICHED_INCIDENTS)
_DATED_CTE = f"WITH dated AS (SELECT *, {_SPLIT}, {CALENDAR_COLUMNS_SQL} FROM ({TYPED_INCIDENTS}))"

CLEANED_INCIDENTS = clean_incidents_sql(ENRICHED_INCIDENTS)

TRIMMED_INCIDENTS = f"{_CLEANING_CTES} SELECT * FROM trimmed"

ENCODED_INCIDENTS = f"""{_CLEANING_CTES}
    SELECT incident_id, split, arrest, x_coordinate, y_coordinate, ln(1 + {DISTANCE}) AS {DISTANCE},
        sin(2 * pi() * [2, 3, 4, 5, 6, 7, 1][day_of_week + 1] / 7) AS day_of_week_sin,
        {_one_hot_encode_sql("season", "Spring", "Summer", "Winter")},
        {_one_hot_encode_sql("day_time", "Early Morning", "Morning", "Night")},
        domestic::INT AS domestic_tag, {_frequency_encode_sql(list(FREQUENCY_ENCODED_COLUMNS))}
    FROM trimmed"""

_STANDARDIZED = ", ".join(
    f"""({name} - avg({name}) {_TRAIN_FILTER} OVER ())
        / coalesce(nullif(stddev_pop({name}) {_TRAIN_FILTER} OVER (), 0), 1) AS {name}_standardized"""
    for name in COLUMNS_TO_SCALE
)

SCALED_INCIDENTS = f"""
    SELECT * EXCLUDE ({", ".join(COLUMNS_TO_SCALE)}), {_STANDARDIZED} FROM ({ENCODED_INCIDENTS})"""

CLEANING_SUMMARY = f"""{_CLEANING_CTES}, raw AS (
        SELECT count(*) AS raw_records,
            count(*) FILTER (x_coordinate IS NULL OR y_coordinate IS NULL) AS no_position
        FROM ({TYPED_INCIDENTS})
    ), outliers AS (FROM cleaned EXCEPT ALL FROM trimmed)
    SELECT raw_records, no_position,
        (SELECT count(*) FROM enriched) - (raw_records - no_position) AS tie_rows,
        (SELECT count(*) FROM enriched) - (SELECT count(*) FROM filled) AS duplicates_removed,
        (SELECT count(*) FROM filled) - (SELECT count(*) FROM cleaned) AS incomplete_removed,
        (SELECT count(*) FROM outliers WHERE split = 'train') AS train_outliers,
        (SELECT count(*) FROM outliers WHERE split = 'test') AS test_outliers,
        (SELECT count(*) FROM trimmed) AS kept_records, lower_bound, upper_bound,
        (SELECT count(*) FROM trimmed WHERE {DISTANCE} < 0) AS negative_distances
    FROM raw POSITIONAL JOIN bounds"""

INLIER_DISTANCES = f"""
    SELECT incident_id, updated_on, {DISTANCE},
        avg({DISTANCE}) OVER () - 3 * stddev_samp({DISTANCE}) OVER () AS lower_bound,
        avg({DISTANCE}) OVER () + 3 * stddev_samp({DISTANCE}) OVER () AS upper_bound
    FROM ({NEAREST_STATIONS})
    QUALIFY {DISTANCE} BETWEEN lower_bound AND upper_bound"""

MODE_IMPUTED = f"""{_DATED_CTE}
    SELECT incident_id, updated_on, split, {_impute_mode_sql("day_of_week", "0")},
        {_impute_mode_sql("season")}, {_impute_mode_sql("day_time")}, {_impute_mode_sql("location_description")}
    FROM dated"""

_NON_STATION_CATEGORIES = [
    c for c in FREQUENCY_ENCODED_COLUMNS if c not in (STATION_DISTRICT, STATION_NAME)
]

TRAIN_FREQUENCIES = f"""{_DATED_CTE}
    SELECT incident_id, updated_on, split, {_frequency_encode_sql(_NON_STATION_CATEGORIES)} FROM dated"""

ONE_HOT_MAPS = f"""{_DATED_CTE}, filled AS (
        SELECT incident_id, updated_on, split,
            {_impute_mode_sql("fbi_code")}, {_impute_mode_sql("season")}, {_impute_mode_sql("day_time")}
        FROM dated
    ), categories AS (
        SELECT DISTINCT source || '_' || value AS category
        FROM (UNPIVOT filled ON fbi_code, season, day_time INTO NAME source VALUE value)
        WHERE split = 'train' QUALIFY value > min(value) OVER (PARTITION BY source)
    ), named AS (
        SELECT replace(lower(category), ' ', '_') AS name, list(category) AS members
        FROM categories GROUP BY ALL
    )
    SELECT incident_id, updated_on, split,
        map([i.name FOR i IN every], [list_has_any(i.members, own)::DOUBLE FOR i IN every])
            AS indicators
    FROM (
        SELECT *, (SELECT coalesce(list(named ORDER BY name), []) FROM named) AS every,
            ['fbi_code_' || fbi_code, 'season_' || season, 'day_time_' || day_time] AS own
        FROM filled
    )"""
