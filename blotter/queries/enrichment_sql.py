"""DuckDB reference SQL for the enrichment queries. Nearest-neighbour joins use brute force."""

from blotter.columns import (
    DISTANCE,
    ENRICHED_COLUMNS,
    PLANAR_COORDINATES,
    STATION_DISTRICT,
    STATION_NAME,
)
from blotter.queries.ingestion_sql import (
    TYPED_INCIDENTS,
    TYPED_STATIONS,
    parse_number_sql,
)

CALENDAR_COLUMNS_SQL = """
    CASE WHEN month(incident_date) IN (12, 1, 2) THEN 'Winter'
        WHEN month(incident_date) IN (3, 4, 5) THEN 'Spring'
        WHEN month(incident_date) IN (6, 7, 8) THEN 'Summer'
        WHEN month(incident_date) IN (9, 10, 11) THEN 'Autumn' END AS season,
    (isodow(incident_date) - 1)::INT AS day_of_week,
    CASE WHEN hour(incident_date) < 6 THEN 'Early Morning'
        WHEN hour(incident_date) < 12 THEN 'Morning'
        WHEN hour(incident_date) < 18 THEN 'Afternoon'
        WHEN hour(incident_date) < 24 THEN 'Night' END AS day_time"""

_SQUARED_DISTANCE = """(i.x_coordinate - s.x_coordinate) * (i.x_coordinate - s.x_coordinate)
    + (i.y_coordinate - s.y_coordinate) * (i.y_coordinate - s.y_coordinate)"""
_NEAREST_COLUMNS = (
    f"incident_id, updated_on, {DISTANCE}, {STATION_DISTRICT}, {STATION_NAME}"
)


def _join_nearest_stations_sql(incidents: str, stations: str) -> str:
    return f"""
    SELECT i.*, sqrt({_SQUARED_DISTANCE}) AS {DISTANCE},
        s.district AS {STATION_DISTRICT}, s.district_name AS {STATION_NAME}
    FROM (SELECT *, row_number() OVER () AS line FROM ({incidents})) i
    LEFT JOIN ({stations}) s ON {_SQUARED_DISTANCE} IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY line ORDER BY {_SQUARED_DISTANCE}) = 1"""


def _project_utm_sql(points: str) -> str:
    """Build SQL that replaces x and y with UTM zone 16N coordinates, using WGS84 series coefficients."""
    return f"""
    WITH conformal AS (
        SELECT *,
            CASE WHEN latitude BETWEEN 0 AND 84 AND longitude BETWEEN -117 AND -57
                THEN sin(radians(latitude)) END AS s,
            sinh(atanh(s) - 8.181919084262149e-2 * atanh(8.181919084262149e-2 * s)) AS t,
            atan2(t, cos(radians(longitude + 87))) AS xi,
            atanh(sin(radians(longitude + 87)) / sqrt(1 + t * t)) AS eta,
            [8.377318206244698e-4, 7.608527773572307e-7, 1.197645503329453e-9,
                2.429170607201359e-12, 5.711757677865804e-15] AS alpha
        FROM ({points})
    )
    SELECT * REPLACE (
        500000 + 0.9996e0 * 6.367449145823415e6 * (eta + list_sum(
            [alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN range(1, 6)]
        )) AS x_coordinate,
        0.9996e0 * 6.367449145823415e6 * (xi + list_sum(
            [alpha[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN range(1, 6)]
        )) AS y_coordinate
    ) FROM conformal"""


def enriched(incidents: str, *extra_columns: str) -> str:
    """Build SQL that adds calendar and nearest-station columns to a query of typed incidents."""
    return f"""
    SELECT {", ".join([*extra_columns, *ENRICHED_COLUMNS])}
    FROM (SELECT *, {CALENDAR_COLUMNS_SQL} FROM ({_join_nearest_stations_sql(incidents, TYPED_STATIONS)}))
    WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL"""


NEAREST_STATIONS = f"""
    SELECT {_NEAREST_COLUMNS} FROM ({_join_nearest_stations_sql(TYPED_INCIDENTS, TYPED_STATIONS)})"""

_NEAREST_STATIONS_LATLON = _join_nearest_stations_sql(
    _project_utm_sql(TYPED_INCIDENTS), _project_utm_sql(TYPED_STATIONS)
)

NEAREST_STATIONS_IN_METRES = (
    f"SELECT {_NEAREST_COLUMNS} FROM ({_NEAREST_STATIONS_LATLON})"
)

NEAREST_POSTS = f"""
    WITH posts AS (
        SELECT post_id, district, {parse_number_sql("x_coordinate")} AS x_coordinate,
            {parse_number_sql("y_coordinate")} AS y_coordinate
        FROM patrol_posts
    ), placed AS ({TYPED_INCIDENTS}
    ), best AS (
        SELECT i.x_coordinate, i.y_coordinate,
            min({{'squared': {_SQUARED_DISTANCE}, 'post_id': post_id, 'district': district}}) AS post
        FROM (SELECT DISTINCT x_coordinate, y_coordinate FROM placed) i
        JOIN posts s ON {_SQUARED_DISTANCE} IS NOT NULL
        GROUP BY ALL
    )
    SELECT incident_id, updated_on, post.post_id, post.district AS post_district,
        sqrt(post.squared) AS distance_feet
    FROM placed LEFT JOIN best USING (x_coordinate, y_coordinate)"""

UTM_POSITIONS = f"""
    SELECT incident_id, updated_on, x_coordinate AS easting, y_coordinate AS northing
    FROM ({_project_utm_sql(TYPED_INCIDENTS)})"""

TEMPORAL_FEATURES = f"""
    SELECT incident_id, updated_on, month(incident_date)::INT AS month_number,
        hour(incident_date)::INT AS hour_of_day, day_of_week, season, day_time,
        strftime(incident_date, '%Y-%m') AS month_key,
        strftime(incident_date, '%Y-%m-%d') AS day_key, incident_date::DATE - 365 AS window_start
    FROM (SELECT *, {CALENDAR_COLUMNS_SQL} FROM ({TYPED_INCIDENTS}))"""

ENRICHED_INCIDENTS = enriched(TYPED_INCIDENTS)

ENRICHED_INCIDENTS_LATLON = f"""
    SELECT {", ".join(name for name in ENRICHED_COLUMNS if name not in PLANAR_COORDINATES)}
    FROM (SELECT *, {CALENDAR_COLUMNS_SQL} FROM ({_NEAREST_STATIONS_LATLON}))
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

STATION_SEASON_SUMMARY = f"""
    SELECT {STATION_DISTRICT}, season, {STATION_NAME}, count(*) AS records,
        count(*) FILTER (arrest) AS arrests, avg(arrest::INT) AS arrest_share,
        avg({DISTANCE}) AS mean_distance_feet
    FROM ({ENRICHED_INCIDENTS})
    WHERE season IS NOT NULL AND {STATION_DISTRICT} IS NOT NULL
    GROUP BY ALL"""
