"""DuckDB reference SQL for the ingestion queries."""

from blotter.sources.tables import RAW_INCIDENT_SCHEMA


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a timestamp, or returns null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')
        THEN try_cast({expr} AS TIMESTAMP) END"""


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a finite double, or returns null if invalid."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def parse_incidents_sql(raw_relation: str) -> str:
    """Build SQL that parses a relation of raw incidents into typed columns."""
    return f"""
    SELECT * REPLACE (
        nullif(case_number, '') AS case_number,
        {parse_timestamp_sql("incident_date")} AS incident_date,
        nullif(block, '') AS block,
        nullif(iucr, '') AS iucr,
        nullif(primary_type, '') AS primary_type,
        nullif(description, '') AS description,
        nullif(location_description, '') AS location_description,
        coalesce(lower(arrest) = 'true', false) AS arrest,
        coalesce(lower(domestic) = 'true', false) AS domestic,
        nullif(fbi_code, '') AS fbi_code,
        {parse_number_sql("x_coordinate")} AS x_coordinate,
        {parse_number_sql("y_coordinate")} AS y_coordinate,
        {parse_number_sql("latitude")} AS latitude,
        {parse_number_sql("longitude")} AS longitude
    ) FROM {raw_relation}"""


def _extract_field_sql(name: str, data_type: str) -> str:
    expr = f"(record ->> '{name}')"
    if data_type == "string":
        return expr
    if data_type == "timestamp_ntz":
        return parse_timestamp_sql(expr)
    return rf"CASE WHEN regexp_full_match({expr}, '\d+') THEN try_cast({expr} AS {data_type}) END"


_RECORD_COLUMNS = ", ".join(
    f"{_extract_field_sql(*field)} AS {field[0]}"
    for field in RAW_INCIDENT_SCHEMA.items()
)

TYPED_INCIDENTS = parse_incidents_sql("incidents")

TYPED_STATIONS = f"""
    SELECT district, nullif(district_name, '') AS district_name,
        {parse_number_sql("x_coordinate")} AS x_coordinate, {parse_number_sql("y_coordinate")} AS y_coordinate,
        {parse_number_sql("latitude")} AS latitude, {parse_number_sql("longitude")} AS longitude
    FROM stations"""

PAGE_RECORDS = f"""
    WITH arrays AS (
        SELECT page_id, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS records
        FROM portal_pages
    ), elements AS (
        SELECT page_id, generate_subscripts(records, 1) - 1 AS position, unnest(records) AS record
        FROM arrays
    )
    SELECT page_id, position::INT AS record_index, {_RECORD_COLUMNS}
    FROM elements
    QUALIFY bool_and(json_type(record) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY page_id)"""

TYPED_PAGE_RECORDS = parse_incidents_sql(f"({PAGE_RECORDS})")

EXPORTED_INCIDENTS = "SELECT {} FROM incidents".format(
    ", ".join(
        f"nullif({name}, '') AS {name}" if data_type == "string" else name
        for name, data_type in RAW_INCIDENT_SCHEMA.items()
    )
)

LAST_STORED_MONTH = f"""
    SELECT * FROM ({TYPED_INCIDENTS}) WHERE strftime(incident_date, '%Y-%m') = '2025-06'"""

TRAILING_YEAR = f"""
    SELECT * FROM ({TYPED_INCIDENTS})
    WHERE incident_date BETWEEN TIMESTAMP '2024-02-02' AND TIMESTAMP '2025-02-01'"""

LANDED_MONTH = f"""
    SELECT '2025-07' AS month_folder, * EXCLUDE (page_id, record_index)
    FROM ({TYPED_PAGE_RECORDS})
    WHERE incident_id IS NOT NULL AND strftime(incident_date, '%Y-%m') = '2025-07'"""

FIRST_YEAR = f"""
    SELECT DATE '2025-06-01' AS run_date, * FROM ({TYPED_INCIDENTS})
    WHERE incident_date >= TIMESTAMP '2024-06-01' AND incident_date < TIMESTAMP '2025-06-01'"""

MERGED_YEAR = f"""
    WITH landed AS (SELECT * EXCLUDE (month_folder) FROM ({LANDED_MONTH}))
    SELECT DATE '2025-08-01' AS run_date, * FROM ({TYPED_INCIDENTS} UNION ALL FROM landed)
    WHERE incident_date >= TIMESTAMP '2024-08-01' AND EXISTS (FROM landed)"""

BACKFILLED_COUNTS = f"""
    WITH pulled AS (
        SELECT *, greatest(
            date_trunc('month', incident_date) + INTERVAL 1 MONTH, TIMESTAMP '2025-01-01'
        ) AS pulled_on
        FROM ({TYPED_INCIDENTS})
    )
    SELECT run::DATE AS run_date, strftime(incident_date, '%Y-%m') AS incident_month,
        count(*) AS records, count(*) FILTER (arrest) AS arrests
    FROM pulled
    JOIN generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) runs(run)
        ON pulled_on <= run AND incident_date >= run - INTERVAL 365 DAY
    WHERE updated_on < pulled_on
    GROUP BY ALL"""

CURRENT_INCIDENTS = f"""
    WITH versions AS (
        SELECT *, true AS known FROM ({TYPED_INCIDENTS})
        UNION ALL BY NAME
        SELECT *, false AS known FROM ({TYPED_PAGE_RECORDS})
        WHERE incident_id IS NOT NULL AND updated_on IS NOT NULL
    )
    SELECT * EXCLUDE (known, page_id, record_index),
        CASE WHEN known THEN 'unchanged'
            WHEN bool_or(known) OVER (PARTITION BY incident_id) THEN 'updated'
            ELSE 'inserted' END AS change_type
    FROM versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY incident_id
        ORDER BY updated_on DESC, known DESC, page_id DESC, record_index DESC
    )"""

LATE_RECORD_AUDIT = f"""
    WITH lives AS (
        SELECT first(incident_date ORDER BY updated_on) AS happened,
            min(updated_on) AS first_seen, max(updated_on) AS last_seen,
            first(arrest ORDER BY updated_on) AS at_first,
            last(arrest ORDER BY updated_on) AS at_last
        FROM ({TYPED_INCIDENTS}) GROUP BY incident_id
    )
    SELECT strftime(happened, '%Y-%m') AS incident_month, count(*) AS incidents,
        count(*) FILTER (first_seen >= pull) AS late,
        count(*) FILTER (first_seen < pull AND last_seen >= pull) AS revised_after_pull,
        count(*) FILTER (at_last AND NOT at_first) AS arrests_gained
    FROM (SELECT *, date_trunc('month', happened) + INTERVAL 1 MONTH AS pull FROM lives)
    WHERE happened IS NOT NULL GROUP BY ALL"""
