"""DuckDB reference SQL for the exact (non-approximate) profiling queries."""

from blotter.queries.ingestion_sql import TYPED_INCIDENTS, parse_incidents_sql

QUALITY_METRICS = f"""
    SELECT count(*) AS total_records, 20 AS total_columns,
        min(incident_date)::DATE AS start_date, max(incident_date)::DATE AS end_date,
        date_sub('day', min(incident_date), max(incident_date)) AS days_coverage,
        coalesce(100 * avg(arrest::INT) FILTER (stated), 0) AS arrest_rate_pct,
        coalesce(100 * avg((NOT arrest)::INT) FILTER (stated), 0) AS no_arrest_rate_pct,
        count(DISTINCT district) AS unique_district,
        count(DISTINCT primary_type) AS unique_primary_type,
        count(DISTINCT location_description) AS unique_location_description
    FROM ({parse_incidents_sql("(SELECT *, length(arrest) > 0 AS stated FROM incidents)")})"""

MISSING_VALUES = """
    SELECT column_name, count(*) FILTER (missing) AS missing_count,
        100 * avg(missing::INT) AS missing_pct
    FROM (
        UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') = '' FROM incidents)
        ON COLUMNS(*) INTO NAME column_name VALUE missing
    )
    GROUP BY ALL HAVING missing_count > 0"""

VALUE_DISTRIBUTION = f"""
    WITH as_text AS (SELECT COLUMNS(*)::VARCHAR FROM ({TYPED_INCIDENTS}))
    SELECT column_name, category, count(*) AS records,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct
    FROM (
        UNPIVOT as_text
        ON arrest, domestic, iucr, primary_type, location_description, fbi_code, district, beat,
            ward, community_area
        INTO NAME column_name VALUE category
    )
    GROUP BY column_name, category"""

TOP_TEN_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
        (row_number() OVER (ORDER BY count(*) DESC, {name}))::INT AS category_rank,
        {name}::VARCHAR AS category, count(*) AS records
    FROM incidents WHERE {name}::VARCHAR != '' GROUP BY {name} QUALIFY category_rank <= 10"""
    for name in ("district", "primary_type")
)

RECORDS_PER_DAY = f"""
    SELECT incident_date::DATE AS incident_day, count(*) AS records
    FROM ({TYPED_INCIDENTS}) WHERE incident_date IS NOT NULL GROUP BY ALL"""
