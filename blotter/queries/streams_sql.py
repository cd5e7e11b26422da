"""DuckDB reference SQL for the final state of the streaming output tables."""

from blotter.queries.enrichment_sql import enriched
from blotter.queries.ingestion_sql import TYPED_INCIDENTS, TYPED_PAGE_RECORDS

HISTORY_BY_MONTH = f"""
    SELECT strftime(incident_date, '%Y-%m') AS incident_month, *
    FROM ({TYPED_INCIDENTS}) WHERE incident_date >= TIMESTAMP '2024-07-01'"""

DISTINCT_VERSIONS = f"SELECT DISTINCT * FROM ({TYPED_INCIDENTS})"

DAILY_DISTRICT_COUNTS = f"""
    SELECT incident_date::DATE AS incident_day, district, count(*) AS records,
        count(*) FILTER (arrest) AS arrests
    FROM ({TYPED_INCIDENTS}) WHERE incident_date IS NOT NULL GROUP BY ALL"""

ENRICHED_PAGE_RECORDS = enriched(TYPED_PAGE_RECORDS, "page_id", "record_index")
