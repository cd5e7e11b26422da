"""Parse paginated JSON responses from the city's data portal."""

from pyspark.sql import DataFrame

from blotter.cluster import checkpoint
from blotter.functions.json_text import with_parsed_objects
from blotter.sources.incidents import cast_to_raw_schema
from blotter.sources.tables import RAW_INCIDENT_SCHEMA, ValidationResult


def read_pages(pages: DataFrame) -> ValidationResult:
    """Parse each page's `body` into raw incidents, tagged with `page_id` and `record_index`.

    The entire page is rejected if its body is not a single, complete JSON array of objects. Both
    outputs read from the same checkpoint, so each body is parsed only once.
    """
    parsed = with_parsed_objects(pages, "records", "body", list(RAW_INCIDENT_SCHEMA))
    exploded = parsed.selectExpr(
        "page_id",
        "records",
        "records IS NULL AS bad",
        "if(records IS NULL, body, NULL) AS body",
    ).selectExpr(
        "page_id", "bad", "body", "posexplode_outer(records) AS (record_index, record)"
    )
    flattened = checkpoint(
        cast_to_raw_schema(exploded.select("*", "record.*").drop("record"))
    )
    return ValidationResult(
        accepted=flattened.filter("record_index IS NOT NULL").drop("bad", "body"),
        rejected=flattened.filter("bad").select("page_id", "body"),
    )
