"""CSV I/O: lossless export, and parsing of archives whose files have different schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.cluster import checkpoint
from blotter.functions.sql_text import quoted
from blotter.sources.tables import ValidationResult

# Spark's defaults would trim spaces, escape with backslashes, drop NUL characters, rewrite line
# breaks inside fields and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable, so this caps the work of a single read task.
_ROWS_PER_FILE = 500_000

# All quantifiers are possessive, so the patterns neither backtrack nor recurse on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
# Matches one record up to its line ending, or the rest of the file if it has an unclosed quote.
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+(?=\r?\n|\z)|(?s:.++))"
_NEXT_FIELD = rf"\G({_FIELD}),"
_CLOSED_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"(.*+)'


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV that round-trips through `read_csv`, except that empty strings become null."""
    writer = df.write.mode(mode).options(**_CSV_OPTIONS)
    writer.options(quoteAll=True, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files whose columns all match `schema`, in the same order."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)


def read_csv_texts(
    files_df: DataFrame, columns: Sequence[str], text_col: str = "csv_text"
) -> ValidationResult:
    """Parse one whole CSV file per row, resolving `columns` by name against each file's header.

    Spark's CSV reader maps columns by position and applies one header to all files, which would
    silently swap columns here. Accepted records keep the other columns of `files_df` and get one
    string column per name, null if missing or empty. Rejected records have the raw `record` and a
    `reason`.
    """
    metadata_cols = [name for name in files_df.columns if name != text_col]
    with_header_df = (
        files_df.select(
            *metadata_cols,
            F.regexp_extract_all(text_col, F.lit(_RECORD)).alias("records"),
        )
        .withColumn("header", F.expr(_split_fields_sql("get(records, 0)")))
        .withColumn(
            "header", F.expr(f"transform(header, name -> {_unquote_sql('name')})")
        )
        .select(
            *metadata_cols,
            "records",
            F.array_size("header").alias("width"),
            F.transform(
                F.lit(list(columns)), lambda name: F.array_position("header", name) - 1
            )
            .cast("array<int>")
            .alias("positions"),
        )
    )
    records_df = (
        with_header_df.select("*", F.posexplode("records").alias("line", "record"))
        .filter("line > 0 OR width IS NULL")
        .withColumn("fields", F.expr(_split_fields_sql("record")))
        .selectExpr(
            *map(quoted, metadata_cols),
            "record",
            "CASE WHEN fields IS NULL THEN 'unclosed_quote'"
            " WHEN array_size(fields) != width THEN 'field_count' END AS reason",
            *[
                f"get(fields, positions[{i}]) AS {quoted(name)}"
                for i, name in enumerate(columns)
            ],
        )
    )
    validated_df = checkpoint(
        records_df.withColumn("record", F.expr("nvl2(reason, record, NULL)"))
    )
    return ValidationResult(
        accepted=validated_df.filter("reason IS NULL").selectExpr(
            *map(quoted, metadata_cols),
            *[f"{_unquote_sql(name)} AS {name}" for name in map(quoted, columns)],
        ),
        rejected=validated_df.filter("reason IS NOT NULL").select(
            *metadata_cols, "reason", "record"
        ),
    )


def _split_fields_sql(record_expr: str) -> str:
    """Return SQL that splits a record into fields, keeping quotes; null on an unclosed quote."""
    return f"""CASE
        WHEN NOT contains({record_expr}, '"') THEN split({record_expr}, ',')
        WHEN {record_expr} RLIKE r'{_CLOSED_RECORD}'
            THEN regexp_extract_all({record_expr} || ',', r'{_NEXT_FIELD}')
    END"""


def _unquote_sql(field_expr: str) -> str:
    """Return SQL that unquotes a field. Text after the closing quote is kept verbatim."""
    return f"""CASE
        WHEN {field_expr} IN ('', '""') THEN NULL
        WHEN startswith({field_expr}, '"')
            THEN replace(regexp_extract({field_expr}, r'{_QUOTED_FIELD}', 1), '""', '"')
                || regexp_extract({field_expr}, r'{_QUOTED_FIELD}', 2)
        ELSE {field_expr}
    END"""
