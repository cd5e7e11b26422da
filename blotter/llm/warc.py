"""Write pages to WARC archives and read them back, recovering valid records from corrupt files."""

import math
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm.frames import salted_join, settle
from blotter.llm.kernels.batches import rows_to_batches, iter_rows, iter_slices
from blotter.llm.kernels.warc_records import (
    CorruptRange,
    Record,
    buffered_reader,
    encode_member,
    ensure_trailing_zero,
    bytes_reader,
    recover_records,
    format_sha1_digest,
)
from blotter.sources import files

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SCAN_SCHEMA = (
    "path string, start long, end long, reason string, record_type string, record_id string,"
    " refers_to string, url string, captured_at string, page_key string, payload_bytes long,"
    " payload_digest string, payload binary"
)
_SCANNED_HEADERS = (
    "warc-type warc-record-id warc-refers-to warc-target-uri warc-date page-key".split()
)
# Skip Hadoop's checksum verification, which rejects a whole corrupt file if it has a .crc sidecar.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class ArchiveReadResult(NamedTuple):
    """The valid records read from a set of archives, and the corrupt byte ranges skipped."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**24,
    compression_level: int = 3,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write WARC archives to a new directory, with one single-record gzip member per page.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    key is stored as a response record and the others as revisit records. Each archive holds about
    `archive_bytes` of page data. The key is stored in the `Page-Key` header.

    Null HTML is written as an empty payload, and payloads are never truncated. A null URL becomes
    `about:blank`, and control characters in URLs are percent-encoded. A page with a null key is
    always stored as a response. Duplicate rows produce identical records, extra columns are
    ignored, and empty input produces a directory with no records.
    """
    payload = F.coalesce(html, F.lit("")).cast("binary")
    df = pages_df.select(key, url, payload).toDF("id", "url", "body")
    df = df.withColumn("digest", F.unhex(F.sha2("body", 256)))
    index_df = settle(df.select("id", "digest", F.length("body").alias("size")))
    total_bytes = (
        index_df.agg(F.sum(F.col("size") + len(_HTTP_HEADER_TEMPLATE))).first()[0] or 1
    )
    num_archives = math.ceil(total_bytes / archive_bytes)
    revisits_df = _find_revisits(index_df, min_revisit_bytes).hint("shuffle_hash")
    records_df = (
        df.repartition(num_archives, "id", "digest")
        .join(
            revisits_df.repartition(num_archives, "id", "digest"),
            ["id", "digest"],
            "left",
        )
        .select("id", "url", "body", _record_id("id"), _record_id("original"))
    )
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def encode_page(
        page_key: object,
        uri: str | None,
        body: bytes,
        record_id: str,
        refers_to: str | None,
    ) -> bytes:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers = {
            "WARC-Type": "revisit" if refers_to else "response",
            "WARC-Record-ID": record_id
            or f"<urn:{format_sha1_digest((uri or '').encode() + body)}>",
            "WARC-Date": warc_date,
            "WARC-Target-URI": uri or "about:blank",
            "WARC-Refers-To": refers_to,
            "WARC-Profile": refers_to and profile,
            "WARC-Payload-Digest": format_sha1_digest(body),
            "Page-Key": page_key,
            "Content-Type": "application/http; msgtype=response",
        }
        block = _HTTP_HEADER_TEMPLATE % len(body) + (b"" if refers_to else body)
        return encode_member(headers, block, compression_level)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, "body"):
            members = b"".join(
                map(encode_page, *(column.to_pylist() for column in batch.columns))
            )
            yield pa.record_batch({"members": [ensure_trailing_zero(members)[:-1]]})

    # Spark's text writer leaves bytes unchanged, and the line separator restores the gzip member's
    # trailing zero byte. This lets Spark commit the files on any file system, so task retries do
    # not leave duplicates.
    encoded_df = records_df.mapInArrow(encode_batches, "members binary")
    encoded_df.select(F.col("members").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    spark = pages_df.sparkSession
    for path in files.glob(spark, f"{output_dir}/part-*.txt"):
        files.rename(spark, path, path.removesuffix(".txt") + ".warc.gz")


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    quarantine_path: str | None = None,
    min_stream_bytes: int = 2**26,
) -> ArchiveReadResult:
    """Read the plain or gzipped archives at `path`, skipping corrupt data instead of failing.

    A record is valid if its gzip checksum, version line, headers, length and digest are correct.
    After an invalid record, reading resumes at the next valid one, and the skipped bytes are
    reported as a row in `gaps` with `path`, `start`, `end` and `reason`. These rows are also
    appended to the Parquet table at `quarantine_path`, if given.

    `records` contains `path`, `start`, `end`, the main headers, and the size and base32 SHA-1 of
    the stored payload, plus its bytes if `payloads` is true. Files of at least `min_stream_bytes`
    are streamed instead of loaded into memory, which requires a file system that PyArrow supports.
    """
    files_df = (
        spark.read.format("binaryFile").options(**_NO_CHECKSUM_OPTIONS).load(path)
    )
    is_large = F.col("length") >= min_stream_bytes
    large_files_df = files_df.where(is_large).select(
        "path", "length", F.lit(None).cast("binary")
    )
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_file(
        file_path: str, size: int, content: bytes | None
    ) -> Iterable[Record | CorruptRange]:
        if content is not None:
            yield from recover_records(bytes_reader(content), size)
            return
        uri = file_path.removeprefix("file:")
        file_system, location = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        with file_system.open_input_file(location) as source:
            reader = buffered_reader(
                lambda offset, length: source.read_at(length, offset), size
            )
            yield from recover_records(reader, size)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file_path, size, content in iter_rows(batches, "content"):
            for item in scan_file(file_path, size, content):
                if isinstance(item, CorruptRange):
                    yield file_path, *item, *[None] * (len(schema) - 1 - len(item))
                    continue
                headers = map(item.headers.get, _SCANNED_HEADERS)
                digest = format_sha1_digest(item.payload).removeprefix("sha1:")
                payload_fields = (
                    len(item.payload),
                    digest,
                    item.payload if payloads else None,
                )
                yield file_path, item.start, item.end, None, *headers, *payload_fields

    archives_df = (
        files_df.where(~is_large)
        .select("path", "length", "content")
        .union(large_files_df)
    )
    scanned_df = settle(
        archives_df.mapInArrow(
            lambda batches: rows_to_batches(scan_batches(batches), schema), _SCAN_SCHEMA
        )
    )
    gaps_df = scanned_df.where("reason IS NOT NULL").select(
        "path", "start", "end", "reason"
    )
    if quarantine_path is not None:
        gaps_df.write.parquet(quarantine_path, mode="append")
    records_df = scanned_df.where("reason IS NULL").drop("reason")
    return ArchiveReadResult(
        records_df if payloads else records_df.drop("payload"), gaps_df
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns and `original_key` from the response it refers to.

    These columns are null if the response is missing. Other records are unchanged.
    """
    payload_cols = [name for name in records_df.columns if name.startswith("payload")]
    is_revisit = F.col("record_type") == "revisit"
    revisits_df = records_df.where(is_revisit).drop(*payload_cols)
    responses_df = records_df.where(~is_revisit).select(
        F.col("record_id").alias("refers_to"),
        F.col("page_key").alias("original_key"),
        *payload_cols,
    )
    revisit_counts_df = revisits_df.groupBy("refers_to").count()
    originals_df = settle(
        responses_df.join(revisit_counts_df, "refers_to").dropDuplicates(["refers_to"])
    )
    resolved_df = salted_join(
        revisits_df, originals_df, ["refers_to"], "count", "record_id", "left"
    )
    return records_df.where(~is_revisit).unionByName(
        resolved_df.drop("count"), allowMissingColumns=True
    )


def _find_revisits(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `id`, `digest` and `original` page ID of each page with a duplicate payload."""
    eligible_df = index_df.where(F.col("id").isNotNull() & (F.col("size") >= min_bytes))
    originals_df = eligible_df.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("n")
    )
    matched_df = salted_join(
        eligible_df, settle(originals_df.where("n > 1")), ["digest"], "n", "id"
    )
    return (
        matched_df.where("id <> original").select("id", "digest", "original").distinct()
    )


def _record_id(key: str) -> Column:
    """Derive a version 8 UUID from the page key and payload digest, so retries are idempotent."""
    hex_digest = F.sha2(
        F.concat(F.col("digest"), F.col(key).cast("string").cast("binary")), 256
    )
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    ).alias(f"record_{key}")
