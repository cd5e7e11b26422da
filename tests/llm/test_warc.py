"""Tests for writing and recovering WARC archives. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import itertools
import tracemalloc
from datetime import UTC, datetime
from pathlib import Path

import pytest

from blotter.llm.kernels import warc_records
from blotter.llm.kernels.warc_records import (
    CorruptRange,
    encode_member,
    ensure_trailing_zero,
    bytes_reader,
    recover_records,
)
from blotter.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.samples import generate_words, with_colliding_columns
from tests.support import assert_rows_equal

PAYLOADS = [" ".join(generate_words(seed, 30)).encode() for seed in range(3)]
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2025-01-01",
}
GZIP_MEMBERS = [encode_member(HEADERS, payload, 6) for payload in PAYLOADS]
PLAIN = list(map(gzip.decompress, GZIP_MEMBERS))


def read(data):
    items = list(recover_records(bytes_reader(data), len(data)))
    corrupt_ranges = [item for item in items if isinstance(item, CorruptRange)]
    return (
        [item.payload for item in items if item not in corrupt_ranges],
        corrupt_ranges,
        items,
    )


@pytest.mark.parametrize("records", [GZIP_MEMBERS, PLAIN], ids=["gzip", "plain"])
def test_quarantines_truncated_record_and_recovers_next(records):
    first, second, third = records
    for length in range(1, len(second)):
        payloads, corrupt_ranges, _ = read(first + second[:length] + third)
        assert payloads == PAYLOADS[::2]
        assert [corrupt_range[:2] for corrupt_range in corrupt_ranges] == [
            (len(first), len(first) + length)
        ]


@pytest.mark.parametrize("records", [GZIP_MEMBERS, PLAIN], ids=["gzip", "plain"])
def test_corrupt_byte_never_yields_wrong_payload_or_unaccounted_bytes(records):
    for offset in range(len(records[1])):
        corrupted = bytearray(b"".join(records))
        corrupted[len(records[0]) + offset] ^= 0x55
        payloads, corrupt_ranges, items = read(bytes(corrupted))
        assert payloads == (PAYLOADS[::2] if corrupt_ranges else PAYLOADS)
        assert all(
            previous.end == current.start
            for previous, current in itertools.pairwise(items)
        )


def test_reads_valid_edge_case_archives_completely():
    assert read(b"") == ([], [], [])
    assert read(gzip.compress(b"".join(PLAIN)))[:2] == (PAYLOADS, [])
    nested_record = gzip.decompress(
        encode_member(HEADERS, PLAIN[0] + GZIP_MEMBERS[1], 6)
    )
    assert read(nested_record)[:2] == ([PLAIN[0] + GZIP_MEMBERS[1]], [])
    large_member = ensure_trailing_zero(encode_member(HEADERS, bytes(2**24), 1))
    assert large_member[-1] == 0 and read(large_member + GZIP_MEMBERS[0])[:2] == (
        [bytes(2**24), PAYLOADS[0]],
        [],
    )


@pytest.mark.parametrize("page_bytes", [1, 7, len(PLAIN[0]), 1000])
def test_recovery_is_independent_of_buffer_size(monkeypatch, page_bytes):
    data = (
        GZIP_MEMBERS[0]
        + GZIP_MEMBERS[1][:-3]
        + gzip.compress(b"".join(PLAIN))
        + PLAIN[2]
        + b"junk"
    )
    expected = read(data)[2]
    monkeypatch.setattr(warc_records, "_PAGE_BYTES", page_bytes)
    assert (
        list(
            recover_records(
                warc_records.buffered_reader(bytes_reader(data), len(data)), len(data)
            )
        )
        == expected
    )


def test_streams_single_member_archive_with_bounded_memory():
    record = gzip.decompress(encode_member(HEADERS, bytes(2**20), 1))
    data = gzip.compress(record * 200, 1)
    tracemalloc.start()
    sizes = [
        len(item.payload) for item in recover_records(bytes_reader(data), len(data))
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [2**20] * 200 and peak_bytes < 50 * 2**20


def test_buffered_reader_avoids_per_record_reads():
    data, offsets = b"".join(GZIP_MEMBERS) * 500, []

    def fake_remote_read(offset, length):
        offsets.append(offset)
        return data[offset : offset + length]

    assert (
        len(
            list(
                recover_records(
                    warc_records.buffered_reader(fake_remote_read, len(data)), len(data)
                )
            )
        )
        == 1500
    )
    assert offsets == [0]


@pytest.mark.parametrize("stream_from_bytes", [2**26, 0], ids=["loaded", "streamed"])
def test_logs_corrupt_ranges_per_file(spark, tmp_path, folder, stream_from_bytes):
    archive_dir = tmp_path / "my archives"
    archive_dir.mkdir()
    (archive_dir / "a.warc.gz").write_bytes(
        b"junk" * 5000 + GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:40]
    )
    (archive_dir / "b.warc").write_bytes(PLAIN[2])
    read_result = read_archives(
        spark, str(archive_dir), True, folder, stream_from_bytes
    )
    assert_rows_equal(read_result.records.select("payload"), zip(PAYLOADS[::2]))
    first_record_end = 20_000 + len(GZIP_MEMBERS[0])
    assert_rows_equal(
        spark.read.parquet(folder).selectExpr(
            "right(path, 9)", "start", "end", "reason"
        ),
        [
            ("a.warc.gz", 0, 20_000, "no version line"),
            (
                "a.warc.gz",
                first_record_end,
                first_record_end + 40,
                "cut-off gzip member",
            ),
        ],
    )


def test_round_trips_pages_and_deduplicates_payloads(spark, frame, folder):
    # Each tuple is (page_id, url, html, expected original_key of a revisit record).
    pages = [
        (10, "http://a.example/", "<p>é</p>\r\n\r\nWARC/1.1\r\n", "9"),
        (9, "http://b.example/\r\nWARC-Type: x", "<p>é</p>\r\n\r\nWARC/1.1\r\n", None),
        (10, "http://a.example/", "<p>é</p>\r\n\r\nWARC/1.1\r\n", "9"),
        (None, "http://c.example/WARC/1.1", "<p>é</p>\r\n\r\nWARC/1.1\r\n", None),
        (1, None, None, None),
        (2, "", "", None),
        (3, "http://d.example/", "long " * 1_000_000, None),
    ]
    pages_df = frame(
        [page[:3] for page in pages], "page_id long, url string, html string"
    )
    captured_at = datetime(2025, 1, 1, tzinfo=UTC)
    write_archives(
        with_colliding_columns(pages_df), folder, captured_at, 1, archive_bytes=2**21
    )

    records_df, corrupt_ranges_df = read_archives(spark, folder)
    expected = [
        (
            page_id and str(page_id),
            original_key,
            body,
            base64.b32encode(hashlib.sha1(body).digest()).decode(),
        )
        for page_id, _, html, original_key in pages
        for body in [(html or "").encode()]
    ]
    columns = "page_key", "original_key", "payload", "payload_digest"
    resolved_df = resolve_revisits(records_df).select(*columns)
    assert_rows_equal(resolved_df, expected)
    stored_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(folder).glob("*.warc.gz")
    )
    assert (
        corrupt_ranges_df.isEmpty()
        and stored_bytes.count("<p>é".encode())
        == stored_bytes.count(b": revisit\r\n")
        == 2
    )


def test_corruption_in_written_archive_loses_only_affected_record(spark, frame, folder):
    pages = [
        (page_id, None, " ".join(generate_words(page_id, 500))) for page_id in range(9)
    ]
    write_archives(
        frame(pages, "page_id long, url string, html string"), folder, datetime.now(UTC)
    )
    [archive_path] = Path(folder).glob("*.warc.gz")
    data = bytearray(archive_path.read_bytes())
    data[len(data) // 2] ^= 0xFF
    archive_path.write_bytes(data)
    records_df, corrupt_ranges_df = read_archives(spark, folder)
    assert (records_df.count(), corrupt_ranges_df.count()) == (8, 1)
