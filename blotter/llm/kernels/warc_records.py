"""Encode WARC 1.1 records and recover the valid records from a possibly corrupt archive."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from typing import Any, NamedTuple
from urllib.parse import quote

# Reads up to `length` bytes at `offset`.
Reader = Callable[[int, int], bytes]

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE_PATTERN.pattern)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x1f\x7f]")

_INITIAL_READ_BYTES = 2**12
_MAX_READ_BYTES = 2**16
_MAX_HEADER_BYTES = 2**24
_PAGE_BYTES = 2**23


class Record(NamedTuple):
    """A valid record. `start` and `end` are its byte offsets, or those of its enclosing gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the reason validation failed at its start."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when no valid record starts at the given position."""


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in WARC header format (`sha1:<base32>`)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_member(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode one record as a standalone gzip member, omitting headers whose value is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {_UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE,
        compression_level,
        _GZIP_WBITS,
    )


def ensure_trailing_zero(member: bytes) -> bytes:
    """Append an empty gzip member if the last byte is nonzero, which only happens for large members."""
    return member + zlib.compress(b"", wbits=_GZIP_WBITS) if member[-1] else member


def bytes_reader(data: bytes) -> Reader:
    """Return a reader over in-memory bytes."""
    return lambda offset, length: data[offset : offset + length]


def buffered_reader(read: Reader, size: int) -> Reader:
    """Return a reader that serves small reads from large cached pages, for files on remote storage."""
    return _paged_reader(
        lambda page_index: read(page_index * _PAGE_BYTES, _PAGE_BYTES), size
    )


def recover_records(
    read: Reader, size: int, compressed: bool = True
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive, in file order.

    After a validation failure, the scan resynchronizes by trying each subsequent gzip magic number
    or version line until one starts a valid record.
    """
    position, corrupt_range = 0, None
    while position < size:
        try:
            if compressed and read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                read_content, content_size, end = _open_member(read, position)
                entries = recover_records(read_content, content_size, compressed=False)
            else:
                entries = [_parse_record(read, position, size)]
                end = entries[0].end
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(position, size, str(error))
            position = _find_next_start(read, position + 1, size)
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=position)
        for entry in entries:
            yield entry._replace(start=position, end=end)
        position, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range


def _find_next_start(read: Reader, position: int, size: int) -> int:
    overlap = len(b"WARC/1.1\r\n")
    for offset in range(position, size, _INITIAL_READ_BYTES):
        if match := _RECORD_START_PATTERN.search(
            read(offset, _INITIAL_READ_BYTES + overlap)
        ):
            return offset + match.start()
    return size


def _paged_reader(load_page: Callable[[int], bytes], size: int) -> Reader:
    """Return a reader over pages of `_PAGE_BYTES`, backed by a two-page LRU cache."""
    get_page = lru_cache(2)(load_page)

    def read(offset: int, length: int) -> bytes:
        end = min(offset + length, size)
        return b"".join(
            get_page(page_start // _PAGE_BYTES)[
                max(offset - page_start, 0) : end - page_start
            ]
            for page_start in range(offset - offset % _PAGE_BYTES, end, _PAGE_BYTES)
        )

    return read


def _open_member(read: Reader, position: int) -> tuple[Reader, int, int]:
    """Validate a gzip member and return its content reader, decompressed size and end offset.

    A single member may hold an entire archive. For content longer than one page, only the
    decompressor state at the start of each page is stored, and pages are decompressed again on demand.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    checkpoints = []
    size = 0
    while not decompressor.eof:
        checkpoints.append((position, decompressor.copy()))
        page, position = _inflate_page(read, position, decompressor)
        size += len(page)

    def load_page(page_index: int) -> bytes:
        start, state = checkpoints[page_index]
        return _inflate_page(read, start, state.copy())[0]

    return (
        bytes_reader(page) if len(checkpoints) == 1 else _paged_reader(load_page, size),
        size,
        position,
    )


def _inflate_page(read: Reader, position: int, decompressor: Any) -> tuple[bytes, int]:
    """Decompress a member's next page and return it with the offset of the first unconsumed byte."""
    parts = []
    remaining = _PAGE_BYTES
    read_size = _INITIAL_READ_BYTES
    while remaining and not decompressor.eof:
        chunk = read(position, read_size)
        if not chunk:
            raise _CorruptRecordError("cut-off gzip member")
        try:
            parts.append(decompressor.decompress(chunk, remaining))
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        position += len(chunk) - len(
            decompressor.unused_data or decompressor.unconsumed_tail
        )
        remaining = remaining - len(parts[-1])
        read_size = min(2 * read_size, _MAX_READ_BYTES)
    return b"".join(parts), position


def _parse_record(read: Reader, start: int, size: int) -> Record:
    headers, block_start = _parse_headers(read, start)
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise _CorruptRecordError("no valid Content-Length")
    block_end = block_start + int(headers["content-length"])
    end = block_end + len(_BLANK_LINE)
    if end > size or read(block_end, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("block does not end at its Content-Length")
    block = read(block_start, block_end - block_start)
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], block)
    elif headers["warc-type"] == "response" and "warc-truncated" not in headers:
        _check_digest(headers.get("warc-payload-digest", ""), payload)
    return Record(start, end, headers, payload)


def _parse_headers(read: Reader, start: int) -> tuple[dict[str, str], int]:
    """Return the headers keyed by lowercase name, and the offset at which the record block starts."""
    read_size = _INITIAL_READ_BYTES
    buffer = read(start, read_size)
    if not _VERSION_LINE_PATTERN.match(buffer):
        raise _CorruptRecordError("no version line")
    while (header_end := buffer.find(_BLANK_LINE)) < 0:
        if len(buffer) < read_size or read_size >= _MAX_HEADER_BYTES:
            raise _CorruptRecordError("headers do not end")
        read_size *= 4
        buffer = read(start, read_size)
    if (
        _VERSION_LINE_PATTERN.search(buffer, 1, header_end)
        and buffer.count(b"\nWARC-Type:", 0, header_end) > 1
    ):
        raise _CorruptRecordError("headers run into another record")
    headers = {}
    for line in re.split(
        r"\r\n(?![ \t])", buffer[:header_end].decode(errors="replace")
    )[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise _CorruptRecordError("malformed header")
        headers[name.lower()] = value.strip()
    if not {"warc-type", "warc-record-id", "warc-date"} <= headers.keys():
        raise _CorruptRecordError("mandatory header missing")
    return headers, start + header_end + len(_BLANK_LINE)


def _check_digest(digest_header: str, data: bytes) -> None:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        base32 = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32, digest.hex()):
            raise _CorruptRecordError("digest does not match")
