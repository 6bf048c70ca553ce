"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

WARC_VERSION = "WARC/1.1"
RECORD_TERMINATOR = b"\r\n\r\n"
# A gzip member ends with its 4-byte uncompressed size (ISIZE), whose last byte is 0 up to this limit.
MAX_MEMBER_BYTES = (1 << 24) - 1
MEMBER_TERMINATOR = "\0"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADERS = {
    "Content-Type": "text/html; charset=utf-8",
    "Transfer-Encoding": "chunked",
}


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP message has invalid framing."""


def head(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a header, including its terminating blank line. Fields set to None are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record without the trailing ``RECORD_TERMINATOR``."""
    return head(WARC_VERSION, {**fields, "Content-Length": len(block)}) + block


def gzip_record(record_bytes: bytes) -> bytes:
    """Compress a record and its terminator as a separate gzip member so readers can seek to it.

    Records larger than ``MAX_MEMBER_BYTES`` are split across several members, so the last byte is
    always ``MEMBER_TERMINATOR``.
    """
    content = memoryview(record_bytes + RECORD_TERMINATOR)
    parts = (
        content[start : start + MAX_MEMBER_BYTES]
        for start in range(0, len(content), MAX_MEMBER_BYTES)
    )
    return b"".join(
        zlib.compress(part, zlib.Z_BEST_SPEED, 16 + zlib.MAX_WBITS) for part in parts
    )


def build_http_header() -> bytes:
    return head("HTTP/1.1 200 OK", _HTTP_HEADERS)


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return build_http_header() + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError("no record starts where one should")
        fields = _read_header_fields(stream)
        length = fields.get("content-length", "")
        if not length.isdecimal():
            raise MalformedRecordError("a record has no length")
        yield fields, _read_exactly(stream, int(length))


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding if present."""
    stream = io.BytesIO(block)
    stream.readline()
    if (
        "chunked"
        not in _read_header_fields(stream).get("transfer-encoding", "").lower()
    ):
        return stream.read()
    chunks = []
    while size := _parse_chunk_size(stream.readline()):
        chunks.append(_read_exactly(stream, size))
        if stream.readline().strip():
            raise MalformedRecordError("a chunk is longer than it says")
    return b"".join(chunks)


def _parse_chunk_size(line: bytes) -> int:
    digits = line.partition(b";")[0].strip()
    if not digits or digits.strip(b"0123456789abcdefABCDEF"):
        raise MalformedRecordError("a chunk has no size")
    return int(digits, 16)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes incrementally, so a corrupt length cannot cause an oversized allocation."""
    parts = []
    while size and (part := stream.read(min(size, 1 << 24))):
        parts.append(part)
        size -= len(part)
    if size:
        raise MalformedRecordError("the content ends early")
    return b"".join(parts)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields: dict[str, str] = {}
    name = None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name is not None and line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields
