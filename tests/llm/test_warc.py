"""Test WARC write/read round trips. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import io
import zlib

import pyarrow as pa
import pytest

from brickledger.llm import warc_format
from brickledger.llm.warc_reader import compute_page_digests, read_warc
from brickledger.llm.warc_writer import write_warc
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_same_rows, values

NESTED_WARC_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n" * 40
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def build_archive(*records: tuple[dict, bytes]) -> bytes:
    return b"".join(warc_format.record(*record) + b"\r\n\r\n" for record in records)


def make_segment_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> tuple[dict, bytes]:
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return (
        response_headers if segment_number == 1 else continuation_headers
    ) | segment_headers, block


@pytest.mark.parametrize(
    "layout", [{}, {"segment_bytes": 101, "chunk_bytes": 7, "archive_bytes": 40_000}]
)
def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(
    spark, tmp_path, layout
):
    large_html, small_html = "é" * 500, "x" * 999
    htmls = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        large_html,
        small_html,
        large_html,
        small_html,
        large_html,
        NESTED_WARC_PAYLOAD,
        "😀" * 50_000,
    ]
    rows = [(n, f"http://example.org/{n} \r\n", html) for n, html in enumerate(htmls)]
    rows += [rows[-1], (None, None, large_html), (-(2**63), "", NESTED_WARC_PAYLOAD)]
    write_warc(
        with_conflicting_columns(pages(spark, rows)), str(tmp_path / "out"), **layout
    )

    expected_digests, expected_payloads = [], []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        expected_digests.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
                None,
            )
        )
        expected_payloads.append((page_id, None if is_revisit else payload))
    records = read_warc(spark, str(tmp_path / "out"))
    assert_same_rows(values(records, "page_id", "payload"), expected_payloads)
    assert_same_rows(compute_page_digests(records).collect(), expected_digests)


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    rows = [(n, f"http://example.org/{n}", "text " * 40 * n) for n in range(8)]
    write_warc(pages(spark, rows), str(tmp_path / "out"), segment_bytes=500)
    record_types = []
    for path in (tmp_path / "out").glob("part-*"):
        assert path.name.endswith(".warc.gz")
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            ((headers, _),) = warc_format.read_records(
                io.BytesIO(decompressor.decompress(remaining))
            )
            assert decompressor.eof
            record_types.append(headers["warc-type"])
            remaining = decompressor.unused_data
    assert record_types.count("response") == 8 < len(record_types)


def test_record_exceeding_max_member_size_round_trips(spark, tmp_path):
    size = warc_format.MAX_MEMBER_BYTES + 1
    write_warc(
        pages(spark, [(1, None, "x" * size)]),
        str(tmp_path / "out"),
        segment_bytes=2 * size,
    )
    digests = compute_page_digests(read_warc(spark, str(tmp_path / "out")))
    assert values(digests, "payload_bytes", "problem") == [(size, None)]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "out"))
    assert compute_page_digests(read_warc(spark, str(tmp_path / "out"))).collect() == []


def test_reassembles_segments_across_archives_and_reports_corruption(spark, tmp_path):
    message = (
        CHUNKED_RESPONSE_HEADER
        + b"3;note=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: 1\r\n\r\n"
    )
    blocks = [message[offset : offset + 8] for offset in range(0, len(message), 8)]
    valid_segments = [
        make_segment_record("sound", n, block) for n, block in enumerate(blocks[:-1], 1)
    ]
    valid_segments.append(
        make_segment_record("sound", len(blocks), blocks[-1], len(message))
    )
    corrupt_segments = [
        *[make_segment_record("gap", 1, b"a"), make_segment_record("gap", 3, b"b", 2)],
        *[make_segment_record("open", 1, b"a"), make_segment_record("open", 2, b"b")],
        *[
            make_segment_record("short", 1, b"a"),
            make_segment_record("short", 2, b"b", 3),
        ],
        *[
            make_segment_record("twice", 1, b"a"),
            make_segment_record("twice", 2, b"b", 2),
            make_segment_record("twice", 2, b"c", 2),
        ],
        *[
            make_segment_record("chunk", 1, CHUNKED_RESPONSE_HEADER),
            make_segment_record(
                "chunk", 2, b"9\r\nab", len(CHUNKED_RESPONSE_HEADER) + 5
            ),
        ],
        make_segment_record("headless", 2, b"b", 2),
    ]
    gzip_members = b"".join(
        gzip.compress(build_archive(segment))
        for segment in [*valid_segments[::-2], valid_segments[1]]
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip_members)
    (tmp_path / "b.warc").write_bytes(
        build_archive(*corrupt_segments, *valid_segments[-2::-2])
    )
    assert_same_rows(
        values(read_warc(spark, str(tmp_path)), "record_id", "payload", "problem"),
        [
            ("sound", b"abc0123456789", None),
            ("gap", None, "segments are missing or conflict"),
            ("twice", None, "segments are missing or conflict"),
            ("headless", None, "segments are missing or conflict"),
            ("open", None, "the last segment is missing"),
            ("short", None, "the segments do not have their total length"),
            ("chunk", None, "the content ends early"),
        ],
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncated_archive_returns_readable_records(spark, tmp_path, pack):
    revisit_record = {
        "WARC-Type": "revisit",
        "WARC-Refers-To": "<lost>",
        "Page-ID": 1,
    }, b""
    truncated_bytes = pack(
        build_archive(({"WARC-Type": "response"}, bytes(range(256))))
    )[:-100]
    (tmp_path / "a.warc").write_bytes(
        pack(build_archive(revisit_record)) + truncated_bytes
    )
    problems = dict(
        values(
            compute_page_digests(read_warc(spark, str(tmp_path))), "page_id", "problem"
        )
    )
    assert problems[1] == "the revisited response is missing"
    assert "a.warc is damaged" in problems[None]
