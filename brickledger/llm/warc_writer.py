"""WARC writer that stores duplicate payloads as revisit records and segments large pages."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha1, struct, when

from brickledger.functions.expressions import alias_columns
from brickledger.llm import warc_format
from brickledger.llm.tasks import prepare_workers, iter_slices, sanitize_text
from brickledger.operators.joins import join_group_aggregates_salted
from brickledger.session import run_concurrently
from brickledger.sources import storage

MIN_REVISIT_BYTES = 1000
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
ARCHIVE_BYTES = 64 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to a new directory.

    The payload is the UTF-8 HTML (empty if null), transfer-encoded in chunks of ``chunk_bytes``.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id (then url) is written as the response and the others as revisits. Duplicate rows produce
    duplicate records, null ids sort first, null urls become ``about:blank``, and other columns are
    ignored. Empty input produces an empty archive.

    Blocks larger than ``segment_bytes`` are split into continuation records, which limits each
    archive to about ``archive_bytes`` of content regardless of page size. Archives are named
    ``part-*.warc.gz`` and gzipped record by record, as indexers and replay tools expect.
    """
    prepare_workers(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    url = coalesce(col("url").cast("string"), lit("about:blank")).alias("url")
    payloads = pages.select(
        struct(col("page_id").cast("long").alias("page_id"), url).alias("page"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    duplicates = (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*alias_columns(count=count("*"), original=F.max("page")))
        .filter("count > 1")
    )
    is_revisit = col("original") != col("page")
    deduplicated = join_group_aggregates_salted(
        payloads, duplicates, ["digest"], "left"
    ).select(
        "page",
        "digest",
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        when(is_revisit, col("original")).alias("original"),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["payload"])
        ):
            records = [
                warc_format.record({**fields, "WARC-Date": date}, block)
                for row in rows.to_pylist()
                for fields, block in _build_page_records(
                    segment_bytes, chunk_bytes, **row
                )
            ]
            members = [warc_format.gzip_record(record)[:-1] for record in records]
            yield pa.record_batch([pa.array(members, pa.binary())], ["member"])

    members = deduplicated.mapInArrow(encode_batches, "member binary")
    _write_gzip_members(members, output_dir, max(archive_bytes // segment_bytes, 1))


def _write_gzip_members(
    members: DataFrame, output_dir: str, records_per_file: int
) -> None:
    """Write gzip members stripped of their last byte, which the writer restores as the line separator.

    Spark's text writer passes bytes through unchanged and commits each task's files atomically.
    """
    spark = members.sparkSession
    writer = members.select(col("member").cast("string")).write
    writer = writer.option("maxRecordsPerFile", records_per_file)
    writer.text(output_dir, compression="none", lineSep=warc_format.MEMBER_TERMINATOR)
    renames = {
        name: partial(
            storage.rename, spark, path, path.removesuffix(".txt") + ".warc.gz"
        )
        for name, path, *_ in storage.entries(spark, output_dir)
    }
    run_concurrently(spark, renames)


def _build_page_records(
    segment_bytes: int,
    chunk_bytes: int,
    page: dict,
    payload: bytes,
    digest: str,
    original: dict,
) -> Iterator[tuple[dict, bytes]]:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = warc_format.IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original)
        yield fields, warc_format.build_http_header()
        return
    block = warc_format.build_http_response(payload, chunk_bytes)
    first, *rest = (
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    )
    yield {**fields, "WARC-Segment-Number": 1 if rest else None}, first
    for segment_number, segment in enumerate(rest, start=2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(page, digest, segment_number),
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(rest) + 1 else None
            ),
        }
        yield continuation, segment


def _make_record_id(page: dict, digest: str, segment_number: int = 1) -> str:
    """Return a deterministic, content-derived id, so revisits and task retries compute the same one."""
    name = f"{page['page_id']} {digest} {segment_number} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(page: dict) -> str:
    return re.sub(r"[\s\x00-\x1f]", lambda match: quote(match[0]), page["url"])
