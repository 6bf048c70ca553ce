"""WARC reader that reassembles segments, decodes payloads and resolves revisit records.

Each archive is parsed by a single task, which loads the raw file into memory. Unsegmented records
are decoded in that task. Only segments are shuffled, because a record may span several archives.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    sha1,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from brickledger.functions.expressions import alias_columns
from brickledger.llm.tasks import SLICE_BYTES, prepare_workers, iter_slices
from brickledger.llm.warc_format import (
    MalformedRecordError,
    extract_http_payload,
    read_records,
)
from brickledger.operators.joins import join_group_aggregates_salted
from brickledger.sources.storage import materialize

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_SEGMENT_METADATA_SCHEMA = pa.schema(
    {"origin": pa.string(), "number": pa.int64(), "total_length": pa.int64()}
)
_SEGMENT_SCHEMA = pa.unify_schemas([_RECORD_SCHEMA, _SEGMENT_METADATA_SCHEMA])
_HEADER_COLUMNS = _RECORD_SCHEMA.names[:-2]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC archives at ``path``, returning one row per logical record.

    Columns: ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``content_type``,
    ``refers_to_record``, ``payload`` and ``problem``. The payload is the de-chunked body for HTTP
    messages, null for revisits, and the raw content block otherwise.

    Corrupt records have a null payload and an error in ``problem``: missing or conflicting
    segments, a total length mismatch or malformed chunks. A truncated archive yields the records
    read so far plus one error row with its path. Records are not deduplicated.
    """
    prepare_workers(spark)
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    unsegmented = archives.mapInArrow(
        _read_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    reassembled = _reassemble_segments(
        archives.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    )
    return unsegmented.union(
        reassembled.mapInArrow(_decode_batches, from_arrow_schema(_RECORD_SCHEMA))
    )


def compute_page_digests(records: DataFrame) -> DataFrame:
    """Return the size and SHA-1 of the resolved payload for each response, revisit and corrupt record.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``
    (the page that a revisit takes its payload from) and ``problem``.
    """
    size = length("payload").cast("long")
    payload_stats = alias_columns(payload_bytes=size, payload_digest=sha1("payload"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_record_id = when(is_revisit, col("refers_to_record")).otherwise(
        col("record_id")
    )
    pages = materialize(
        records.where(
            "record_type IN ('response', 'revisit') OR problem IS NOT NULL"
        ).select(
            "page_id",
            "record_type",
            "problem",
            payload_record_id.alias("holder"),
            *payload_stats,
        )
    )
    payload_info = struct("payload_bytes", "payload_digest", "page_id")
    revisit_targets = (
        pages.where(isnotnull("holder"))
        .groupBy("holder")
        .agg(
            *alias_columns(
                count=count_if(is_revisit),
                response=F.max(when(~is_revisit, payload_info)),
            )
        )
        .where("count > 0")
    )
    resolved = when(is_revisit, col("response")).otherwise(payload_info)
    revisit_error = when(
        is_revisit & resolved.payload_digest.isNull(),
        "the revisited response is missing",
    )
    return join_group_aggregates_salted(
        pages, revisit_targets, ["holder"], "left"
    ).select(
        "page_id",
        *alias_columns(
            payload_bytes=resolved.payload_bytes, payload_digest=resolved.payload_digest
        ),
        "record_type",
        *alias_columns(
            refers_to=when(is_revisit, resolved.page_id),
            problem=coalesce("problem", revisit_error),
        ),
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, validating their sequence and total length."""
    is_first = col("number") == 1
    grouped = segments.groupBy("origin").agg(
        F.max(when(is_first, struct(*_HEADER_COLUMNS))).alias("header"),
        count_if(is_first).alias("copies"),
        F.max("total_length").alias("total_length"),
        sort_array(collect_set(struct("number", "payload"))).alias("parts"),
    )
    parts = col("parts")
    actual_length = aggregate(
        parts, lit(0).cast("long"), lambda acc, part: acc + length(part.payload)
    )
    is_contiguous = parts.number == sequence(lit(1).cast("long"), F.size(parts))
    error = (
        when(~is_contiguous, "segments are missing or conflict")
        .when(isnull("total_length"), "the last segment is missing")
        .when(
            actual_length != col("total_length"),
            "the segments do not have their total length",
        )
    )
    block = array_join(parts.payload.cast("array<string>"), "").cast("binary")
    header = {name: col("header")[name] for name in _HEADER_COLUMNS} | {
        "record_id": col("origin")
    }
    copy_number = explode(sequence(lit(1), greatest("copies", lit(1))))
    return grouped.withColumn("copy", copy_number).select(
        *alias_columns(**header, payload=when(error.isNull(), block), problem=error)
    )


def _parse(archives: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in archives:
        for path, content in zip(batch["path"], batch["content"]):
            yield from _read_archive_rows(path.as_py(), content.as_py())


def _read_unsegmented_records(
    archives: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (_decode_row(row) for row in _parse(archives) if not row["origin"]),
        _RECORD_SCHEMA,
    )


def _read_segments(archives: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (row for row in _parse(archives) if row["origin"]), _SEGMENT_SCHEMA
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
    ):
        yield from _to_record_batches(
            map(_decode_row, rows.to_pylist()), _RECORD_SCHEMA
        )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["payload"] or b"") + 500
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_archive_rows(path: str, content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        yield from (_row(fields, block) for fields, block in read_records(stream))
    except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {**_row({}, None), "problem": f"{path} is damaged: {error}"}


def _row(fields: dict[str, str], block: bytes | None) -> dict:
    def parse_long(name: str) -> int | None:
        text = fields.get(name, "")
        is_long = (
            text.removeprefix("-").isdecimal() and -(2**63) <= int(text[:30]) < 2**63
        )
        return int(text) if is_long else None

    record_id = fields.get("warc-record-id")
    segment_number = parse_long("warc-segment-number")
    return {
        "record_id": record_id,
        "record_type": fields.get("warc-type"),
        "page_id": parse_long("page-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "content_type": fields.get("content-type"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": block,
        "problem": None,
        "origin": fields.get("warc-segment-origin-id")
        or (record_id if segment_number else None),
        "number": segment_number or 0,
        "total_length": parse_long("warc-segment-total-length"),
    }


def _decode_row(row: dict) -> dict:
    if row["record_type"] == "revisit":
        return {**row, "payload": None}
    if row["problem"] or not (row["content_type"] or "").startswith("application/http"):
        return row
    try:
        return {**row, "payload": extract_http_payload(row["payload"])}
    except MalformedRecordError as error:
        return {**row, "payload": None, "problem": str(error)}
