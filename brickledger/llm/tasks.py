"""Helpers for running vectorized code in Spark tasks on size-bounded slices of Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    unhex,
    xxhash64,
)

from brickledger.llm.arrays import as_numpy, lengths_to_offsets, find_runs
from brickledger.sources import storage

# Vectorized code needs tens of bytes of working memory per byte of text.
SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def document_key() -> Column:
    """Return a 128-bit key that distinguishes documents even if their ids are null or duplicated."""
    return unhex(md5(concat_ws(":", isnull("doc_id"), "doc_id", xxhash64("text"))))


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless already set."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = storage.new_temp_path(spark, package_dir.name) + ".zip"
    storage.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of strings or lists at row boundaries into slices of about ``slice_bytes``."""
    is_list = pa.types.is_list(values.type)
    sizes = as_numpy(
        (pc.list_value_length if is_list else pc.binary_length)(values).fill_null(0)
    )
    starts, lengths = find_runs(
        lengths_to_offsets(sizes * (4 if is_list else 1))[:-1] // slice_bytes
    )
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Iterate over a single-column partition in size-bounded slices."""
    return (
        batch.column(0)[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch.column(0))
    )


def make_sliced_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices sized by the first input column."""
    prepare_workers(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        row_slices = iter_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    return arrow_udf(apply_in_slices, return_type)
