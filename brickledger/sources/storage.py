"""Hadoop file system utilities and temporary storage shared by all executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from brickledger.errors import InputError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# A Spark local property, so it is inherited by a job's threads and isolated from other jobs.
_JOB_FOLDER_KEY = "brickledger.job.folder"

# Overwrite the entire folder and write a _SUCCESS marker, regardless of cluster defaults.
STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class FileEntry(NamedTuple):
    name: str
    path: str
    is_folder: bool
    size: int


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's non-hidden entries, sorted by name. For a file, list just that file."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    listing = []
    for status in fs.listStatus(hadoop_path):
        child = status.getPath().toString()
        listing.append(
            FileEntry(
                child.rpartition("/")[2], child, status.isDirectory(), status.getLen()
            )
        )
    return sorted(entry for entry in listing if not entry.name.startswith(("_", ".")))


def list_files_recursive(spark: SparkSession, path: str) -> list[FileEntry]:
    """List the files in a folder and all its subfolders."""
    nested = (
        list_files_recursive(spark, e.path) if e.is_folder else [e]
        for e in entries(spark, path)
    )
    return [file for files in nested for file in files]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising if the destination already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve_path(spark, new_path)[1]
    ):
        raise OSError(f"Cannot rename {path} to {new_path}")


def require_source_outside_output(
    spark: SparkSession, source: str, output: str
) -> None:
    """Raise if the output folder contains the source, since every run overwrites its outputs."""
    source_path, output_path = (
        _resolve_path(spark, path)[1].toString() for path in (source, output)
    )
    if join(source_path, "").startswith(join(output_path, "")):
        raise InputError(
            f"The sources in {source} must lie outside the output folder {output}"
        )


def require_safe_overwrite(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise if the path contains anything but part files or partitions from a previous write."""
    prefixes = ("part-", *(f"{column}=" for column in partition_by))
    if unexpected := [
        e.name for e in entries(spark, path) if not e.name.startswith(prefixes)
    ]:
        raise InputError(f"Will not replace {path}, which holds {unexpected[0]}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder in the checkpoint directory. It survives executor loss."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="brickledger-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return join(root, f"brickledger-{sc.applicationId}")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return join(get_shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder path under the shared folder and delete it on exit."""
    folder = new_temp_path(spark, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary tables materialized inside the block on exit."""
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(_JOB_FOLDER_KEY)
    with scratch_folder(spark, "job") as folder:
        sc.setLocalProperty(_JOB_FOLDER_KEY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_JOB_FOLDER_KEY, previous_folder)


def _read_back(frame: DataFrame, path: str) -> DataFrame:
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def save_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any previous output, and read it back."""
    require_safe_overwrite(frame.sparkSession, path, partition_by)
    frame.write.options(**STATIC_OVERWRITE_OPTIONS).parquet(
        path, "overwrite", list(partition_by)
    )
    return _read_back(frame, path)


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table (in the shared folder by default) and read it back.

    This truncates the lineage and gives the planner accurate size statistics for later joins.
    Outside a :func:`job_scope` the table is kept, since a returned DataFrame may depend on it.
    """
    spark = frame.sparkSession
    folder = spark.sparkContext.getLocalProperty(_JOB_FOLDER_KEY) or get_shared_folder(
        spark
    )
    path = path or join(folder, f"table-{uuid.uuid4().hex}")
    frame.write.parquet(path)
    return _read_back(frame, path)


@contextmanager
def scratch_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` function whose tables are deleted on exit."""
    with scratch_folder(spark, label) as folder:
        yield lambda frame: materialize(frame, join(folder, uuid.uuid4().hex))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving row order."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return frame.checkpoint()
