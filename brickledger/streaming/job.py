"""Stream readers for source tables and base classes for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from brickledger.sources import storage
from brickledger.sources.schemas import SOURCE_SCHEMAS
from brickledger.sources.stored_tables import UpsertTable

# State grows with the data, so keep it on disk in RocksDB. Session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEDUP_SALTS = 256

_SETTINGS_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession, table_name: str, path: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern using the source table's schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table_name])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path)


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a Parquet table from ``data_dir``, including any files added to it later."""
    # The file source rejects a single-file path, but accepts a glob pattern that matches one file.
    return read_stream(
        spark, table_name, storage.join(data_dir, "{" + table_name + ".parquet}")
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, in the micro-batch where it first appears. State stores only keys.

    A streaming ``dropDuplicates`` shuffles all duplicates of a key to one task. To avoid skew, rows
    are first deduplicated with a salt derived from their input partition, so at most
    ``DEDUP_SALTS`` rows per key reach the final deduplication.
    """
    salted_df = stream_df.withColumn("_salt", spark_partition_id() % DEDUP_SALTS)
    return salted_df.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Set the state store defaults temporarily, since a query copies the config when it starts."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in STATE_STORE_DEFAULTS if not spark.conf.get(key, None)
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_DEFAULTS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in ``job_dir``.

    Restarting a job in the same directory resumes it. Spark replays an unfinished micro-batch with
    its original batch ID, and the stored tables skip batches that are already committed, which
    gives exactly-once semantics.
    """

    # Name of the source table that the job reads.
    source: str

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateful transformations, if any."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", storage.join(self.folder, "checkpoint"))
            .trigger(**trigger)
        )
        with _state_store_defaults(self.spark):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.current()


class UpsertJob(StreamJob):
    """A stateful job that upserts into a table with one row per ``key``."""

    schema: StructType
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.stored = UpsertTable(
            spark, storage.join(job_dir, "current"), self.schema, self.key
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for one micro-batch of the transformed stream."""
        return batch_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a micro-batch's state as its rows are consumed, so materialize it to read
        # every row exactly once, even when the table already contains this batch.
        with storage.scratch_folder(self.spark, "batch") as scratch_dir:
            self.stored.upsert(
                self.changes(storage.materialize(batch_df, scratch_dir)), batch_id
            )

    def current(self) -> DataFrame:
        return self.stored.read()
