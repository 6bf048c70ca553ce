"""Parquet tables maintained by incremental and streaming jobs.

A table is a directory of numbered batches. Each batch is written by a single Spark job and becomes
visible only after that job commits. Writes are therefore atomic and idempotent: an interrupted
write leaves the table unchanged, and rewriting a committed batch is a no-op. Concurrent writers
are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.types import StructField, StructType

from brickledger.functions.expressions import ColumnOrName
from brickledger.functions.text import month_label
from brickledger.operators.frames import create_literal_df
from brickledger.operators.joins import semi_join_dimension, join_group_aggregates
from brickledger.sources import storage
from brickledger.sources.schemas import LONG, TEXT

BATCH_COLUMN = "batch"


class AppendTable:
    """Append-only table. Each row carries its batch ID in the ``batch`` column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def batch_path(self, batch_id: int) -> str:
        return storage.join(self.path, f"{BATCH_COLUMN}={batch_id}")

    def batches(self) -> list[int]:
        """Return the sorted committed batch IDs. Only the last batch on disk can be uncommitted."""
        batch_ids = sorted(
            int(e.name.split("=")[1]) for e in storage.entries(self.spark, self.path)
        )
        while batch_ids and not storage.is_committed(
            self.spark, self.batch_path(batch_ids[-1])
        ):
            batch_ids.pop()
        return batch_ids

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        return storage.is_committed(self.spark, self.batch_path(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not self.has(batch_id):
            cast_exprs = [
                f"CAST({f.name} AS {f.dataType.simpleString()})" for f in self.schema
            ]
            df.selectExpr(*cast_exprs).write.options(
                **storage.STATIC_OVERWRITE_OPTIONS
            ).parquet(
                self.batch_path(batch_id),
                mode="overwrite",
                partitionBy=self.partition_by,
            )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        paths = [
            self.batch_path(n)
            for n in (self.batches() if batch_ids is None else batch_ids)
        ]
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LONG)])
        if paths:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return create_literal_df(self.spark, [], schema.toDDL()).limit(0)


class DeduplicatedTable:
    """Append-only table that is deduplicated by key and partitioned by calendar month."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        date_column: str,
    ):
        partitioned_schema = StructType([*schema, StructField("period", TEXT)])
        self.table = AppendTable(
            spark, path, partitioned_schema, partition_by=["period"]
        )
        self.key = key
        self.dated_by = date_column

    @staticmethod
    def _period(date_column: ColumnOrName) -> Column:
        return coalesce(month_label(date_column, "iso"), lit("undated"))

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append records with new keys. Assumes a duplicate has the same date as its original."""
        new_df = df.dropDuplicates([self.key])
        if self.table.batches():
            # Semi-join on the incoming keys first, so a small load never shuffles the stored table.
            existing_df = self.in_months_of(df.select(self.dated_by))
            new_df = new_df.join(
                semi_join_dimension(existing_df, new_df, self.key),
                self.key,
                "left_anti",
            )
        self.table.append(
            new_df.withColumn("period", self._period(self.dated_by)), batch_id
        )

    def in_months_of(self, dates_df: DataFrame) -> DataFrame:
        """Return the records in the calendar months of ``dates_df``, pruning other partitions."""
        periods = (
            dates_df.select(self._period(dates_df.columns[0])).distinct().collect()
        )
        return self.table.read().filter(
            col("period").isin([period for (period,) in periods])
        )


class UpsertTable:
    """Merge-on-read table with one current row per key.

    Each batch stores only the changed rows, and reads return the latest version of each key. After
    ``max_change_batches`` change batches, the next write compacts the table into a full snapshot
    to keep reads fast. Batches older than the snapshot are no longer read and may be archived.
    """

    _WHOLE_TABLE_MARKER = "_WHOLE"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_change_batches: int = 16,
    ):
        self.table = AppendTable(spark, path, schema)
        self.key = list(key)
        self.max_change_batches = max_change_batches

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert new keys and replace existing ones. Keys must be unique within ``df``."""
        if self.table.has(batch_id):
            return
        live_batch_ids = self._live_batches()
        if len(live_batch_ids) <= self.max_change_batches:
            self.table.append(df, batch_id)
        else:
            versions_df = self.table.read(live_batch_ids).unionByName(
                df.withColumn(BATCH_COLUMN, lit(batch_id))
            )
            self.table.append(self._newest(versions_df), batch_id)
            storage.write_text(self.table.spark, self._marker(batch_id), "")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the distinct keys in ``only``."""
        live_batch_ids = self._live_batches()
        versions_df = self.table.read(live_batch_ids)
        if only is not None:
            versions_df = join_group_aggregates(
                versions_df, only, self.key, "left_semi"
            )
        return (
            self._newest(versions_df)
            if len(live_batch_ids) > 1
            else versions_df.drop(BATCH_COLUMN)
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.table.schema.names), BATCH_COLUMN)
        return (
            versions_df.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")
        )

    def _marker(self, batch_id: int) -> str:
        return storage.join(self.table.batch_path(batch_id), self._WHOLE_TABLE_MARKER)

    def _live_batches(self) -> list[int]:
        live_batch_ids = []
        for batch_id in reversed(self.table.batches()):
            live_batch_ids.append(batch_id)
            if storage.exists(self.table.spark, self._marker(batch_id)):
                break
        return live_batch_ids
