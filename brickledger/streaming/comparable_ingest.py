"""Streaming ingestion of the assessor's files into a typed table, with invalid lines quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from brickledger.functions.expressions import alias_columns
from brickledger.functions.numbers import deterministic_sum
from brickledger.operators.frames import union_all
from brickledger.operators.joins import semi_join_dimension
from brickledger.sources import comparables, storage
from brickledger.sources.schemas import (
    BOOLEAN,
    COMPARABLE_LINES,
    INT,
    LONG,
    TEXT,
    schema,
)
from brickledger.sources.stored_tables import BATCH_COLUMN, AppendTable
from brickledger.streaming.job import StreamJob

HEADERS_SCHEMA = schema(file_name=TEXT, header_ok=BOOLEAN, header_count=INT)
REJECTED_SCHEMA = schema(file_name=TEXT, line_no=LONG, line_text=TEXT, reason=TEXT)


class ComparableIngest(StreamJob):
    """Ingests comparable rentals, quarantining lines until their file's header has arrived."""

    source = COMPARABLE_LINES

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        fields_ddl = ", ".join(
            f"{column} {data_type}" for column, data_type in comparables.FIELDS.values()
        )
        rentals_schema = StructType.fromDDL(
            f"file_name string, line_no long, {fields_ddl}"
        )
        self.rentals = AppendTable(
            spark, storage.join(job_dir, "comparable_rentals"), rentals_schema
        )
        self._headers = AppendTable(
            spark, storage.join(job_dir, "headers"), HEADERS_SCHEMA
        )
        self._rejected = AppendTable(
            spark,
            storage.join(job_dir, "quarantine"),
            REJECTED_SCHEMA,
            partition_by=["reason"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._headers.append(comparables.parse_file_headers(batch_df), batch_id)
        pending_df = self._rejected.read().filter(
            col("reason") == comparables.MISSING_HEADER
        )
        retry_df = semi_join_dimension(
            pending_df, self._headers.read([batch_id]), "file_name"
        )
        lines_df = retry_df.select(*batch_df.columns).union(batch_df)
        header_errors_df = comparables.find_header_errors(
            lines_df, self._headers.read()
        )
        with storage.scratch_folder(self.spark, "bad-files") as scratch_dir:
            delivery = comparables.Delivery(
                lines_df, storage.materialize(header_errors_df, scratch_dir)
            )
            self.rentals.append(delivery.accepted_rows(), batch_id)
            self._rejected.append(delivery.rejected_lines(), batch_id)

    def quarantine(self) -> DataFrame:
        """Return the currently quarantined lines with their rejection reasons."""
        rejected_df = self._rejected.read().drop(BATCH_COLUMN)
        is_missing_header = col("reason") == comparables.MISSING_HEADER
        pending_df = rejected_df.filter(is_missing_header).join(
            self._headers.read(), "file_name", "left_anti"
        )
        return rejected_df.filter(~is_missing_header).unionByName(pending_df)

    def current(self) -> DataFrame:
        """Return each file's header validity, line counts and total gross income."""
        combined_df = union_all(
            [
                self._headers.read().select("file_name", "header_ok"),
                self.quarantine().selectExpr("file_name", "line_no > 1 AS rejected"),
                self.rentals.read().selectExpr(
                    "file_name", "true AS accepted", "estimated_gross_income"
                ),
            ]
        )
        accepted_count = count_if("accepted")
        rejected_count = count_if("rejected")
        return combined_df.groupBy("file_name").agg(
            *alias_columns(
                header_ok=count_if("header_ok") > 0,
                data_lines=accepted_count + rejected_count,
                accepted_lines=accepted_count,
                rejected_lines=rejected_count,
                total_gross_income=deterministic_sum("estimated_gross_income"),
            )
        )
