"""Monthly invoice and exception metrics, updated incrementally as invoices arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from brickledger.analyses.measures import monthly_totals
from brickledger.operators.frames import union_all
from brickledger.sources.schemas import DATE, LONG, MONEY_TOTAL, schema
from brickledger.streaming.job import UpsertJob, deduplicate_stream


class InvoiceMetrics(UpsertJob):
    """Aggregates deduplicated invoices by month. Invoices without a valid date get a null month."""

    source = "vendor_invoices"
    key = ("month",)
    schema = schema(
        month=DATE,
        invoice_count=LONG,
        invoice_amount=MONEY_TOTAL,
        invoice_exception_count=LONG,
        late_invoice_count=LONG,
        potential_duplicate_review_count=LONG,
        missing_gl_code_count=LONG,
        pending_invoice_count=LONG,
        rejected_invoice_count=LONG,
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        flag_columns = [name for name in stream_df.columns if name.endswith("_flag")]
        required_columns = [
            "invoice_id",
            "invoice_date",
            "invoice_amount",
            "approval_status",
            *flag_columns,
        ]
        return deduplicate_stream(stream_df.select(*required_columns), "invoice_id")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        batch_totals_df = monthly_totals("vendor_invoices", batch_df).withColumn(
            "touched", lit(True)
        )
        sum_exprs = [F.sum(name).alias(name) for name in self.schema.names[1:]]
        return (
            union_all([batch_totals_df, self.stored.read()])
            .groupBy("month")
            .agg(*sum_exprs, bool_or("touched").alias("touched"))
            .filter("touched")
        )
