"""Receivables and monthly totals, updated incrementally as late and duplicate bills arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string

from brickledger.analyses.measures import filter_outstanding_bills, receivable_measures
from brickledger.functions.expressions import alias_columns
from brickledger.incremental.store import IncrementalStore
from brickledger.operators.frames import union_all, fill_nulls_with_zero
from brickledger.sources import storage
from brickledger.sources.schemas import (
    DATE,
    LONG,
    MONEY_TOTAL,
    SOURCE_SCHEMAS,
    TEXT,
    schema,
)
from brickledger.sources.stored_tables import UpsertTable, DeduplicatedTable

MONTHLY_TOTALS_SCHEMA = schema(
    month=DATE,
    bill_count=LONG,
    billed_rent=MONEY_TOTAL,
    amount_paid=MONEY_TOTAL,
    outstanding_balance=MONEY_TOTAL,
    critical_ar_count=LONG,
    high_ar_count=LONG,
    tenants_with_ar_balance=LONG,
)
TENANTS_IN_ARREARS_SCHEMA = schema(tenant_month=TEXT, month=DATE)


class ReceivablesStore(IncrementalStore):
    """Deduplicated bills and monthly totals. Each load adds its new bills to the totals.

    Distinct tenant counts are not additive across loads, so ``owing`` tracks the tenants already
    counted in each month. To deduplicate, a load reads only the stored keys for its own months.
    """

    def __init__(self, spark: SparkSession, folder: str):
        source_schema = SOURCE_SCHEMAS["accounts_receivable"]
        super().__init__(
            DeduplicatedTable(
                spark, storage.join(folder, "ledger"), source_schema, "ar_id", "month"
            ),
            UpsertTable(
                spark,
                storage.join(folder, "monthly_totals"),
                MONTHLY_TOTALS_SCHEMA,
                ["month"],
            ),
        )
        owing_path = storage.join(folder, "owing_tenants")
        self.owing = DeduplicatedTable(
            spark, owing_path, TENANTS_IN_ARREARS_SCHEMA, "tenant_month", "month"
        )

    def changes(self, new_records: DataFrame, batch_id: int) -> DataFrame:
        tenant_month = format_string("%s %s", col("month").cast("string"), "tenant_id")
        outstanding_bills = filter_outstanding_bills(new_records).dropna(
            subset="tenant_id"
        )
        self.owing.add(
            outstanding_bills.select(tenant_month.alias("tenant_month"), "month"),
            batch_id,
        )
        new_tenant_counts = self.owing.table.read([batch_id]).groupBy("month").count()
        batch_totals = new_records.groupBy("month").agg(
            count("*").alias("bill_count"), *receivable_measures()
        )
        partial_totals = [
            self.derived.read(only=batch_totals.select("month")),
            batch_totals.withColumnRenamed(
                "ar_outstanding_balance", "outstanding_balance"
            ),
            new_tenant_counts.withColumnRenamed("count", "tenants_with_ar_balance"),
        ]
        sums = {name: F.sum(name) for name in MONTHLY_TOTALS_SCHEMA.names[1:]}
        totals = union_all(partial_totals).groupBy("month").agg(*alias_columns(**sums))
        return fill_nulls_with_zero(totals, ["tenants_with_ar_balance"])
