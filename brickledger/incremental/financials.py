"""Monthly financials with restatements upserted: one current row per property and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, min_by, struct

from brickledger.functions.expressions import alias_columns
from brickledger.incremental.store import IncrementalStore
from brickledger.operators.joins import join_group_aggregates
from brickledger.sources import storage
from brickledger.sources.schemas import (
    DATE,
    LONG,
    MONEY,
    MONEY_TOTAL,
    SOURCE_SCHEMAS,
    TEXT,
    schema,
)
from brickledger.sources.stored_tables import UpsertTable, DeduplicatedTable

UPSERT_KEY = ("property_id", "month")
MEASURES = (
    "budget_income",
    "actual_income",
    "budget_expenses",
    "actual_expenses",
    "net_operating_income",
    "ebitda",
)
CURRENT_FINANCIALS_SCHEMA = schema(
    property_id=TEXT,
    month=DATE,
    financial_id=TEXT,
    **dict.fromkeys(MEASURES, MONEY),
    version_count=LONG,
    first_noi=MONEY,
    noi_restatement=MONEY_TOTAL,
)


class FinancialsStore(IncrementalStore):
    """Incremental store of the latest financials for each property and month.

    The version with the highest ``financial_id`` replaces the whole row, regardless of arrival
    order. Rows with a null property or month have no upsert key and are quarantined in
    ``set_aside``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def open_ledger(name: str) -> DeduplicatedTable:
            source_schema = SOURCE_SCHEMAS["monthly_financials"]
            return DeduplicatedTable(
                spark,
                storage.join(folder, name),
                source_schema,
                "financial_id",
                "month",
            )

        current = UpsertTable(
            spark,
            storage.join(folder, "current"),
            CURRENT_FINANCIALS_SCHEMA,
            UPSERT_KEY,
        )
        super().__init__(open_ledger("versions"), current)
        self.set_aside = open_ledger("set_aside")

    def apply(self, df: DataFrame) -> None:
        has_key = col("property_id").isNotNull() & col("month").isNotNull()
        self.set_aside.add(df.filter(~has_key), self.set_aside.table.next_batch())
        super().apply(df.filter(has_key))

    def changes(self, new_records: DataFrame, batch_id: int) -> DataFrame:
        versions = join_group_aggregates(
            self.ledger.in_months_of(new_records.select("month")),
            new_records.select(*UPSERT_KEY).distinct(),
            UPSERT_KEY,
            "left_semi",
        )
        history = versions.groupBy(*UPSERT_KEY).agg(
            *alias_columns(
                current=max_by(struct("financial_id", *MEASURES), "financial_id"),
                version_count=count("*"),
                first_noi=min_by("net_operating_income", "financial_id"),
            )
        )
        return history.selectExpr(
            *UPSERT_KEY,
            "current.*",
            "version_count",
            "first_noi",
            "current.net_operating_income - first_noi AS noi_restatement",
        )
