"""Monthly operational metrics that give context to each property's expense variance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from brickledger.analyses.compliance import is_unresolved
from brickledger.analyses.measures import reporting_month
from brickledger.analyses.properties import filter_known_properties
from brickledger.functions.expressions import alias_columns
from brickledger.functions.numbers import rounded_mean, sum_or_zero
from brickledger.functions.parsing import is_set
from brickledger.operators.frames import fill_nulls_with_zero
from brickledger.sources.parquet import Tables

PROPERTY_MONTH_KEY = ["property_id", "month"]


def property_month_operations(tables: Tables) -> DataFrame:
    """Return expense variance with invoice, work order, AR and finding metrics per property-month.

    Each fact table is pre-aggregated to this grain, so the joins reuse the aggregations' shuffles.
    """

    def aggregate_monthly(
        table_name: str, *extra_keys: str, **measures: Column
    ) -> DataFrame:
        keys = ["property_id", reporting_month(table_name), *extra_keys]
        return tables[table_name].groupBy(*keys).agg(*alias_columns(**measures))

    financials_df = aggregate_monthly(
        "monthly_financials",
        expense_variance=F.sum("expense_variance"),
        occupancy_rate=rounded_mean("occupancy_rate", 4),
    )
    receivables_df = aggregate_monthly(
        "accounts_receivable", ar_outstanding_balance=F.sum("outstanding_balance")
    )
    category = col("invoice_category")
    top_category = F.min(when(category.isNotNull(), struct(-col("amount"), category)))
    invoices_df = (
        aggregate_monthly(
            "vendor_invoices",
            "invoice_category",
            invoices=count("*"),
            amount=sum_or_zero("invoice_amount"),
        )
        .groupBy(*PROPERTY_MONTH_KEY)
        .agg(
            *alias_columns(
                invoice_count=F.sum("invoices"),
                invoice_amount=F.sum("amount"),
                top_invoice_category=top_category["invoice_category"],
            )
        )
    )
    work_orders_df = aggregate_monthly(
        "work_orders",
        work_order_count=count("*"),
        overdue_work_order_count=count_if(is_set("overdue_flag")),
    )
    findings_df = aggregate_monthly(
        "compliance_reviews", open_finding_count=count_if(is_unresolved())
    )

    monthly_df = financials_df.filter(col("month").isNotNull())
    for other_df in (receivables_df, invoices_df, work_orders_df, findings_df):
        monthly_df = monthly_df.join(other_df, PROPERTY_MONTH_KEY, "left")
    additive_cols = set(monthly_df.columns) - {
        *PROPERTY_MONTH_KEY,
        "occupancy_rate",
        "top_invoice_category",
    }
    return fill_nulls_with_zero(
        filter_known_properties(monthly_df, tables), additive_cols
    )
