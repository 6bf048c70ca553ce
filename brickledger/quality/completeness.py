"""Completeness reports: rows excluded from analyses, missing months and vendor name variants."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    regexp_replace,
)

from brickledger.analyses.measures import FACT_SPECS, reporting_month
from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import first_match
from brickledger.operators.frames import union_all, fill_nulls_with_zero
from brickledger.operators.joins import latest_month, join_dimension
from brickledger.policy import REPORTING_YEAR
from brickledger.sources.parquet import Tables

# The amount column that measures a row's financial impact, by fact table.
AMOUNT_COLUMNS: Mapping[str, str] = {
    "monthly_financials": "net_operating_income",
    "accounts_receivable": "outstanding_balance",
    "vendor_invoices": "invoice_amount",
    "work_orders": "estimated_cost",
    "leasing_opportunities": "weighted_monthly_rent",
}


def report_coverage(tables: Tables) -> DataFrame:
    """Total each fact table's rows and amounts by monthly report inclusion and exclusion reason.

    Every row has exactly one ``outcome``, so the result reconciles the client reports to the
    portfolio report, and the portfolio report to the sources.
    """
    property_month_totals = union_all(
        tables[name]
        .groupBy("property_id", reporting_month(name))
        .agg(
            *alias_columns(table_name=lit(name), rows=count("*")),
            *(
                [F.sum(AMOUNT_COLUMNS[name]).alias("amount")]
                if name in AMOUNT_COLUMNS
                else []
            ),
        )
        for name in FACT_SPECS
    )
    client_key = "client_account_id"
    properties = tables["base_properties"].selectExpr(
        "property_id", client_key, "true AS is_known"
    )
    financials = tables["monthly_financials"].select("property_id", "month").distinct()
    portfolio_months = financials.selectExpr(
        "month", "true AS in_portfolio_report"
    ).distinct()
    client_months = (
        financials.join(properties, "property_id")
        .selectExpr(client_key, "month", "true AS in_client_report")
        .distinct()
    )
    outcomes = {
        "in no report: no valid date": isnull("month"),
        "in no report: month without financials": isnull("in_portfolio_report"),
        "portfolio report only: unknown property": isnull("is_known"),
        "portfolio report only: no client": isnull(client_key),
        "portfolio report only: client has no financials that month": isnull(
            "in_client_report"
        ),
    }
    return (
        property_month_totals.join(properties, "property_id", "left")
        .groupBy("table_name", "month", client_key, "is_known")
        .agg(*alias_columns(rows=F.sum("rows"), amount=F.sum("amount")))
        .join(client_months, [client_key, "month"], "left")
        .join(portfolio_months, "month", "left")
        .groupBy(
            "table_name", first_match(outcomes, "in both reports").alias("outcome")
        )
        .agg(*alias_columns(row_count=F.sum("rows"), amount=F.sum("amount")))
    )


def financial_reporting_gaps(tables: Tables, year: int = REPORTING_YEAR) -> DataFrame:
    """Find properties missing monthly financials in ``year``, up to the portfolio's latest month.

    A gap understates the property's totals, and a trailing gap excludes it from the budget review.
    """
    financials = tables["monthly_financials"]
    # Bit m represents month m + 1, so each property's year aggregates to a single integer
    # regardless of its row count.
    month_bitmasks = (
        financials.filter(F.year("month") == year)
        .groupBy("property_id")
        .agg(expr("bit_or(shiftleft(1, month(month) - 1)) AS months"))
    )
    is_missing = f"make_date({year}, m, 1) <= latest AND bit_get(months, m - 1) = 0"
    missing_months = f"filter(sequence(1, 12), m -> {is_missing})"
    labels = f"transform({missing_months}, m -> format_string('{year}-%02d', m))"
    return (
        fill_nulls_with_zero(
            tables["base_properties"].join(month_bitmasks, "property_id", "left"),
            ["months"],
        )
        .withColumn("latest", latest_month(financials))
        .selectExpr(
            "property_id",
            "asset_status",
            "bit_count(months) AS months_reported",
            f"array_join({labels}, ',') AS missing_months",
        )
        .filter("missing_months != ''")
    )


def _normalize_name(column: str) -> Column:
    return lower(regexp_replace(column, r"[^\p{L}\p{N}]+", ""))


def vendor_name_variants(tables: Tables) -> DataFrame:
    """Find names of known vendors on invoices or work orders that differ from the vendor master.

    Invoice exceptions are counted per spelling, so variants understate a vendor's total.
    ``is_cosmetic`` flags variants that differ only in case, spacing or punctuation.
    """
    group_keys = ["vendor_id", "vendor_name"]
    name_counts = (
        tables["vendor_invoices"]
        .selectExpr(*group_keys, "true AS is_invoice")
        .union(tables["work_orders"].selectExpr(*group_keys, "false"))
        .groupBy(*group_keys)
        .agg(
            count_if("is_invoice").alias("invoice_count"),
            count_if(~col("is_invoice")).alias("work_order_count"),
        )
    )
    vendor_master = tables["vendor_master"].withColumnRenamed(
        "vendor_name", "master_name"
    )
    is_cosmetic = _normalize_name("vendor_name") == _normalize_name("master_name")
    return (
        join_dimension(
            name_counts, vendor_master, "vendor_id", ["master_name"], "inner"
        )
        .filter("vendor_name IS DISTINCT FROM master_name")
        .withColumn("is_cosmetic", is_cosmetic.eqNullSafe(True))
    )
