"""Reconcile externally reported monthly control totals against the fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, expr, format_string, lit

from brickledger.analyses.measures import monthly_totals
from brickledger.functions.expressions import alias_columns
from brickledger.operators.frames import create_literal_df, union_all
from brickledger.quality.checks import can_check, check, build_check_results, verdict
from brickledger.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from brickledger.sources.parquet import Tables
from brickledger.sources.schemas import SOURCE_SCHEMAS

CONTROL_TOTALS = "monthly_control_totals"
RECONCILED_FACTS = (
    "monthly_financials",
    "accounts_receivable",
    "vendor_invoices",
    "work_orders",
)

# Maps each control total to the (monthly measure, divisor) used to recompute it.
RECONCILED_METRICS = {
    "portfolio_budget_income": ("portfolio_budget_income", "1"),
    "portfolio_actual_income": ("portfolio_actual_income", "1"),
    "portfolio_budget_expenses": ("portfolio_budget_expenses", "1"),
    "portfolio_actual_expenses": ("portfolio_actual_expenses", "1"),
    "portfolio_noi": ("portfolio_noi", "1"),
    "portfolio_ebitda": ("portfolio_ebitda", "1"),
    "avg_occupancy": ("occupancy_sum", "occupancy_count"),
    "total_ar_outstanding": ("ar_outstanding_balance", "1"),
    "critical_ar_count": ("critical_ar_count", "1"),
    "high_ar_count": ("high_ar_count", "1"),
    "invoice_count": ("invoice_count", "1"),
    "invoice_amount": ("invoice_amount", "1"),
    "invoice_exception_count": ("invoice_exception_count", "1"),
    "late_invoice_count": ("late_invoice_count", "1"),
    "work_order_count": ("work_order_count", "1"),
    "overdue_work_order_count": ("overdue_work_order_count", "1"),
    "avg_estimated_cost": ("cost_sum", "cost_count"),
    "income_variance": ("portfolio_income_variance", "1"),
    "expense_variance": ("portfolio_expense_variance", "1"),
}


def can_reconcile(tables: Tables) -> bool:
    required_tables = (CONTROL_TOTALS, *RECONCILED_FACTS)
    return all(
        can_check(tables, name, SOURCE_SCHEMAS[name].names) for name in required_tables
    )


def reconciliation_differences(
    tables: Tables, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Compare control totals with recomputed values for months present in all four fact tables.

    Averages are compared as ``stored * count`` against the sum, so rounding cannot affect
    whether a check passes.
    """
    facts_df, *other_dfs = (
        monthly_totals(name, tables[name]) for name in RECONCILED_FACTS
    )
    for other_df in other_dfs:
        facts_df = facts_df.join(other_df, "month")

    stack_args = ", ".join(
        f"'{metric}', CAST(control.{metric} AS decimal(22,6)),"
        f" CAST(coalesce(facts.{total}, 0) AS decimal(32,6)),"
        f" CAST(nullif({divisor}, 0) AS decimal(15,0)),"
        f" CAST({expectations.allowed_difference(metric)} AS decimal(22,6))"
        for metric, (total, divisor) in RECONCILED_METRICS.items()
    )
    stack_expr = f"stack({len(RECONCILED_METRICS)}, {stack_args}) AS (metric, stored, total, divisor, allowed)"
    return (
        tables[CONTROL_TOTALS]
        .alias("control")
        .join(facts_df.alias("facts"), "month")
        .selectExpr("month", stack_expr)
        .withColumn("gap", expr("abs(stored * divisor - total)"))
        .selectExpr(
            "month",
            "metric",
            "double(stored) AS stored_value",
            "double(total) / divisor AS computed_value",
            "double(gap) / divisor AS abs_diff",
            "double(allowed) AS allowed_diff",
            "coalesce(gap > allowed * divisor, false) AS failed",
        )
    )


def reconcile_control_totals(
    differences_df: DataFrame, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Return the maximum difference and status per metric, even if no months were compared."""
    metrics_df = create_literal_df(
        differences_df.sparkSession,
        [
            (metric, float(expectations.allowed_difference(metric)))
            for metric in RECONCILED_METRICS
        ],
        "metric string, allowed_diff double",
    )
    failures = count_if("failed")
    return (
        union_all([metrics_df, differences_df])
        .groupBy("metric")
        .agg(
            *alias_columns(
                months_compared=count("month"),
                max_abs_diff=F.max("abs_diff"),
                allowed_diff=F.max("allowed_diff"),
                failures=failures,
                status=verdict(failures),
            )
        )
    )


def check_reconciliation(reconciliation_df: DataFrame) -> DataFrame:
    """Convert the output of :func:`reconcile_control_totals` to check results."""
    detail = format_string(
        "%s of %s months differ by more than %s",
        "failures",
        "months_compared",
        "allowed_diff",
    )
    result = check(concat(lit("reconcile "), "metric"), col("failures"), detail)
    return build_check_results(reconciliation_df, CONTROL_TOTALS, result)
