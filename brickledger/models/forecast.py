"""Forecast each property's net operating income (NOI) ahead of the month-end close."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from brickledger.functions.expressions import alias_columns
from brickledger.functions.numbers import clamp, sum_or_zero
from brickledger.models.quality import save_quality_report
from brickledger.operators.joins import latest_month, join_dimension
from brickledger.sources.parquet import Tables
from brickledger.sources.storage import materialize

# Larger monthly deviations from budget are treated as outliers and clipped to this limit.
MAX_RELATIVE_ERROR = 0.3
# Pseudo-count of on-budget months, which shrinks the correction when the history is short.
PRIOR_MONTHS = 0.5

# Maps each account type to the column holding the assessor's annual estimate.
BASE_ESTIMATE_COLUMNS = {
    "income": "base_estimated_gross_income",
    "expenses": "base_estimated_expense",
}


def _latest_restatements(financials: DataFrame) -> DataFrame:
    """Return the latest restatement for each property and month."""
    measures = [
        f"{scenario}_{account}"
        for account in BASE_ESTIMATE_COLUMNS
        for scenario in ("budget", "actual")
    ]
    latest_row = max_by(struct(*measures, "net_operating_income"), "financial_id")
    return (
        financials.dropna(subset=["property_id", "month"])
        .groupBy("property_id", "month")
        .agg(latest_row.alias("row"))
        .select("property_id", "month", "row.*")
    )


def forecast_noi(tables: Tables) -> DataFrame:
    """Forecast the latest month's NOI from the budget, corrected for each property's past bias.

    Income and expenses are corrected separately. If either has no budget, it falls back to the
    property's historical mean, then to the assessor's estimate.
    """
    financials = tables["monthly_financials"]
    is_target = col("is_target")

    def target_value(value: Column) -> Column:
        return F.max(when(is_target, value))

    def historical_value(value: Column) -> Column:
        return when(~is_target, value.cast("double"))

    def forecast_account(account: str) -> Column:
        budget = col(f"budget_{account}")
        actual = historical_value(col(f"actual_{account}"))
        relative_error = clamp(
            try_divide(actual, budget) - 1, -MAX_RELATIVE_ERROR, MAX_RELATIVE_ERROR
        )
        smoothed_bias = sum_or_zero(relative_error) / (
            count(relative_error) + PRIOR_MONTHS
        )
        return coalesce(target_value(budget) * (1 + smoothed_bias), avg(actual))

    noi = col("net_operating_income")
    properties = (
        _latest_restatements(financials)
        .withColumn("is_target", col("month") == latest_month(financials))
        .groupBy("property_id")
        .agg(
            *alias_columns(
                month=target_value(col("month")),
                history_months=count_if(~is_target),
                budget_noi=target_value(col("budget_income") - col("budget_expenses")),
                actual_noi=target_value(noi),
                usual_noi=avg(historical_value(noi)),
                **{
                    account: forecast_account(account)
                    for account in BASE_ESTIMATE_COLUMNS
                },
            )
        )
        .filter(col("month").isNotNull())
    )
    income, expenses = (
        coalesce(account, col(annual_col) / 12)
        for account, annual_col in BASE_ESTIMATE_COLUMNS.items()
    )
    assessed_noi = col("base_net_operating_income") / 12
    forecast = coalesce(income - expenses, "usual_noi", assessed_noi, lit(0.0))
    assessor_cols = [*BASE_ESTIMATE_COLUMNS.values(), "base_net_operating_income"]
    return join_dimension(
        properties, tables["base_properties"], "property_id", assessor_cols, "inner"
    ).select(
        "property_id",
        "month",
        "history_months",
        "budget_noi",
        "actual_noi",
        F.round(forecast, 2).alias("forecast_noi"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median absolute errors of the forecast and the budget baseline."""
    return forecasts.dropna(subset=["actual_noi", "budget_noi"]).selectExpr(
        "count(*) AS compared_rows",
        "percentile_approx(abs(forecast_noi - actual_noi), 0.5) AS forecast_median_error",
        "percentile_approx(double(abs(budget_noi - actual_noi)), 0.5) AS budget_median_error",
    )


def noi_forecast(tables: Tables, model_dir: str) -> DataFrame:
    """Forecast the portfolio's latest month and report the error against actuals."""
    forecasts = materialize(forecast_noi(tables))
    save_quality_report(evaluate_forecasts(forecasts), model_dir)
    return forecasts
