"""Row-level validation rules for date parsing, accounting identities and flag consistency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    format_string,
    inline,
    lit,
    when,
)

from brickledger.analyses.duplicates import INVOICE_NUMBER_KEY
from brickledger.functions.expressions import alias_columns
from brickledger.functions.numbers import sum_or_zero, within
from brickledger.functions.parsing import is_set, valid_day
from brickledger.operators.frames import union_all
from brickledger.operators.joins import (
    find_duplicate_keys,
    join_group_aggregates_salted,
)
from brickledger.quality.checks import FAIL, WARN, can_check, check, build_check_results
from brickledger.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from brickledger.quality.profile import RowRule, compute_table_stats, unreadable_columns
from brickledger.sources.parquet import Tables
from brickledger.sources.schemas import DATE, INT, UNREADABLE_CELLS_COLUMN

# Derived columns stored by the source systems, with the formulas they must satisfy.
ACCOUNTING_IDENTITIES = {
    "monthly_financials": (
        "income_variance = actual_income - budget_income",
        "expense_variance = actual_expenses - budget_expenses",
        "net_operating_income = actual_income - actual_expenses",
        "ebitda = net_operating_income - management_fee",
    ),
    "accounts_receivable": ("outstanding_balance = billed_rent - amount_paid",),
    "leasing_opportunities": (
        "weighted_monthly_rent = expected_monthly_rent * probability",
    ),
}

NUMBER_PARSE_PREFIX = "number parse: "
DUPLICATE_FLAG = "potential_duplicate_invoice_flag"
DUPLICATE_FLAG_CHECK = (
    "potential_duplicate_invoice_flag vs exact duplicate invoice triplets"
)


def date_rules(expectations: Expectations = DEFAULT_EXPECTATIONS) -> list[RowRule]:
    """Build rules requiring valid ``yyyy-MM-dd`` dates and four-digit years. Nulls pass."""
    rules = []
    for table, spec in expectations.tables.items():
        for name in spec.date_columns:
            column = col(name)
            data_type = spec.schema[name].dataType
            if data_type == DATE:
                is_malformed = lit(False)
            elif data_type == INT:
                is_malformed = ~column.between(1000, 9999)
            else:
                is_malformed = column.isNotNull() & valid_day(column).isNull()
            rules.append(RowRule(table, f"date parse: {name}", [name], is_malformed))
    return rules


def parse_rules(
    tables: Tables, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> list[RowRule]:
    """Return :func:`date_rules` plus month and number parsing rules for tables loaded from CSV."""
    rules = {(rule.table, rule.name): rule for rule in date_rules(expectations)}
    for name, df in tables.items():
        for column in unreadable_columns(df):
            prefix = (
                "date parse: "
                if df.schema[column].dataType == DATE
                else NUMBER_PARSE_PREFIX
            )
            is_malformed = col(UNREADABLE_CELLS_COLUMN)[column].isNotNull()
            rules[name, prefix + column] = RowRule(
                name, prefix + column, [column], is_malformed
            )
    return list(rules.values())


def identity_rules(expectations: Expectations = DEFAULT_EXPECTATIONS) -> list[RowRule]:
    rules = []
    for table, identities in ACCOUNTING_IDENTITIES.items():
        for identity in identities:
            stored_column, formula = identity.split(" = ")
            is_valid = within(
                col(stored_column), expr(formula), expectations.identity_tolerance
            )
            columns = [token for token in identity.split() if token.isidentifier()]
            rules.append(RowRule(table, identity, columns, ~is_valid))
    return rules


def business_rules() -> list[RowRule]:
    """Build the range, date order and consistency rules.

    Comparisons with a null or malformed date are treated as false; other checks report those
    values.
    """

    def flag_mismatch(flag: str, condition: Column) -> Column:
        return is_set(flag) != condition.eqNullSafe(True)

    def fraction_rule(table: str, column: str) -> RowRule:
        return RowRule(
            table, f"{column} between 0 and 1", [column], ~col(column).between(0, 1)
        )

    is_closed = col("status").eqNullSafe("Closed")
    paid_late = valid_day("paid_date") > valid_day("due_date")
    return [
        fraction_rule("monthly_financials", "occupancy_rate"),
        fraction_rule("leasing_opportunities", "probability"),
        RowRule(
            "tenants",
            "lease_end_date on or after lease_start_date",
            ["lease_end_date", "lease_start_date"],
            valid_day("lease_end_date") < valid_day("lease_start_date"),
        ),
        RowRule(
            "vendor_invoices",
            "missing_gl_code_flag matches null gl_code",
            ["missing_gl_code_flag", "gl_code"],
            flag_mismatch("missing_gl_code_flag", col("gl_code").isNull()),
        ),
        RowRule(
            "vendor_invoices",
            "late_payment_flag matches paid_date > due_date",
            ["late_payment_flag", "paid_date", "due_date"],
            col("paid_date").isNotNull()
            & flag_mismatch("late_payment_flag", paid_late),
        ),
        RowRule(
            "work_orders",
            "closed_date aligns to work order status",
            ["closed_date", "status"],
            is_closed != col("closed_date").isNotNull(),
        ),
        RowRule(
            "work_orders",
            "overdue_flag matches days_to_close > sla_days",
            ["overdue_flag", "status", "days_to_close", "sla_days"],
            is_closed
            & flag_mismatch("overdue_flag", col("days_to_close") > col("sla_days")),
        ),
    ]


def build_rule_results(stats_df: DataFrame) -> DataFrame:
    """Return one check result per evaluated rule.

    ``checked_rows`` is the number of non-null values in the rule's column.
    """
    failures = col("failures")
    detail = format_string("%s of %s rows break this rule", failures, "row_count")
    return build_check_results(
        stats_df.select("table_name", "row_count", inline("rules")),
        col("table_name"),
        check(col("check_name"), failures, detail, checked_rows=col("checked_rows")),
    )


def check_rules(tables: Tables, rules: Sequence[RowRule]) -> DataFrame:
    """Evaluate the given rules, scanning each referenced table once."""
    referenced_tables = {
        rule.table: tables[rule.table] for rule in rules if rule.table in tables
    }
    return build_rule_results(compute_table_stats(referenced_tables, rules))


def can_check_duplicate_flag(tables: Tables) -> bool:
    return can_check(tables, "vendor_invoices", [DUPLICATE_FLAG, *INVOICE_NUMBER_KEY])


def check_duplicate_flag(tables: Tables) -> DataFrame:
    """Check that the duplicate flag is set on all duplicate invoices and no others.

    The flag only marks an invoice for review, so a mismatch is a warning.
    """
    key_counts_df = (
        tables["vendor_invoices"]
        .groupBy(*INVOICE_NUMBER_KEY)
        .agg(*alias_columns(rows=count("*"), flagged=count_if(is_set(DUPLICATE_FLAG))))
    )
    totals_df = key_counts_df.agg(
        *alias_columns(
            repeated=sum_or_zero(expr("if(rows > 1, rows, 0)")),
            unflagged=sum_or_zero(expr("if(rows > 1, rows - flagged, 0)")),
            needless=sum_or_zero(expr("if(rows = 1, flagged, 0)")),
        )
    )
    detail = format_string(
        "%s rows are repeats, %s of them not flagged; %s more are flagged without being repeats",
        *totals_df.columns,
    )
    result = check(
        DUPLICATE_FLAG_CHECK, col("unflagged") + col("needless"), detail, WARN
    )
    return build_check_results(totals_df, "vendor_invoices", result)


def _find_misflagged_duplicates(invoices_df: DataFrame) -> DataFrame:
    duplicate_keys_df = find_duplicate_keys(invoices_df, INVOICE_NUMBER_KEY)
    joined_df = join_group_aggregates_salted(
        invoices_df, duplicate_keys_df, INVOICE_NUMBER_KEY, "left"
    )
    return joined_df.filter(is_set(DUPLICATE_FLAG) != col("count").isNotNull())


def rule_violation_rows(
    tables: Tables, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Return the records that violate each accounting or business-rule check."""
    rules_by_table: dict[str, list[RowRule]] = {}
    for rule in [*identity_rules(expectations), *business_rules()]:
        if can_check(tables, rule.table, rule.columns):
            rules_by_table.setdefault(rule.table, []).append(rule)

    def select_violations(
        table: str, df: DataFrame, check_name: Column, status: str
    ) -> DataFrame:
        key = expectations.tables[table].key
        return df.select(
            *alias_columns(
                area=lit(table),
                check_name=check_name,
                record_id=key,
                status=lit(status),
            )
        )

    violation_dfs = []
    for table, table_rules in rules_by_table.items():
        violated_rules = array(
            *[when(rule.violated, rule.name) for rule in table_rules]
        )
        violation_dfs.append(
            select_violations(table, tables[table], explode(violated_rules), FAIL)
        )
    if can_check_duplicate_flag(tables):
        misflagged_df = _find_misflagged_duplicates(tables["vendor_invoices"])
        violation_dfs.append(
            select_violations(
                "vendor_invoices", misflagged_df, lit(DUPLICATE_FLAG_CHECK), WARN
            )
        )
    return (
        union_all(violation_dfs)
        .filter(col("check_name").isNotNull())
        .groupBy("area", "check_name", "record_id", "status")
        .agg(count("*").alias("violating_rows"))
    )
