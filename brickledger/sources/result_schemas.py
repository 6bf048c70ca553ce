"""Schemas of the six saved analysis results."""

from pyspark.sql.types import DecimalType

from brickledger.sources.schemas import DATE, LONG, MONEY, MONEY_TOTAL, TEXT, schema

DECIMAL_SCALE_4 = DecimalType(12, 4)
DECIMAL_SCALE_1 = DecimalType(12, 1)

_PROPERTY_FIELDS = {
    "property_id": TEXT,
    "property_address": TEXT,
    "borough": TEXT,
    "neighborhood": TEXT,
    "asset_type": TEXT,
    "property_manager_name": TEXT,
}

BUDGET_VARIANCE = schema(
    **_PROPERTY_FIELDS,
    months_reported=LONG,
    total_budget_income=MONEY_TOTAL,
    total_actual_income=MONEY_TOTAL,
    total_income_variance=MONEY_TOTAL,
    income_budget_status=TEXT,
    total_budget_expenses=MONEY_TOTAL,
    total_actual_expenses=MONEY_TOTAL,
    total_expense_variance=MONEY_TOTAL,
    expense_budget_status=TEXT,
    total_noi=MONEY_TOTAL,
    total_ebitda=MONEY_TOTAL,
    average_occupancy_rate=DECIMAL_SCALE_4,
    latest_month=DATE,
    latest_income_variance=MONEY,
    latest_income_variance_pct=DECIMAL_SCALE_4,
    latest_expense_variance=MONEY,
    latest_expense_variance_pct=DECIMAL_SCALE_4,
    latest_noi=MONEY,
    prior_month_noi=MONEY,
    latest_noi_change=MONEY_TOTAL,
    noi_trend_status=TEXT,
    latest_ebitda=MONEY,
    prior_month_ebitda=MONEY,
    latest_ebitda_change=MONEY_TOTAL,
    ebitda_trend_status=TEXT,
    budget_variance_priority=TEXT,
)

AR_AGING = schema(
    property_id=TEXT,
    property_address=TEXT,
    borough=TEXT,
    neighborhood=TEXT,
    property_manager_name=TEXT,
    tenant_id=TEXT,
    tenant_name=TEXT,
    tenant_category=TEXT,
    tenant_status=TEXT,
    monthly_rent=MONEY,
    latest_ar_month=DATE,
    latest_outstanding_balance=MONEY,
    latest_aging_bucket=TEXT,
    latest_collection_priority=TEXT,
    total_billed_rent=MONEY_TOTAL,
    total_amount_paid=MONEY_TOTAL,
    total_outstanding_balance=MONEY_TOTAL,
    months_with_balance=LONG,
    high_or_critical_months=LONG,
    ar_risk_status=TEXT,
)

INVOICE_EXCEPTIONS = schema(
    vendor_id=TEXT,
    vendor_name=TEXT,
    default_invoice_category=TEXT,
    invoice_count=LONG,
    properties_impacted=LONG,
    total_invoice_amount=MONEY_TOTAL,
    exception_invoice_count=LONG,
    exception_rate_pct=DECIMAL_SCALE_1,
    compliance_exception_count=LONG,
    late_payment_count=LONG,
    potential_duplicate_review_count=LONG,
    missing_gl_code_count=LONG,
    pending_approval_count=LONG,
    rejected_invoice_count=LONG,
    first_invoice_date=DATE,
    latest_invoice_date=DATE,
    vendor_exception_status=TEXT,
)

WORK_ORDER_BACKLOG = schema(
    **_PROPERTY_FIELDS,
    total_work_orders=LONG,
    active_backlog_count=LONG,
    open_work_orders=LONG,
    in_progress_work_orders=LONG,
    closed_work_orders=LONG,
    overdue_work_orders=LONG,
    overdue_active_backlog_count=LONG,
    critical_priority_count=LONG,
    high_priority_count=LONG,
    largest_active_backlog_category=TEXT,
    largest_active_backlog_count=LONG,
    vendors_assigned=LONG,
    estimated_work_order_cost=MONEY_TOTAL,
    average_days_to_close=DECIMAL_SCALE_1,
    latest_opened_date=DATE,
    backlog_status=TEXT,
)

OPEN_FINDINGS = schema(
    review_id=TEXT,
    month=DATE,
    **_PROPERTY_FIELDS,
    manager_open_finding_count=LONG,
    manager_high_severity_open_count=LONG,
    properties_with_open_findings=LONG,
    property_open_finding_count=LONG,
    property_high_severity_open_count=LONG,
    finding_owner=TEXT,
    review_type=TEXT,
    issue_category=TEXT,
    severity=TEXT,
    status=TEXT,
    finding_description=TEXT,
    recommendation=TEXT,
    recommended_follow_up_priority=TEXT,
)

MONTHLY_MANAGEMENT_REPORT = schema(
    month=DATE,
    portfolio_budget_income=MONEY_TOTAL,
    portfolio_actual_income=MONEY_TOTAL,
    portfolio_income_variance=MONEY_TOTAL,
    portfolio_budget_expenses=MONEY_TOTAL,
    portfolio_actual_expenses=MONEY_TOTAL,
    portfolio_expense_variance=MONEY_TOTAL,
    portfolio_noi=MONEY_TOTAL,
    portfolio_ebitda=MONEY_TOTAL,
    average_occupancy_rate=DECIMAL_SCALE_4,
    portfolio_management_fee=MONEY_TOTAL,
    billed_rent=MONEY_TOTAL,
    amount_paid=MONEY_TOTAL,
    ar_outstanding_balance=MONEY_TOTAL,
    critical_ar_count=LONG,
    high_ar_count=LONG,
    tenants_with_ar_balance=LONG,
    invoice_count=LONG,
    invoice_amount=MONEY_TOTAL,
    invoice_exception_count=LONG,
    late_invoice_count=LONG,
    potential_duplicate_review_count=LONG,
    missing_gl_code_count=LONG,
    pending_invoice_count=LONG,
    rejected_invoice_count=LONG,
    work_order_count=LONG,
    active_work_order_count=LONG,
    overdue_work_order_count=LONG,
    critical_work_order_count=LONG,
    average_estimated_work_order_cost=MONEY,
    compliance_review_count=LONG,
    open_compliance_finding_count=LONG,
    open_high_severity_finding_count=LONG,
    leasing_opportunity_count=LONG,
    expected_monthly_rent=MONEY_TOTAL,
    weighted_monthly_rent=MONEY_TOTAL,
    closed_won_count=LONG,
    closed_lost_count=LONG,
    primary_management_focus=TEXT,
)
