"""Source table definitions: columns in export order, primary keys and foreign keys.

Dates (other than months) and flags stay strings. The source systems enforce no constraints, and
casting on load would discard the invalid values that validation must report.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
FRACTION = DecimalType(12, 6)


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """The expected schema and constraints of a source table."""

    schema: StructType
    key: str | None = None
    # Foreign keys: column -> referenced table, whose key column has the same name.
    references: Mapping[str, str] = field(default_factory=dict)
    # Includes date strings, integer years and date-typed months.
    date_columns: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()


# Optional struct column that tables read from CSV pass to validation. For each non-string
# column, it holds the raw text of any value that failed to parse and was loaded as null.
UNREADABLE_CELLS_COLUMN = "_unreadable"

COMPARABLE_LINES = "comparable_rental_lines"
COMPARABLE_LINES_SCHEMA = schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

SOURCE_SPECS: Mapping[str, TableSpec] = {
    "base_properties": TableSpec(
        schema(
            property_id=TEXT,
            source_boro_block_lot=TEXT,
            address=TEXT,
            borough=TEXT,
            neighborhood=TEXT,
            building_classification=TEXT,
            asset_type=TEXT,
            total_units=INT,
            year_built=INT,
            gross_sqft=INT,
            base_estimated_gross_income=MONEY,
            base_estimated_expense=MONEY,
            base_net_operating_income=MONEY,
            base_full_market_value=MONEY,
            source_report_year=INT,
            property_manager_id=TEXT,
            client_account_id=TEXT,
            asset_status=TEXT,
            source_dataset=TEXT,
            source_is_real=TEXT,
        ),
        key="property_id",
        references={"property_manager_id": "property_managers"},
        date_columns=("year_built", "source_report_year"),
    ),
    "property_managers": TableSpec(
        schema(
            property_manager_id=TEXT,
            property_manager_name=TEXT,
            market_region=TEXT,
            assignment_start_date=TEXT,
            synthetic_record=TEXT,
        ),
        key="property_manager_id",
        date_columns=("assignment_start_date",),
    ),
    "tenants": TableSpec(
        schema(
            tenant_id=TEXT,
            property_id=TEXT,
            tenant_name=TEXT,
            tenant_category=TEXT,
            occupied_sqft=INT,
            unit_count=INT,
            lease_start_date=TEXT,
            lease_end_date=TEXT,
            monthly_rent=MONEY,
            security_deposit=MONEY,
            tenant_status=TEXT,
            synthetic_record=TEXT,
        ),
        key="tenant_id",
        references={"property_id": "base_properties"},
        date_columns=("lease_start_date", "lease_end_date"),
    ),
    "vendor_master": TableSpec(
        schema(
            vendor_id=TEXT,
            vendor_name=TEXT,
            default_invoice_category=TEXT,
            synthetic_record=TEXT,
        ),
        key="vendor_id",
    ),
    "monthly_financials": TableSpec(
        schema(
            financial_id=TEXT,
            property_id=TEXT,
            month=DATE,
            budget_income=MONEY,
            actual_income=MONEY,
            income_variance=MONEY,
            income_variance_pct=FRACTION,
            budget_expenses=MONEY,
            actual_expenses=MONEY,
            expense_variance=MONEY,
            expense_variance_pct=FRACTION,
            net_operating_income=MONEY,
            ebitda=MONEY,
            occupancy_rate=FRACTION,
            management_fee=MONEY,
            synthetic_record=TEXT,
        ),
        key="financial_id",
        references={"property_id": "base_properties"},
        date_columns=("month",),
    ),
    "accounts_receivable": TableSpec(
        schema(
            ar_id=TEXT,
            property_id=TEXT,
            tenant_id=TEXT,
            month=DATE,
            billed_rent=MONEY,
            amount_paid=MONEY,
            outstanding_balance=MONEY,
            aging_bucket=TEXT,
            collection_priority=TEXT,
            synthetic_record=TEXT,
        ),
        key="ar_id",
        references={"property_id": "base_properties", "tenant_id": "tenants"},
        date_columns=("month",),
    ),
    "vendor_invoices": TableSpec(
        schema(
            invoice_id=TEXT,
            property_id=TEXT,
            vendor_id=TEXT,
            vendor_name=TEXT,
            invoice_number=TEXT,
            invoice_category=TEXT,
            invoice_date=TEXT,
            due_date=TEXT,
            paid_date=TEXT,
            invoice_amount=MONEY,
            approval_status=TEXT,
            gl_code=TEXT,
            late_payment_flag=TEXT,
            potential_duplicate_invoice_flag=TEXT,
            missing_gl_code_flag=TEXT,
            compliance_flag=TEXT,
            synthetic_record=TEXT,
        ),
        key="invoice_id",
        references={"property_id": "base_properties", "vendor_id": "vendor_master"},
        date_columns=("invoice_date", "due_date", "paid_date"),
        nullable=("paid_date", "gl_code"),
    ),
    "work_orders": TableSpec(
        schema(
            work_order_id=TEXT,
            property_id=TEXT,
            tenant_id=TEXT,
            opened_date=TEXT,
            closed_date=TEXT,
            work_order_category=TEXT,
            priority=TEXT,
            status=TEXT,
            sla_days=INT,
            days_to_close=INT,
            overdue_flag=TEXT,
            estimated_cost=MONEY,
            vendor_id=TEXT,
            vendor_name=TEXT,
            synthetic_record=TEXT,
        ),
        key="work_order_id",
        references={
            "property_id": "base_properties",
            "tenant_id": "tenants",
            "vendor_id": "vendor_master",
        },
        date_columns=("opened_date", "closed_date"),
        nullable=("tenant_id", "closed_date", "days_to_close"),
    ),
    "compliance_reviews": TableSpec(
        schema(
            review_id=TEXT,
            property_id=TEXT,
            month=DATE,
            review_type=TEXT,
            issue_category=TEXT,
            severity=TEXT,
            finding_description=TEXT,
            recommendation=TEXT,
            status=TEXT,
            owner=TEXT,
            synthetic_record=TEXT,
        ),
        key="review_id",
        references={"property_id": "base_properties"},
        date_columns=("month",),
    ),
    "leasing_opportunities": TableSpec(
        schema(
            opportunity_id=TEXT,
            property_id=TEXT,
            prospect_name=TEXT,
            stage=TEXT,
            probability=FRACTION,
            expected_monthly_rent=MONEY,
            weighted_monthly_rent=MONEY,
            expected_lease_start=TEXT,
            space_sqft=INT,
            source=TEXT,
            synthetic_record=TEXT,
        ),
        key="opportunity_id",
        references={"property_id": "base_properties"},
        date_columns=("expected_lease_start",),
    ),
    "monthly_control_totals": TableSpec(
        schema(
            month=DATE,
            portfolio_budget_income=MONEY,
            portfolio_actual_income=MONEY,
            portfolio_budget_expenses=MONEY,
            portfolio_actual_expenses=MONEY,
            portfolio_noi=MONEY,
            portfolio_ebitda=MONEY,
            avg_occupancy=FRACTION,
            total_ar_outstanding=MONEY,
            critical_ar_count=INT,
            high_ar_count=INT,
            invoice_count=INT,
            invoice_amount=MONEY,
            invoice_exception_count=INT,
            late_invoice_count=INT,
            work_order_count=INT,
            overdue_work_order_count=INT,
            avg_estimated_cost=MONEY,
            income_variance=MONEY,
            expense_variance=MONEY,
            ai_prompt_ready_note=TEXT,
        ),
        date_columns=("month",),
    ),
}

SOURCE_SCHEMAS: Mapping[str, StructType] = {
    **{name: spec.schema for name, spec in SOURCE_SPECS.items()},
    COMPARABLE_LINES: COMPARABLE_LINES_SCHEMA,
}
