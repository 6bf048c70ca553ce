"""Expected schemas, row counts, date range and tolerances for validating source tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from brickledger.policy import REPORTING_YEAR
from brickledger.sources.schemas import COMPARABLE_LINES, SOURCE_SPECS, TableSpec

# Expected row counts for a standard yearly delivery. A mismatch is a warning, not a failure.
STANDARD_ROW_COUNTS = {
    "base_properties": 175,
    "property_managers": 10,
    "tenants": 2145,
    "vendor_master": 17,
    "monthly_financials": 2100,
    "accounts_receivable": 25740,
    "vendor_invoices": 10581,
    "work_orders": 3893,
    "compliance_reviews": 2200,
    "leasing_opportunities": 179,
    "monthly_control_totals": 12,
    "comparable_rentals": 22073,
}

# Averages in the control totals are rounded at the source, so they have their own tolerances.
MEAN_TOLERANCES = {
    "avg_occupancy": Decimal("0.005"),
    "avg_estimated_cost": Decimal("0.01"),
}


@dataclass(frozen=True)
class Expectations:
    tables: Mapping[str, TableSpec] = field(default_factory=lambda: SOURCE_SPECS)
    # These tables are also expected, but are validated by dedicated checks.
    raw_tables: tuple[str, ...] = (COMPARABLE_LINES,)
    # The row count check is skipped for tables without an entry.
    row_counts: Mapping[str, int] = field(default_factory=lambda: STANDARD_ROW_COUNTS)
    first_month: date = date(REPORTING_YEAR, 1, 1)
    last_month: date = date(REPORTING_YEAR, 12, 1)
    identity_tolerance: Decimal = Decimal("0.02")
    control_tolerance: Decimal = Decimal("0.25")
    control_tolerances: Mapping[str, Decimal] = field(
        default_factory=lambda: MEAN_TOLERANCES
    )

    def allowed_difference(self, metric: str) -> Decimal:
        return self.control_tolerances.get(metric, self.control_tolerance)


DEFAULT_EXPECTATIONS = Expectations()
