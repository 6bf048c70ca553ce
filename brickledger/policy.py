"""The firm's ordered categories and escalation thresholds."""

from dataclasses import dataclass
from datetime import date

# Category values as they appear in the source systems, from least to most severe.
AGING_BUCKETS = ("Current", "1-30", "31-60", "61-90", "90+")
PRIORITIES = ("Low", "Medium", "High", "Critical")
SEVERITIES = ("Low", "Medium", "High")

REPORTING_YEAR = 2025
# Invoice models are trained on data before this date and tested on the year's last quarter.
HOLDOUT_START = date(REPORTING_YEAR, 10, 1)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds used to assign status labels. All are inclusive."""

    tenant_urgent_bills: int = 3
    tenant_months_owing: int = 3
    vendor_high_exceptions: int = 100
    vendor_high_exception_pct: int = 30
    vendor_moderate_exceptions: int = 25
    property_active_work: int = 10
    property_high_priority_work: int = 5
    monthly_invoice_exceptions: int = 200
    monthly_overdue_work: int = 50
    high_workload_rank: int = 3
    moderate_workload_rank: int = 7


DEFAULT_THRESHOLDS = Thresholds()
