"""Data quality reports: constraint violations, coverage gaps and reconciliation mismatches."""

from stockwatt.quality.constraints import (
    duplicate_key_report,
    orphan_references,
    required_value_report,
    width_violations,
)
from stockwatt.quality.coverage import (
    inventory_profile,
    missing_report_gaps,
    quarter_label_mismatches,
)
from stockwatt.quality.reconciliation import (
    load_verification,
    reconcile_reported_totals,
    stock_balance_breaks,
)
from stockwatt.quality.timeliness import (
    quarter_close_restatement,
    site_reporting_punctuality,
)

__all__ = [
    "duplicate_key_report",
    "inventory_profile",
    "load_verification",
    "missing_report_gaps",
    "orphan_references",
    "quarter_close_restatement",
    "quarter_label_mismatches",
    "reconcile_reported_totals",
    "required_value_report",
    "site_reporting_punctuality",
    "stock_balance_breaks",
    "width_violations",
]
