"""The three dashboard pages and the measures behind their visuals."""

from stockwatt.dashboard.pages import (
    capacity_risk_page,
    daily_operations_page,
    quarterly_review_page,
)
from stockwatt.dashboard.refresh import refresh_dashboard
from stockwatt.dashboard.sites import (
    alert_share_by_site,
    energy_drilldown,
    site_completeness,
    site_energy_share,
    volume_fragility_bands,
)
from stockwatt.dashboard.trends import (
    alert_rate_by_quarter,
    monthly_energy_series,
    period_sort_keys,
    prior_quarter_comparison,
    quarter_to_date_pace,
    shipment_drop_diagnosis,
    surplus_trend,
)

__all__ = [
    "alert_rate_by_quarter",
    "alert_share_by_site",
    "capacity_risk_page",
    "daily_operations_page",
    "energy_drilldown",
    "monthly_energy_series",
    "period_sort_keys",
    "prior_quarter_comparison",
    "quarter_to_date_pace",
    "quarterly_review_page",
    "refresh_dashboard",
    "shipment_drop_diagnosis",
    "site_completeness",
    "site_energy_share",
    "surplus_trend",
    "volume_fragility_bands",
]
