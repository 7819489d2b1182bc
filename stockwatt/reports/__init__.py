"""The nine standard reports, which can be run individually or published together."""

from stockwatt.reports.publish import run_analytical_reports
from stockwatt.reports.standard import (
    capacity_utilization_summary,
    inventory_health_scorecard,
    monthly_shipment_trend,
    production_shipment_gap,
    quarterly_growth_by_product,
    quarterly_shipments_vs_target,
    reorder_frequency,
    top_shipment_days,
    weekday_weekend_pattern,
)

__all__ = [
    "capacity_utilization_summary",
    "inventory_health_scorecard",
    "monthly_shipment_trend",
    "production_shipment_gap",
    "quarterly_growth_by_product",
    "quarterly_shipments_vs_target",
    "reorder_frequency",
    "run_analytical_reports",
    "top_shipment_days",
    "weekday_weekend_pattern",
]
