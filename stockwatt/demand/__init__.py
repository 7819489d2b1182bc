"""Exact and approximate analyses of historical shipment patterns."""

from stockwatt.demand.estimates import (
    approx_distinct_orders,
    approx_utilization_percentiles,
    sampled_quarter_energy,
)
from stockwatt.demand.patterns import (
    product_volume_classes,
    shipment_trend_fit,
    unusual_shipment_days,
    weekend_holiday_effect,
    weekly_freight_tonnage,
)

__all__ = [
    "approx_distinct_orders",
    "approx_utilization_percentiles",
    "product_volume_classes",
    "sampled_quarter_energy",
    "shipment_trend_fit",
    "unusual_shipment_days",
    "weekend_holiday_effect",
    "weekly_freight_tonnage",
]
