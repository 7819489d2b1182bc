"""Models for forecasting, reorder risk and demand clustering."""

from stockwatt.models.clusters import demand_pattern_clusters
from stockwatt.models.forecasts import forecast_daily_shipments, forecast_quarter_energy
from stockwatt.models.reorder_risk import reorder_risk_model

__all__ = [
    "demand_pattern_clusters",
    "forecast_daily_shipments",
    "forecast_quarter_energy",
    "reorder_risk_model",
]
