"""Stock ledgers, safety stock, alerts and inventory valuation."""

from stockwatt.stock.alerts import (
    alert_episodes,
    alert_signal_audit,
    storage_utilization,
)
from stockwatt.stock.ledger import (
    dense_daily_flows,
    stock_rollforward_continuous,
    stock_rollforward_quarterly,
)
from stockwatt.stock.safety import (
    calibrate_alert_threshold,
    days_of_cover,
    quarterly_safety_stock,
    rolling_safety_stock,
    safety_policy_comparison,
)
from stockwatt.stock.valuation import (
    idle_stock,
    inventory_value_latest,
    month_end_value_at_product_cost,
    stock_age_profile,
    stock_value_bridge,
)

__all__ = [
    "alert_episodes",
    "alert_signal_audit",
    "calibrate_alert_threshold",
    "days_of_cover",
    "dense_daily_flows",
    "idle_stock",
    "inventory_value_latest",
    "month_end_value_at_product_cost",
    "quarterly_safety_stock",
    "rolling_safety_stock",
    "safety_policy_comparison",
    "stock_age_profile",
    "stock_rollforward_continuous",
    "stock_rollforward_quarterly",
    "stock_value_bridge",
    "storage_utilization",
]
