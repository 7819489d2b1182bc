"""Customer orders compared with shipments and stock: on-time fulfilment and open backlog."""

from stockwatt.orders.backlog import order_backlog_by_month
from stockwatt.orders.service import next_week_order_cover, order_fill_rate

__all__ = ["next_week_order_cover", "order_backlog_by_month", "order_fill_rate"]
