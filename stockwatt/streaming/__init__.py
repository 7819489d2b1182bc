"""Streaming jobs that update stored tables with exactly-once semantics across restarts."""

from stockwatt.streaming.alerts import stream_low_stock_alerts
from stockwatt.streaming.movements import stream_daily_flows, stream_trailing_demand
from stockwatt.streaming.orders import stream_order_status
from stockwatt.streaming.reports import (
    stream_latest_stock,
    stream_report_ingest,
    stream_target_progress,
)

__all__ = [
    "stream_daily_flows",
    "stream_latest_stock",
    "stream_low_stock_alerts",
    "stream_order_status",
    "stream_report_ingest",
    "stream_target_progress",
    "stream_trailing_demand",
]
