"""Streaming reconciliation of orders and shipments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import total
from stockwatt.functions.periods import utc_date
from stockwatt.operators.history import insert_new_events
from stockwatt.orders.matching import (
    ORDER_PRODUCT_KEYS,
    is_order_shipment,
    is_valid_order_line,
)
from stockwatt.sources.journal import Journal
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, read_stream
from stockwatt.streaming.runner import with_batch_cache, run_stream


def _aggregate_order_status(rows: DataFrame) -> DataFrame:
    ordered = F.col("ordered_units")
    shipped = F.col("shipped_units")
    status = (
        F.when(ordered == 0, "unordered")
        .when(shipped <= 0, "open")
        .when(shipped < ordered, "partial")
        .when(shipped == ordered, "complete")
        .otherwise("over")
    )
    totals = rows.groupBy(*ORDER_PRODUCT_KEYS).agg(
        *(total(name).alias(name) for name in ("ordered_units", "shipped_units")),
        *(F.max(name).alias(name) for name in ("last_promised_date", "last_moved_at")),
    )
    return totals.withColumn("status", status)


ORDER_STATUS = Journal(Table("order_status"), _aggregate_order_status)
PROCESSED_ORDER_EVENTS = Table("counted_order_events", "event_date", "month")


def stream_order_status(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Maintain and return ordered units, shipped units and ``status`` per order and product.

    The streams are unioned and aggregated rather than joined, so executors hold no join state and
    a shipment counts no matter when it arrives relative to its order. Events are deduplicated.
    """

    def process_batch(store: Store, events: DataFrame) -> None:
        new_events = insert_new_events(
            store, PROCESSED_ORDER_EVENTS, events.distinct(), ["is_line", "event_id"]
        )
        ORDER_STATUS.upsert(store, new_events)

    order_lines = read_stream(spark, source, "customer_orders").filter(
        is_valid_order_line()
    )
    shipments = read_stream(spark, source, "stock_movements").filter(
        is_order_shipment()
    )
    order_events = order_lines.select(
        *ORDER_PRODUCT_KEYS,
        F.lit(True).alias("is_line"),
        F.col("order_line_id").alias("event_id"),
        utc_date("ordered_at").alias("event_date"),
        "ordered_units",
        F.col("promised_date").alias("last_promised_date"),
    )
    shipment_events = shipments.select(
        *ORDER_PRODUCT_KEYS,
        F.lit(False).alias("is_line"),
        F.col("movement_id").alias("event_id"),
        utc_date("moved_at").alias("event_date"),
        F.col("units").alias("shipped_units"),
        F.col("moved_at").alias("last_moved_at"),
    )
    stream = order_events.unionByName(shipment_events, allowMissingColumns=True)
    return ORDER_STATUS.read(
        run_stream("order_status", stream, output, with_batch_cache(process_batch))
    )
