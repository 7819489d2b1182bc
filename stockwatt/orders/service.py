"""Service-level metrics: on-time fill rate and stock coverage of upcoming orders.

The as-of date is the UTC date of the latest scanner event.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions.arithmetic import percent
from stockwatt.functions.energy import units_to_kwh, kwh_to_usd
from stockwatt.functions.periods import DAYS_PER_WEEK, quarter_label, utc_date
from stockwatt.operators.latest import global_aggregate
from stockwatt.operators.totals import with_product
from stockwatt.orders.matching import (
    ORDER_PRODUCT_KEYS,
    get_order_shipments,
    get_promised_lines,
    allocate_by_priority,
)
from stockwatt.sources.schemas import PAIR_KEYS
from stockwatt.sources.tables import Source, read_table
from stockwatt.stock.ledger import stock_rollforward_continuous


def order_fill_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of units shipped by their promised date, per site, product and quarter.

    Only lines due by the as-of date count. Excess shipments to one order never fill another.
    """
    movements = read_table(spark, source, "stock_movements")
    lines = get_promised_lines(
        read_table(spark, source, "customer_orders").drop("ordered_at")
    )
    due_lines = lines.filter(F.col("promised_date") <= _latest_movement_date(movements))
    daily_shipments = (
        get_order_shipments(movements)
        .groupBy(*ORDER_PRODUCT_KEYS, F.col("day").alias("promised_date"))
        .agg(F.sum("units").alias("supply"))
    )
    return (
        allocate_by_priority(
            due_lines, daily_shipments, ORDER_PRODUCT_KEYS, "ordered_units"
        )
        .groupBy(*PAIR_KEYS, quarter_label("promised_date"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("served") == F.col("ordered_units")).alias("full_lines"),
            F.sum("ordered_units").alias("ordered_units"),
            F.sum("served").alias("on_time_units"),
        )
        .withColumn("fill_rate_pct", percent("on_time_units", "ordered_units"))
    )


def next_week_order_cover(
    spark: SparkSession,
    source: Source,
    *,
    days: int = DAYS_PER_WEEK,
    usd_per_kwh: Decimal = policy.BLENDED_USD_PER_KWH,
) -> DataFrame:
    """Compute site stock coverage for each open line that is overdue or due within ``days``.

    Shipments to date are allocated to an order's lines by priority. The site's stock of the product
    is then allocated to the remaining open units in the same order, so no unit is counted twice.
    """
    movements = read_table(spark, source, "stock_movements")
    lines = get_promised_lines(
        read_table(spark, source, "customer_orders").drop("ordered_at")
    )
    due_lines = lines.filter(
        F.col("promised_date") <= F.date_add(_latest_movement_date(movements), days)
    )
    shipment_totals = (
        get_order_shipments(movements)
        .groupBy(*ORDER_PRODUCT_KEYS)
        .agg(F.sum("units").alias("supply"))
    )
    line_columns = ("order_line_id", "order_id", *PAIR_KEYS, "promised_date")
    open_lines = (
        allocate_by_priority(
            due_lines, shipment_totals, ORDER_PRODUCT_KEYS, "ordered_units"
        )
        .select(
            *line_columns,
            (F.col("ordered_units") - F.col("served")).alias("open_units"),
        )
        .filter(F.col("open_units") > 0)
    )
    latest_stock = F.max_by("stock_after", F.struct("moved_at", "movement_id")).alias(
        "supply"
    )
    stock = (
        stock_rollforward_continuous(spark, source)
        .groupBy(*PAIR_KEYS)
        .agg(latest_stock)
    )
    allocations = allocate_by_priority(open_lines, stock, PAIR_KEYS, "open_units")
    shortfall = F.col("open_units") - F.col("served")
    return with_product(allocations, source, "capacity_kwh", how="left").select(
        *line_columns,
        "open_units",
        F.col("served").alias("covered_units"),
        shortfall.alias("short_units"),
        kwh_to_usd(units_to_kwh(shortfall), usd_per_kwh).alias("short_usd"),
    )


def _latest_movement_date(movements: DataFrame) -> Column:
    return global_aggregate(movements, utc_date(F.max("moved_at")))
