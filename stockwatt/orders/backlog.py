"""Month-end order backlog.

An order's open units change only in months with a new line or a shipment. Shipments are therefore
matched to lines for those months only, and each order emits dated deltas to its sites' backlog.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import null_to_zero
from stockwatt.functions.energy import kwh_to_gwh, units_to_kwh, total_kwh
from stockwatt.functions.periods import month_start, utc_date, year_month
from stockwatt.operators.joins import join_large_lookup
from stockwatt.operators.latest import global_aggregate
from stockwatt.operators.ordered import with_running_sums, cumulative_frame
from stockwatt.operators.totals import with_product
from stockwatt.orders.matching import (
    ORDER_PRODUCT_KEYS,
    PRIORITY_COLUMNS,
    get_order_shipments,
    get_promised_lines,
    allocated_units,
)
from stockwatt.session import materialize_as_table
from stockwatt.sources.tables import Source, read_table

METRICS = ("booked", "backlog", "overdue")


def order_backlog_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute booked, served, backlog and overdue GWh per site and month.

    Each site has a row for every month from its first order line through the latest order overall.
    Low bookings indicate weak demand; a growing overdue backlog indicates unfulfilled orders.
    """
    orders = read_table(spark, source, "customer_orders")
    order_month = month_start(utc_date("ordered_at")).alias("ordered_in")
    lines_with_capacity = with_product(
        get_promised_lines(orders), source, "capacity_kwh"
    )
    lines = materialize_as_table(
        lines_with_capacity.dropna(subset="capacity_kwh")
        .select("*", order_month)
        .drop("ordered_at")
    )
    intervals = _build_open_intervals(
        lines, get_order_shipments(read_table(spark, source, "stock_movements"))
    )

    last_month = global_aggregate(orders, month_start(utc_date(F.max("ordered_at"))))
    site_window = Window.partitionBy("warehouse_id").orderBy("month")
    fill_end_month = F.coalesce(
        F.add_months(F.lead("month").over(site_window), -1), "last_month"
    )
    monthly_balances = (
        _aggregate_monthly_changes(intervals)
        .withColumn("last_month", last_month)
        .filter(F.col("month") <= F.col("last_month"))
        .withColumns(
            {
                f"{metric}_kwh": F.sum(metric).over(cumulative_frame(site_window))
                for metric in METRICS
            }
        )
        .withColumn("through", fill_end_month)
        .withColumn(
            "month_start", F.expr("explode(sequence(month, through, INTERVAL 1 MONTH))")
        )
    )

    def monthly_flow_gwh(kwh: Column) -> Column:
        return kwh_to_gwh(
            null_to_zero(F.when(F.col("month_start") == F.col("month"), kwh))
        )

    return monthly_balances.select(
        "warehouse_id",
        year_month(),
        monthly_flow_gwh(F.col("booked")).alias("booked_gwh"),
        monthly_flow_gwh(F.col("booked") - F.col("backlog")).alias("served_gwh"),
        kwh_to_gwh("backlog_kwh").alias("backlog_gwh"),
        kwh_to_gwh("overdue_kwh").alias("overdue_gwh"),
    )


def _build_open_intervals(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each line's ``open_units`` per half-open month interval ``[since, until)``."""
    order_window = Window.partitionBy(*ORDER_PRODUCT_KEYS).orderBy("since")
    shipment_events = shipments.select(
        *ORDER_PRODUCT_KEYS, month_start("day").alias("since"), "units"
    )
    order_events = lines.select(*ORDER_PRODUCT_KEYS, F.col("ordered_in").alias("since"))
    event_months = (
        shipment_events.unionByName(order_events, allowMissingColumns=True)
        .groupBy(*ORDER_PRODUCT_KEYS, "since")
        .agg(F.sum("units").alias("units"))
        .withColumn("shipped", F.sum("units").over(cumulative_frame(order_window)))
        .withColumn("until", F.lead("since").over(order_window))
    )
    intervals = join_large_lookup(lines, event_months, ORDER_PRODUCT_KEYS).filter(
        "since >= ordered_in"
    )
    running_totals = with_running_sums(
        intervals,
        [*ORDER_PRODUCT_KEYS, "since"],
        PRIORITY_COLUMNS,
        queued="ordered_units",
    )
    fulfilled_units = allocated_units("shipped", "ordered_units", "queued")
    return running_totals.withColumn(
        "open_units", F.col("ordered_units") - fulfilled_units
    )


def _aggregate_monthly_changes(intervals: DataFrame) -> DataFrame:
    """Sum booked kWh and the backlog and overdue deltas per site and ``month``."""
    since = F.col("since")
    until = F.col("until")
    open_kwh = units_to_kwh("open_units")
    overdue_from = F.least(F.greatest(since, month_start("promised_date")), until)
    booked_kwh = F.when(since == F.col("ordered_in"), units_to_kwh("ordered_units"))
    deltas = [
        ("booked", since, booked_kwh),
        ("backlog", since, open_kwh),
        ("backlog", until, -open_kwh),
        ("overdue", overdue_from, open_kwh),
        ("overdue", until, -open_kwh),
    ]
    delta_structs = (
        F.struct(
            F.lit(metric).alias("figure"), month.alias("month"), delta.alias("kwh")
        )
        for metric, month, delta in deltas
    )
    return (
        intervals.select("warehouse_id", F.inline(F.array(*delta_structs)))
        .withColumns(
            {
                metric: F.when(F.col("figure") == metric, F.col("kwh"))
                for metric in METRICS
            }
        )
        .groupBy("warehouse_id", "month")
        .agg(*map(total_kwh, METRICS))
    )
