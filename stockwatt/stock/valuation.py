"""Inventory valuation. Stock is semi-additive: sum it over products and warehouses, never dates."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions.arithmetic import total
from stockwatt.functions.energy import units_to_kwh, kwh_to_usd
from stockwatt.functions.periods import utc_date
from stockwatt.operators.joins import join_large_lookup
from stockwatt.operators.latest import (
    deduplicate_reports,
    get_max_stock_date,
    get_latest_rows,
    global_aggregate,
    pair_window,
)
from stockwatt.operators.movements import flow_total, get_valid_movements
from stockwatt.operators.ordered import unbounded_frame, cumulative_frame
from stockwatt.operators.totals import read_reports_or_summary, with_product, with_site
from stockwatt.sources.schemas import PAIR_KEYS
from stockwatt.sources.tables import Source, read_table

# Minimum age in days for each age band, in ascending order.
AGE_BANDS = {"0-7": 0, "8-30": 8, "31-90": 31, "91+": 91}


def inventory_value_latest(
    spark: SparkSession,
    source: Source,
    *,
    usd_per_kwh: Decimal = policy.BLENDED_USD_PER_KWH,
) -> DataFrame:
    """Return each warehouse's inventory value in USD as of the latest reported date.

    Only that date's reports are used; warehouses without a report on that date are excluded.
    """
    latest_date = get_max_stock_date(read_reports_or_summary(spark, source))
    latest_reports = read_table(spark, source, "daily_inventory").filter(
        F.col("stock_date") == latest_date
    )
    warehouse_totals = (
        with_product(
            deduplicate_reports(latest_reports, "closing_stock"), source, "capacity_kwh"
        )
        .groupBy("warehouse_id", F.col("stock_date").alias("as_of"))
        .agg(
            total("closing_stock").alias("stock_units"),
            total(units_to_kwh("closing_stock")).alias("kwh"),
        )
    )
    return with_site(warehouse_totals, source, "warehouse_name").select(
        "warehouse_id",
        "warehouse_name",
        "as_of",
        "stock_units",
        F.col("kwh").cast("double").alias("stock_kwh"),
        kwh_to_usd("kwh", usd_per_kwh).alias("value_usd"),
    )


def month_end_value_at_product_cost(
    spark: SparkSession,
    source: Source,
    *,
    usd_per_kwh: Decimal = policy.BLENDED_USD_PER_KWH,
) -> DataFrame:
    """Value each warehouse's month-end stock at the product costs effective on that date.

    Products with no effective cost fall back to the blended ``usd_per_kwh`` and are counted in
    ``uncosted_products``. The total value at the blended rate is included for comparison.
    """
    stock = compute_month_end_stock(spark, source)
    cost = F.coalesce("cost", F.lit(usd_per_kwh))
    return stock.groupBy("warehouse_id", "month_end").agg(
        F.sum("stock_kwh").cast("double").alias("stock_kwh"),
        F.sum(F.col("stock_kwh") * cost).cast("double").alias("value_usd"),
        kwh_to_usd(F.sum("stock_kwh"), usd_per_kwh).alias("blended_value_usd"),
        F.count_if(F.col("cost").isNull()).alias("uncosted_products"),
    )


def stock_value_bridge(
    spark: SparkSession,
    source: Source,
    *,
    usd_per_kwh: Decimal = policy.BLENDED_USD_PER_KWH,
) -> DataFrame:
    """Break down the month-over-month change in each warehouse's inventory value.

    ``opening_usd`` and ``closing_usd`` are warehouse totals. For products reported at both month
    ends, ``volume_usd`` is the stock change at the previous cost and ``cost_usd`` is the cost
    change applied to the current stock. Products reported at only one go to ``entered_usd`` or,
    negated, ``left_usd``, so a missing report is not mistaken for zero stock. These four components
    reconcile opening to closing. The bridge ends at the last reported month end.
    """
    valuation = F.struct(
        "stock_kwh", F.coalesce("cost", F.lit(usd_per_kwh)).alias("cost")
    )
    month_ends = F.array("month_end", F.last_day(F.date_add("month_end", 1)))
    latest_date = global_aggregate(
        read_table(spark, source, "daily_inventory"), F.max("stock_date")
    )
    monthly_valuations = (
        compute_month_end_stock(spark, source)
        .withColumn("valued", valuation)
        .select(
            *PAIR_KEYS, "valued", F.posexplode(month_ends).alias("age", "month_end")
        )
        .filter(F.col("month_end") <= latest_date)
        .groupBy(*PAIR_KEYS, "month_end")
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("valued"))).alias("new"),
            F.max(F.when(F.col("age") == 1, F.col("valued"))).alias("old"),
        )
    )
    current, previous = F.col("new"), F.col("old")
    opening = previous.stock_kwh * previous.cost
    closing = current.stock_kwh * current.cost
    components = {
        "opening_usd": opening,
        "entered_usd": F.when(previous.isNull(), closing),
        "left_usd": F.when(current.isNull(), -opening),
        "volume_usd": (current.stock_kwh - previous.stock_kwh) * previous.cost,
        "cost_usd": current.stock_kwh * (current.cost - previous.cost),
        "closing_usd": closing,
    }
    return monthly_valuations.groupBy("warehouse_id", "month_end").agg(
        F.count("*").alias("product_count"),
        *(
            total(amount).cast("double").alias(name)
            for name, amount in components.items()
        ),
    )


def idle_stock(
    spark: SparkSession,
    source: Source,
    *,
    min_days: int = 30,
    usd_per_kwh: Decimal = policy.BLENDED_USD_PER_KWH,
) -> DataFrame:
    """Find periods of at least ``min_days`` in which a pair held stock but shipped nothing.

    A day is idle if its latest report shows stock and no shipments. Days with no report, or with
    either value null, do not count toward ``idle_days``. An idle period ends at a shipment, a day
    without stock, or a stock decrease across such a gap. Its minimum stock is the quantity that
    never moved, and ``value_usd`` is the value of that quantity.
    """
    reports = read_table(spark, source, "daily_inventory")
    day = F.col("stock_date")
    stock = F.col("closing_stock")
    running_window = cumulative_frame(pair_window())
    is_idle = (F.col("units_shipped") <= 0) & (stock > 0)
    is_after_gap = F.datediff(day, F.lag(day).over(pair_window())) > 1
    idle_periods = (
        deduplicate_reports(reports, "units_shipped", "closing_stock")
        .withColumn("busy_days", F.count_if(~is_idle).over(running_window))
        .filter(is_idle)
        .withColumn(
            "fell_unseen", is_after_gap & (stock < F.lag(stock).over(pair_window()))
        )
        .withColumn("unseen_falls", F.count_if("fell_unseen").over(running_window))
        .groupBy(*PAIR_KEYS, "busy_days", "unseen_falls")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            F.count("*").cast("int").alias("idle_days"),
            F.min(stock).alias("idle_units"),
        )
        .filter(F.col("idle_days") >= min_days)
    )
    return with_product(idle_periods, source, "capacity_kwh", how="left").select(
        *PAIR_KEYS,
        "start_date",
        "end_date",
        "idle_days",
        "idle_units",
        kwh_to_usd(units_to_kwh("idle_units"), usd_per_kwh).alias("value_usd"),
    )


def compute_month_end_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pair's ``stock_kwh`` and effective ``cost`` at every ``month_end``."""
    reports = read_table(spark, source, "daily_inventory")
    month_end_reports = deduplicate_reports(
        reports.filter(F.col("stock_date") == F.last_day("stock_date")), "closing_stock"
    )
    stock = (
        with_product(month_end_reports, source, "capacity_kwh")
        .withColumnRenamed("stock_date", "month_end")
        .select(
            *PAIR_KEYS, "month_end", units_to_kwh("closing_stock").alias("stock_kwh")
        )
        .dropna(subset="stock_kwh")
    )
    cost_histories = _collect_cost_histories(read_table(spark, source, "product_costs"))
    effective_cost = F.array_max(
        F.filter("history", lambda entry: entry["since"] <= F.col("month_end"))
    )
    stock_with_costs = join_large_lookup(stock, cost_histories, "product_id", "left")
    return stock_with_costs.select(
        *stock.columns, effective_cost["usd_per_kwh"].alias("cost")
    )


def stock_age_profile(
    spark: SparkSession,
    source: Source,
    *,
    usd_per_kwh: Decimal = policy.BLENDED_USD_PER_KWH,
) -> DataFrame:
    """Return on-hand units and their value by age band, assuming FIFO shipments.

    Age is measured as of the latest scanner event's date. Shipments consume the oldest bands first,
    so events only need to be aggregated per band, not sorted.
    """
    movements = read_table(spark, source, "stock_movements")
    age = F.datediff(
        global_aggregate(movements, utc_date(F.max("moved_at"))), "flow_date"
    )
    band_index = sum(
        (F.col("age") >= min_age).cast("int") for min_age in AGE_BANDS.values()
    )
    fifo_window = Window.partitionBy(*PAIR_KEYS).orderBy(F.desc("band"))
    cumulative_produced = F.sum("units_produced").over(cumulative_frame(fifo_window))
    unshipped = cumulative_produced - F.sum("units_shipped").over(
        unbounded_frame(fifo_window)
    )
    stock_by_band = (
        get_valid_movements(
            movements.filter(F.col("units") > 0), ("produced", "shipped")
        )
        .withColumn("age", age)
        .groupBy(*PAIR_KEYS, band_index.alias("band"))
        .agg(flow_total("produced"), flow_total("shipped"))
        .select(
            *PAIR_KEYS,
            "band",
            F.least("units_produced", unshipped).alias("remaining_units"),
        )
        .filter(F.col("remaining_units") > 0)
    )
    return with_product(stock_by_band, source, "capacity_kwh", how="left").select(
        *PAIR_KEYS,
        F.element_at(F.lit(list(AGE_BANDS)), F.col("band")).alias("age_band"),
        "remaining_units",
        kwh_to_usd(units_to_kwh("remaining_units"), usd_per_kwh).alias("value_usd"),
    )


def _collect_cost_histories(costs: DataFrame) -> DataFrame:
    """Collect each product's costs into an array, keeping only the latest entry per month."""
    valid_costs = costs.dropna(subset="usd_per_kwh").withColumn(
        "since", F.last_day("valid_from")
    )
    monthly_costs = get_latest_rows(
        valid_costs, ["product_id", "since"], ["valid_from", "cost_id"]
    )
    history = F.collect_list(F.struct("since", "usd_per_kwh"))
    return monthly_costs.groupBy("product_id").agg(history.alias("history"))
