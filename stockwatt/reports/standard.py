"""The nine standard reports on the daily inventory.

They reflect the data as reported: records are not deduplicated, quarters use the label supplied by
the site, and sites or products with the same name are grouped together. Rounding is exact, half
away from zero. A sum or mean over no values is null. Rows are sorted for presentation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import rounded_percent, rounded_ratio
from stockwatt.functions.energy import KWH_PER_GWH, gwh_to_kwh, units_to_kwh
from stockwatt.functions.periods import (
    date_key,
    quarter_sort_key,
    is_weekend,
    month_name,
    month_start,
    quarter_label,
)
from stockwatt.operators.joins import join_lookup
from stockwatt.operators.latest import get_max_stock_date, global_aggregate
from stockwatt.operators.quarters import get_company_targets, quarter_lag_window
from stockwatt.operators.totals import (
    aggregate_reports,
    read_reports_or_summary,
    sum_by_keys,
    with_product,
    with_site,
)
from stockwatt.sources.schemas import PAIR_KEYS
from stockwatt.sources.tables import Source, read_table

SCORECARD_QUARTER = "Q1 2026"
SITE_QUARTER_KEYS = ("warehouse_name", "quarter_label")
UTILIZATION = "capacity_utilization_pct"


def quarterly_shipments_vs_target(spark: SparkSession, source: Source) -> DataFrame:
    """Return reported shipments as a percentage of each published quarterly total.

    Only quarters with both a total and a report for a known product are included. The percentage
    is computed from the unrounded energy.
    """
    reports = read_reports_or_summary(spark, source)
    by_product = aggregate_reports(reports, "quarter_label", "product_id")
    shipped = (
        with_product(by_product, source, "capacity_kwh")
        .groupBy("quarter_label")
        .agg(F.sum(units_to_kwh("units_shipped")).alias("shipped_kwh"))
    )
    targets = get_company_targets(read_table(spark, source, "quarterly_deployments"))
    shipped_vs_target = shipped.join(targets, "quarter_label").orderBy("quarter_start")
    return shipped_vs_target.select(
        "quarter_label",
        F.col("total_gwh").cast("double").alias("target_gwh"),
        rounded_ratio("shipped_kwh", KWH_PER_GWH, 2).cast("double").alias("actual_gwh"),
        rounded_percent("shipped_kwh", gwh_to_kwh("total_gwh")).alias("pct_achieved"),
    )


def monthly_shipment_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return total and mean shipments per site and month, including days with zero shipments."""
    by_site = (
        read_table(spark, source, "daily_inventory")
        .groupBy("warehouse_id", month_start("stock_date"))
        .agg(*_partial_mean_aggregates("units_shipped"))
    )
    return (
        with_site(by_site, source, "warehouse_name")
        .groupBy("month_start", "warehouse_name")
        .agg(
            F.sum("units_shipped").alias("total_shipped"),
            _mean("units_shipped", 1).alias("avg_daily_shipped"),
        )
        .select(
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
            month_name("month_start"),
            "warehouse_name",
            "total_shipped",
            "avg_daily_shipped",
        )
        .orderBy("year", "month", "warehouse_name")
    )


def capacity_utilization_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, maximum and minimum reported storage utilization per site and quarter."""
    by_site = (
        read_table(spark, source, "daily_inventory")
        .groupBy("warehouse_id", "quarter_label")
        .agg(
            *_partial_mean_aggregates(UTILIZATION),
            F.max(UTILIZATION).alias("peak"),
            F.min(UTILIZATION).alias("lowest"),
        )
    )
    return (
        with_site(by_site, source, "warehouse_name")
        .groupBy(*SITE_QUARTER_KEYS)
        .agg(
            _mean(UTILIZATION, 2).alias("avg_utilization"),
            F.max("peak").cast("double").alias("peak_utilization"),
            F.min("lowest").cast("double").alias("min_utilization"),
        )
        .transform(_sort_by_site_and_quarter)
    )


def reorder_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of reports flagged for reorder per site and quarter.

    ``total_days`` counts reports, so it exceeds ``calendar_days`` for a site with several
    products. Dates are aggregated into one bitmap per month, which gives an exact distinct count
    without shuffling a row per site and day.
    """
    day_bit = F.expr("shiftleft(1L, dayofmonth(stock_date))")
    by_site = (
        read_table(spark, source, "daily_inventory")
        .groupBy("warehouse_id", "quarter_label", month_start("stock_date"))
        .agg(
            F.count("*").alias("total_days"),
            F.bit_or(day_bit).alias("day_bits"),
            F.count_if("reorder_flag").alias("reorder_days"),
        )
    )
    by_month = (
        with_site(by_site, source, "warehouse_name")
        .groupBy(*SITE_QUARTER_KEYS, "month_start")
        .agg(
            F.sum("total_days").alias("total_days"),
            F.bit_count(F.bit_or("day_bits")).alias("calendar_days"),
            F.sum("reorder_days").alias("reorder_days"),
        )
    )
    counts = sum_by_keys(
        by_month, SITE_QUARTER_KEYS, ["total_days", "calendar_days", "reorder_days"]
    )
    rates = counts.withColumn(
        "reorder_pct", rounded_percent("reorder_days", "total_days")
    )
    return _sort_by_site_and_quarter(rates)


def production_shipment_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return production minus shipments per site and quarter, in units and percent of shipments."""
    reports = read_reports_or_summary(spark, source)
    by_site = aggregate_reports(reports, "warehouse_id", "quarter_label")
    return (
        with_site(by_site, source, "warehouse_name")
        .groupBy(*SITE_QUARTER_KEYS)
        .agg(
            F.sum("units_produced").alias("total_produced"),
            F.sum("units_shipped").alias("total_shipped"),
        )
        .withColumn("surplus", F.col("total_produced") - F.col("total_shipped"))
        .withColumn("surplus_pct", rounded_percent("surplus", "total_shipped"))
        .transform(_sort_by_site_and_quarter)
    )


def weekday_weekend_pattern(spark: SparkSession, source: Source) -> DataFrame:
    """Compare weekday and weekend mean shipments and production per site, on shipping days only."""
    by_site = (
        read_table(spark, source, "daily_inventory")
        .filter(F.col("units_shipped") > 0)
        .groupBy("warehouse_id", is_weekend("stock_date").alias("is_weekend"))
        .agg(*_partial_mean_aggregates("units_shipped", "units_produced"))
    )
    day_type = F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday")
    return (
        with_site(by_site, source, "warehouse_name")
        .groupBy("warehouse_name", day_type.alias("day_type"))
        .agg(
            _mean("units_shipped", 1).alias("avg_shipped"),
            _mean("units_produced", 1).alias("avg_produced"),
        )
        .orderBy("warehouse_name", "day_type")
    )


def top_shipment_days(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` reports by units shipped, for known sites and products.

    Ties are broken by lowest ``report_id``. The maxima of the top ``count`` site-product pairs give
    a lower bound on the result. That threshold is pushed down to the scan, so only the few
    candidate reports are read in full and joined.
    """
    shipping_days = read_table(spark, source, "daily_inventory").filter(
        F.col("units_shipped") > 0
    )
    shipping_summary = read_reports_or_summary(spark, source).filter(
        F.col("most_shipped") > 0
    )
    max_by_pair = shipping_summary.groupBy(*PAIR_KEYS).agg(
        F.max("most_shipped").alias("best")
    )
    matched_pairs = with_product(with_site(max_by_pair, source), source)
    top_pairs = matched_pairs.orderBy(F.desc("best")).limit(count)
    threshold = global_aggregate(
        top_pairs, F.when(F.count("*") == count, F.min("best")).otherwise(0)
    )
    measures = ("units_shipped", "closing_stock", UTILIZATION)
    candidates = shipping_days.filter(F.col("units_shipped") >= threshold).select(
        "report_id", *PAIR_KEYS, date_key("stock_date"), *measures
    )
    return (
        with_product(
            with_site(candidates, source, "warehouse_name"), source, "product_name"
        )
        .select("report_id", "date_key", "warehouse_name", "product_name", *measures)
        .orderBy(F.desc("units_shipped"), "report_id")
        .limit(count)
    )


def quarterly_growth_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quarter-over-quarter percentage change in units shipped per product.

    Only quarters with a published total are included. A product's first quarter, and any quarter
    after a gap, has no previous value and is omitted.
    """
    reports = read_reports_or_summary(spark, source)
    targets = get_company_targets(read_table(spark, source, "quarterly_deployments"))
    shipped = sum_by_keys(reports, ["product_id", "quarter_label"], ["units_shipped"])
    prev_quarter_window = quarter_lag_window(["product_id"])
    with_prev_quarter = (
        join_lookup(shipped, targets.drop("total_gwh"), "quarter_label")
        .select(
            "product_id",
            F.col("quarter_label").alias("current_quarter"),
            F.col("units_shipped").alias("current_shipped"),
            F.max("units_shipped").over(prev_quarter_window).alias("prev_shipped"),
            F.count("*").over(prev_quarter_window).alias("previous_quarters"),
        )
        .filter(F.col("previous_quarters") > 0)
    )
    growth = rounded_percent(
        F.col("current_shipped") - F.col("prev_shipped"), "prev_shipped"
    )
    growth_by_product = with_product(with_prev_quarter, source, "product_name").select(
        "product_id",
        "current_quarter",
        "product_name",
        "current_shipped",
        "prev_shipped",
        growth.alias("qoq_growth_pct"),
    )
    return growth_by_product.orderBy(
        quarter_sort_key("current_quarter"), "product_name", "product_id"
    )


def inventory_health_scorecard(
    spark: SparkSession, source: Source, *, quarter: str = SCORECARD_QUARTER
) -> DataFrame:
    """Summarize one quarter's stock, utilization, shipments and alerts per site and product.

    ``quarter`` is a label like ``Q3 2025``, or ``latest`` for the quarter of the latest stock date.
    """
    reports = read_table(spark, source, "daily_inventory")
    label = F.lit(quarter)
    if quarter == "latest":
        label = quarter_label(
            get_max_stock_date(read_reports_or_summary(spark, source))
        )
    by_pair = (
        reports.filter(F.col("quarter_label") == label)
        .groupBy(*PAIR_KEYS)
        .agg(
            *_partial_mean_aggregates("closing_stock", UTILIZATION, "units_shipped"),
            F.count_if("reorder_flag").alias("alert_rows"),
        )
    )
    return (
        with_product(
            with_site(by_pair, source, "warehouse_name"), source, "product_name"
        )
        .groupBy("warehouse_name", "product_name")
        .agg(
            _mean("closing_stock", 0).cast("bigint").alias("avg_stock"),
            _mean(UTILIZATION, 1).alias("avg_util_pct"),
            F.sum("alert_rows").alias("days_below_safety"),
            _mean("units_shipped", 1).alias("avg_daily_shipments"),
        )
        .orderBy("warehouse_name", "product_name")
    )


def _sort_by_site_and_quarter(rows: DataFrame) -> DataFrame:
    return rows.orderBy("warehouse_name", quarter_sort_key("quarter_label"))


def _partial_mean_aggregates(*columns: str) -> list[Column]:
    """Aggregate each column to a sum and a count, which, unlike a mean, can be merged later."""
    return [
        agg_expr
        for name in columns
        for agg_expr in (F.sum(name).alias(name), F.count(name).alias(f"{name}_count"))
    ]


def _mean(column: str, digits: int) -> Column:
    return rounded_ratio(F.sum(column), F.sum(f"{column}_count"), digits).cast("double")
