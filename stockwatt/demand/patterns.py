"""Shipment patterns: weekly tonnage, calendar effects, outliers, trends and ABC classification."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import clamp_min, percent, safe_divide
from stockwatt.functions.energy import kwh_to_gwh, units_to_kwh
from stockwatt.functions.periods import (
    is_weekend,
    iso_year,
    quarter_label,
    quarter_start,
)
from stockwatt.operators.joins import join_lookup, with_group_aggregates
from stockwatt.operators.latest import deduplicate_reports
from stockwatt.operators.ordered import with_running_sums
from stockwatt.operators.totals import aggregate_reports, with_product, with_site
from stockwatt.sources.schemas import PAIR_KEYS, PAIR_DAY_KEYS
from stockwatt.sources.tables import Source, read_table

EPSILON = 1e-9
CLASS_A_PCT = 80
CLASS_B_PCT = 95


def get_daily_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest ``units_shipped`` per warehouse, product and day, then drop nulls."""
    reports = read_table(spark, source, "daily_inventory")
    return deduplicate_reports(reports, "units_shipped").dropna(subset="units_shipped")


def weekly_freight_tonnage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute tons shipped per site and ISO week, with the peak day for truck capacity planning."""
    shipments = _get_reported_shipments(spark, source)
    daily_tonnage = (
        with_product(
            shipments.filter(F.col("units_shipped") > 0), source, "unit_weight_tons"
        )
        .filter(F.col("unit_weight_tons").isNotNull())
        .groupBy("warehouse_id", "stock_date")
        .agg(F.sum(F.col("units_shipped") * F.col("unit_weight_tons")).alias("tons"))
    )
    week_start = F.date_sub("stock_date", F.weekday("stock_date"))
    peak_sort_key = F.struct((-F.col("tons")).alias("minus_tons"), "stock_date")
    return (
        daily_tonnage.groupBy("warehouse_id", week_start.alias("week_start"))
        .agg(F.sum("tons").alias("tons"), F.min(peak_sort_key).alias("peak"))
        .select(
            "warehouse_id",
            "week_start",
            iso_year("week_start"),
            F.weekofyear("week_start").alias("iso_week"),
            F.col("tons").cast("double"),
            F.col("peak.stock_date").alias("peak_day"),
            (-F.col("peak.minus_tons")).cast("double").alias("peak_day_tons"),
        )
    )


def weekend_holiday_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compare a site's mean shipments on workdays, weekends and its country's holidays.

    A holiday on a weekend counts as a holiday. ``effect_ratio`` is relative to the site's workdays.
    """
    shipments = _get_reported_shipments(spark, source).drop("product_id")
    holidays = (
        read_table(
            spark,
            source,
            "holidays",
            "country",
            F.col("holiday_date").alias("stock_date"),
        )
        .distinct()
        .withColumn("is_holiday", F.lit(True))
    )
    day_type = (
        F.when(F.col("is_holiday"), "holiday")
        .when(is_weekend("stock_date"), "weekend")
        .otherwise("workday")
    )
    workday_avg = F.max(F.when(F.col("day_type") == "workday", F.col("avg_shipped")))
    effect_ratio = safe_divide(
        "avg_shipped", workday_avg.over(Window.partitionBy("warehouse_id"))
    )
    return (
        join_lookup(
            with_site(shipments, source, "country"),
            holidays,
            ["country", "stock_date"],
            "left",
        )
        .groupBy("warehouse_id", day_type.alias("day_type"))
        .agg(
            F.count("*").alias("report_count"),
            F.avg("units_shipped").alias("avg_shipped"),
        )
        .withColumn("effect_ratio", effect_ratio)
    )


def unusual_shipment_days(
    spark: SparkSession, source: Source, *, min_peers: int = 8, min_score: float = 6.0
) -> DataFrame:
    """Detect shipment spikes for each warehouse-product pair, relative to its weekday baseline.

    The score is the number of median absolute deviations (MAD) above the median of the pair's
    shipping days on the same weekday. Using medians keeps earlier spikes from masking later ones.
    Each peer group has at most one observation per week.
    """
    weekday_window = Window.partitionBy(*PAIR_KEYS, "weekday")
    deviation = F.col("units_shipped") - F.col("usual_units")
    return (
        get_daily_shipments(spark, source)
        .filter(F.col("units_shipped") > 0)
        .withColumn("weekday", F.weekday("stock_date"))
        .withColumn("usual_units", F.median("units_shipped").over(weekday_window))
        .withColumn("peers", F.count("*").over(weekday_window))
        .filter(F.col("peers") >= min_peers)
        .withColumn("usual_deviation", F.median(F.abs(deviation)).over(weekday_window))
        .withColumn("score", deviation / clamp_min("usual_deviation", 1))
        .filter(F.col("score") > min_score)
        .select(
            *PAIR_DAY_KEYS, "units_shipped", "usual_units", "usual_deviation", "score"
        )
    )


def shipment_trend_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear trend, in units per day, to each warehouse-product pair's shipments.

    The least-squares sums are exact integers, so the fit is independent of row order and a constant
    series is detected exactly; its ``r_squared`` is null. Missing days are not filled.
    """
    day = F.unix_date("stock_date").cast("bigint")
    units = F.col("units_shipped").cast("bigint")
    squared_units = (units * units).cast("decimal(19,0)")
    regression_stats = (
        get_daily_shipments(spark, source)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("observations"),
            F.min("stock_date").alias("first_date"),
            F.avg(units).alias("mean_units"),
            safe_divide(F.sum(day) - F.min(day) * F.count("*"), F.count("*")).alias(
                "mean_day"
            ),
            _comoment(day, day, F.sum(day * day)).alias("day_spread"),
            _comoment(day, units, F.sum(day * units)).alias("joint_spread"),
            _comoment(units, units, F.sum(squared_units)).alias("unit_spread"),
        )
        .filter(F.col("observations") >= 2)
    )
    slope = safe_divide("joint_spread", "day_spread")
    return regression_stats.select(
        *PAIR_KEYS,
        "observations",
        "first_date",
        _zero_if_negligible(slope).alias("slope_per_day"),
        _zero_if_negligible(F.col("mean_units") - slope * F.col("mean_day")).alias(
            "start_level"
        ),
        _zero_if_negligible(slope * safe_divide("joint_spread", "unit_spread")).alias(
            "r_squared"
        ),
    )


def product_volume_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Assign quarterly ABC classes to products by shipped energy, to prioritize inventory.

    In descending order, products are class A until the cumulative share of the quarter's energy
    reaches 80%, then B until it reaches 95%. Products without positive net energy are excluded.
    """
    reports = read_table(spark, source, "daily_inventory")
    product_totals = aggregate_reports(
        reports, "product_id", quarter_start("stock_date")
    )
    volumes = (
        with_product(product_totals, source, "capacity_kwh")
        .select(
            "quarter_start", "product_id", units_to_kwh("units_shipped").alias("kwh")
        )
        .filter(F.col("kwh") > 0)
    )
    cumulative = with_running_sums(
        volumes, ["quarter_start"], [F.desc("kwh"), "product_id"], covered="kwh"
    )
    with_totals = with_group_aggregates(
        cumulative, ["quarter_start"], "product_id", all_kwh=F.sum("kwh")
    )
    preceding_kwh = F.col("covered") - F.col("kwh")
    volume_class = (
        F.when(preceding_kwh * 100 < F.col("all_kwh") * CLASS_A_PCT, "A")
        .when(preceding_kwh * 100 < F.col("all_kwh") * CLASS_B_PCT, "B")
        .otherwise("C")
    )
    return with_totals.select(
        quarter_label(),
        "product_id",
        kwh_to_gwh("kwh").alias("shipped_gwh"),
        percent("covered", "all_kwh").alias("cumulative_pct"),
        volume_class.alias("volume_class"),
    )


def _get_reported_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Return reports with non-null shipments, keeping ``report_id`` to salt duplicate join keys."""
    reports = read_table(
        spark, source, "daily_inventory", "report_id", *PAIR_DAY_KEYS, "units_shipped"
    )
    return reports.filter(F.col("units_shipped").isNotNull())


def _comoment(x: Column, y: Column, sum_of_products: Column) -> Column:
    """Compute the exact covariance of two integer columns, scaled by the squared row count."""
    decimal_type = "decimal(38,0)"
    return F.count("*") * sum_of_products.cast(decimal_type) - F.sum(x).cast(
        decimal_type
    ) * F.sum(y)


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)
