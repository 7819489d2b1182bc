"""Safety stock levels, shortfall frequency and policy comparison.

Duplicate reports for a day are resolved by keeping the latest.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions.arithmetic import (
    clamp_min,
    percent,
    divide_truncated,
    safe_divide,
    total,
    multiply_truncated,
)
from stockwatt.functions.periods import count_quarter_days, quarter_label, quarter_start
from stockwatt.functions.stock_levels import stock_for_cover_days
from stockwatt.operators.latest import deduplicate_reports, last_non_null, pair_window
from stockwatt.operators.ordered import unbounded_frame, cumulative_frame
from stockwatt.operators.quarters import quarter_cover, with_quarter_demand
from stockwatt.operators.rollforward import floored_stock
from stockwatt.sources.schemas import PAIR_KEYS, PAIR_DAY_KEYS, PAIR_QUARTER_KEYS
from stockwatt.sources.tables import Source, read_table
from stockwatt.stock.ledger import compute_quarter_balances

STEPS_PER_DAY = 10


def quarterly_safety_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Compute policy stock levels per pair and quarter, and count the days below safety stock.

    Demand is averaged over all calendar days of the quarter, reported or not. A pair with no demand
    has a safety stock of 0, so zero stock does not trigger an alert.
    """
    is_low_stock = F.col("closing_stock") < quarter_cover(policy.SAFETY_COVER_DAYS)
    return (
        with_quarter_demand(_read_daily_stock(spark, source))
        .groupBy(*PAIR_QUARTER_KEYS, "quarter_days", "quarter_shipped")
        .agg(
            F.count_if(is_low_stock).alias("alert_days"),
            F.min(F.when(is_low_stock, F.col("stock_date"))).alias("first_alert"),
        )
        .select(
            *PAIR_KEYS,
            quarter_label(),
            "quarter_days",
            F.col("quarter_shipped").alias("shipped"),
            quarter_cover(policy.SAFETY_COVER_DAYS).alias("safety_stock"),
            quarter_cover(policy.OPENING_COVER_DAYS).alias("opening_stock"),
            "alert_days",
            "first_alert",
        )
    )


def rolling_safety_stock(
    spark: SparkSession, source: Source, *, days: int = 28
) -> DataFrame:
    """Compute safety stock for each reported day from demand over a trailing window of ``days``.

    Days without shipment data are excluded from the average rather than treated as zero demand.
    """
    window = pair_window(F.unix_date("stock_date")).rangeBetween(
        1 - days, Window.currentRow
    )
    safety_stock = stock_for_cover_days(
        "recent_shipped", "days_observed", policy.SAFETY_COVER_DAYS
    )
    return (
        _read_daily_stock(spark, source)
        .select(
            *PAIR_DAY_KEYS,
            "closing_stock",
            F.count("units_shipped").over(window).cast("int").alias("days_observed"),
            F.sum(F.coalesce("units_shipped", F.lit(0)))
            .over(window)
            .alias("recent_shipped"),
        )
        .withColumn("safety_stock", safety_stock)
        .withColumn("below_safety", F.col("closing_stock") < F.col("safety_stock"))
    )


def days_of_cover(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each pair's quarterly inventory turns and days of cover for its last known stock."""
    quarterly_stats = (
        _read_daily_stock(spark, source)
        .groupBy(*PAIR_KEYS, quarter_start("stock_date"))
        .agg(
            last_non_null("closing_stock", "stock_date")
            .cast("bigint")
            .alias("end_stock"),
            F.avg("closing_stock").alias("avg_stock"),
            total("units_shipped").alias("shipped"),
        )
        .withColumn("daily_demand", safe_divide("shipped", count_quarter_days()))
    )
    return quarterly_stats.select(
        *PAIR_KEYS,
        quarter_label(),
        "end_stock",
        "avg_stock",
        "daily_demand",
        F.when(F.col("shipped") > 0, safe_divide("end_stock", "daily_demand")).alias(
            "days_of_cover"
        ),
        F.when(F.col("avg_stock") > 0, safe_divide("shipped", "avg_stock")).alias(
            "turns"
        ),
    )


def safety_policy_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the reported flows under both stock policies and count alerts per warehouse.

    ``volume_share`` sets opening and safety stock as fixed shares of the quarter's shipments;
    ``days_of_cover`` sets them in days of demand. Both are evaluated in a single pass.
    """
    volume = clamp_min("quarter_shipped", 0)
    levels_by_policy = {
        "volume_share": (
            multiply_truncated(volume, policy.OPENING_VOLUME_SHARE),
            multiply_truncated(volume, policy.SAFETY_VOLUME_SHARE),
        ),
        "days_of_cover": (
            quarter_cover(policy.OPENING_COVER_DAYS),
            quarter_cover(policy.SAFETY_COVER_DAYS),
        ),
    }
    alert_counts = (
        F.count_if(floored_stock(opening_stock) < safety_stock).alias(name)
        for name, (opening_stock, safety_stock) in levels_by_policy.items()
    )
    return (
        compute_quarter_balances(read_table(spark, source, "daily_inventory"))
        .groupBy("warehouse_id")
        .agg(F.count("*").alias("total_days"), *alert_counts)
        .unpivot(
            ["warehouse_id", "total_days"],
            list(levels_by_policy),
            "policy",
            "alert_days",
        )
        .select(
            "policy",
            "warehouse_id",
            "total_days",
            "alert_days",
            percent("alert_days", "total_days").alias("rate_pct"),
        )
    )


def calibrate_alert_threshold(
    spark: SparkSession,
    source: Source,
    *,
    alert_rate: Decimal = policy.TOLERATED_ALERT_RATE,
    max_cover_days: int = 30,
) -> DataFrame:
    """Find each warehouse's highest days-of-cover threshold that stays within ``alert_rate``.

    Thresholds increase in steps of 0.1 days. Instead of testing every threshold on every report,
    compute the first step at which each report would alert. The threshold is then selected from
    a per-warehouse histogram of those steps, which has only a few hundred rows.
    """
    stock = F.col("closing_stock").cast("bigint")
    shipped = F.col("quarter_shipped")
    overflow_step = max_cover_days * STEPS_PER_DAY + 1
    # A report alerts once the threshold reaches stock + 1 units; ceiling division finds that step.
    step_numerator = (stock + 1) * F.col("quarter_days") * STEPS_PER_DAY
    first_alert_step = F.least(
        divide_truncated(step_numerator + shipped - 1, shipped), F.lit(overflow_step)
    )
    step_window = Window.partitionBy("warehouse_id").orderBy("step")
    max_alerts = F.sum("count").over(unbounded_frame(step_window)) * F.lit(alert_rate)
    cumulative_alerts = F.sum("count").over(cumulative_frame(step_window))
    first_step_over_limit = F.min(
        F.when(F.col("tolerable"), overflow_step).otherwise(F.col("step"))
    )
    return (
        with_quarter_demand(_read_daily_stock(spark, source))
        .filter((stock >= 0) & (shipped > 0))
        .groupBy("warehouse_id", first_alert_step.alias("step"))
        .count()
        .withColumn(
            "tolerable",
            (cumulative_alerts <= max_alerts) & (F.col("step") < overflow_step),
        )
        .groupBy("warehouse_id")
        .agg(
            F.sum("count").alias("judged_rows"),
            ((first_step_over_limit - 1) / STEPS_PER_DAY).alias("cover_days"),
            total(F.when(F.col("tolerable"), F.col("count"))).alias("alert_rows"),
        )
    )


def _read_daily_stock(spark: SparkSession, source: Source) -> DataFrame:
    reports = read_table(spark, source, "daily_inventory")
    return deduplicate_reports(reports, "units_shipped", "closing_stock")
