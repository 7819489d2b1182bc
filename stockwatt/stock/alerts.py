"""Reorder alert episodes, reorder flag audits and warehouse storage utilization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions.arithmetic import clamp_min, to_hundredths, total
from stockwatt.functions.stock_levels import storage_capacity_units, utilization_pct
from stockwatt.operators.latest import deduplicate_reports, pair_window
from stockwatt.operators.ordered import cumulative_frame
from stockwatt.operators.quarters import quarter_cover, with_quarter_demand
from stockwatt.operators.totals import with_site_and_product
from stockwatt.sources.schemas import PAIR_KEYS, PAIR_DAY_KEYS
from stockwatt.sources.tables import Source, read_table

# A flag is noisy if it is set on at least 1 in N reported days.
NOISY_RATE_DENOMINATOR = 3


def alert_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Group consecutive flagged days into shortage episodes with their duration and lowest stock.

    The outcome is ``recovered`` if the next day reports no alert, ``open`` if the warehouse-product
    pair has no later report, and ``unknown`` if the episode ends at a missing day or null flag.
    """
    reports = read_table(spark, source, "daily_inventory")
    running_flag_count = F.count_if("reorder_flag").over(
        cumulative_frame(pair_window())
    )
    flagged_reports = (
        deduplicate_reports(reports, "reorder_flag", "closing_stock", "units_shipped")
        .withColumns(
            {
                # Gaps and islands: this difference is constant only over consecutive flagged days.
                "episode": F.unix_date("stock_date") - running_flag_count,
                "next_date": F.lead("stock_date").over(pair_window()),
                "next_flag": F.lead("reorder_flag").over(pair_window()),
            }
        )
        .filter("reorder_flag")
    )
    episodes = flagged_reports.groupBy(*PAIR_KEYS, "episode").agg(
        F.min("stock_date").alias("start_date"),
        F.max("stock_date").alias("end_date"),
        F.count("*").cast("int").alias("length_days"),
        F.min("closing_stock").alias("lowest_stock"),
        total("units_shipped").alias("units_shipped"),
        F.max_by("next_date", "stock_date").alias("next_date"),
        F.max_by("next_flag", "stock_date").alias("next_flag"),
    )
    outcome = (
        F.when(F.col("next_date").isNull(), "open")
        .when(
            (F.datediff("next_date", "end_date") == 1) & ~F.col("next_flag"),
            "recovered",
        )
        .otherwise("unknown")
    )
    return episodes.withColumn("outcome", outcome).drop(
        "episode", "next_date", "next_flag"
    )


def alert_signal_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check each pair's reorder flag against the company's seven-day safety stock rule.

    The ``verdict`` is ``dead`` for a flag that never fired despite low stock, and ``noisy`` for
    one that fires on at least a third of reported days, too often to be actionable.
    """
    reports = read_table(spark, source, "daily_inventory")
    daily_reports = deduplicate_reports(
        reports, "reorder_flag", "closing_stock", "units_shipped"
    )
    is_low_stock = (
        F.col("closing_stock") < quarter_cover(policy.SAFETY_COVER_DAYS)
    ).eqNullSafe(True)
    is_flagged = F.col("reorder_flag").eqNullSafe(True)
    verdict = (
        F.when((F.col("flagged_days") == 0) & (F.col("low_days") > 0), "dead")
        .when(
            F.col("flagged_days") * NOISY_RATE_DENOMINATOR >= F.col("report_days"),
            "noisy",
        )
        .otherwise("ok")
    )
    return (
        with_quarter_demand(daily_reports)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("report_days"),
            F.count_if(is_flagged).alias("flagged_days"),
            F.count_if(is_low_stock).alias("low_days"),
            F.count_if(is_low_stock & ~is_flagged).alias("missed_days"),
            F.count_if(is_flagged & ~is_low_stock).alias("needless_days"),
        )
        .withColumn("verdict", verdict)
    )


def storage_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute storage utilization and overflow per report using the company's standard formula.

    A warehouse can store 4% of its annual capacity, and each product is measured against that full
    amount. Reports missing closing stock or either capacity cannot be measured and are excluded.
    """
    key_columns = ("report_id", *PAIR_DAY_KEYS)
    reports = read_table(
        spark, source, "daily_inventory", *key_columns, "closing_stock"
    )
    reports_with_stock = reports.filter(F.col("closing_stock").isNotNull())
    site_capacity = to_hundredths("capacity_gwh").alias("site")
    unit_capacity = to_hundredths("capacity_kwh").alias("unit")
    return (
        with_site_and_product(
            reports_with_stock, source, [site_capacity], [unit_capacity]
        )
        .filter(F.col("site").isNotNull() & (F.col("unit") > 0))
        .withColumn("max_storage", storage_capacity_units("site", "unit"))
        .select(
            *key_columns,
            "max_storage",
            utilization_pct("closing_stock", "max_storage").alias("utilization_pct"),
            clamp_min(F.col("closing_stock") - F.col("max_storage"), 0).alias(
                "overflow_units"
            ),
        )
    )
