"""Metrics for late-arriving reports and restatements after quarter close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import null_to_zero, percent, percent_change, total
from stockwatt.functions.periods import quarter_label, quarter_start, utc_date
from stockwatt.loading.corrections import PRECEDENCE
from stockwatt.operators.latest import get_latest_rows
from stockwatt.quality.coverage import ALLOWED_DELAY_DAYS
from stockwatt.sources.schemas import PAIR_DAY_KEYS
from stockwatt.sources.tables import Source, read_table


def site_reporting_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Count late and resubmitted product-days per site and quarter.

    Delay is based on each day's first report, so a resubmission does not make a day late.
    """
    daily_df = (
        read_table(spark, source, "daily_inventory")
        .groupBy(*PAIR_DAY_KEYS)
        .agg(F.min("reported_at").alias("first_arrival"), F.count("*").alias("reports"))
        .withColumn("delay", F.datediff(utc_date("first_arrival"), "stock_date"))
    )
    return (
        daily_df.groupBy("warehouse_id", quarter_label("stock_date"))
        .agg(
            F.count("*").alias("reported_days"),
            F.count_if(F.col("reports") > 1).alias("resent_days"),
            F.count_if(F.col("delay") > ALLOWED_DELAY_DAYS).alias("late_days"),
            F.max("delay").alias("longest_delay"),
        )
        .withColumn("late_pct", percent("late_days", "reported_days"))
    )


def quarter_close_restatement(
    spark: SparkSession, source: Source, *, close_days: int = 2
) -> DataFrame:
    """Break down the change in units shipped between each quarter's close and its final total.

    The total at close covers reports received up to ``close_days`` after the quarter's last day.
    Later changes are attributed to late first reports, resubmissions and the correction feed.
    This shows finance how reliable the initial total is.
    """
    cutoff_date = F.date_add(
        F.add_months(quarter_start("stock_date"), 3), close_days - 1
    )
    timely_id = F.when(utc_date("reported_at") <= cutoff_date, F.col("report_id"))
    daily_df = (
        read_table(spark, source, "daily_inventory")
        .withColumn("timely_id", timely_id)
        .groupBy(*PAIR_DAY_KEYS)
        .agg(
            (F.count("timely_id") > 0).alias("was_known"),
            F.max_by("units_shipped", "timely_id").alias("at_close"),
            F.max_by("units_shipped", "report_id").alias("reported"),
        )
    )
    corrected = null_to_zero(F.when(~F.col("is_delete"), F.col("units_shipped"))).alias(
        "corrected"
    )
    corrections_df = read_table(
        spark, source, "inventory_corrections", *PAIR_DAY_KEYS, *PRECEDENCE, corrected
    )
    reported = null_to_zero("reported").cast("bigint")
    return (
        daily_df.join(
            get_latest_rows(corrections_df, PAIR_DAY_KEYS, PRECEDENCE),
            list(PAIR_DAY_KEYS),
            "full",
        )
        .groupBy(quarter_label("stock_date"))
        .agg(
            total("at_close").alias("units_at_close"),
            total(F.when(~F.col("was_known"), reported)).alias("late_units"),
            total(
                F.when(F.col("was_known"), reported - null_to_zero("at_close"))
            ).alias("resent_units"),
            total(F.col("corrected") - reported).alias("corrected_units"),
            total(F.coalesce("corrected", reported)).alias("final_units"),
        )
        .withColumn("restated_pct", percent_change("final_units", "units_at_close"))
    )
