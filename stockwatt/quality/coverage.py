"""Data quality checks for the completeness, timeliness and labelling of site reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import total
from stockwatt.functions.periods import quarter_label, quarter_start, utc_date
from stockwatt.operators.latest import pair_window
from stockwatt.operators.totals import aggregate_reports
from stockwatt.sources.schemas import PAIR_KEYS, PAIR_DAY_KEYS
from stockwatt.sources.tables import Source, read_table

# A report is due the day after its stock date.
ALLOWED_DELAY_DAYS = 1
LABEL_PATTERN = r"\AQ[1-4] [0-9]{4}\z"


def inventory_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return a one-row profile of the reports: row count, date range, cardinality and late rows.

    A single scan pre-aggregates by site-product pair and by date before the distinct counts run.
    """
    delay = F.datediff(utc_date("reported_at"), "stock_date")
    grouped_df = (
        read_table(
            spark, source, "daily_inventory", *PAIR_DAY_KEYS, delay.alias("delay")
        )
        .groupingSets([PAIR_KEYS, ["stock_date"]], *PAIR_DAY_KEYS)
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("delay") > ALLOWED_DELAY_DAYS).alias("late"),
            F.max("delay").alias("delay"),
        )
    )
    is_date_group = F.col("stock_date").isNotNull()
    return grouped_df.agg(
        total(F.when(is_date_group, F.col("reports"))).alias("row_count"),
        F.min("stock_date").alias("first_date"),
        F.max("stock_date").alias("last_date"),
        F.count("stock_date").alias("date_count"),
        F.count_distinct("warehouse_id").alias("site_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.count("warehouse_id").alias("pair_count"),
        total(F.when(is_date_group, F.col("late"))).alias("late_rows"),
        F.max("delay").alias("longest_delay"),
    )


def missing_report_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the missing date ranges between consecutive reports for each site-product pair."""
    previous_date = F.lag("stock_date").over(pair_window())
    return (
        read_table(spark, source, "daily_inventory", *PAIR_DAY_KEYS)
        .distinct()
        .select(
            *PAIR_KEYS,
            F.date_add(previous_date, 1).alias("gap_start"),
            F.date_sub("stock_date", 1).alias("gap_end"),
            (F.datediff("stock_date", previous_date) - 1).alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


def quarter_label_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the reports and units whose quarter label does not match their stock date.

    ``kind`` is ``missing``, ``wrong_quarter`` (well-formed but incorrect) or ``malformed``.
    """
    reports_df = read_table(spark, source, "daily_inventory")
    stored_label = F.col("stored_label")
    mismatch_kind = (
        F.when(stored_label.isNull(), "missing")
        .when(stored_label.rlike(LABEL_PATTERN), "wrong_quarter")
        .otherwise("malformed")
    )
    return (
        aggregate_reports(
            reports_df, quarter_start("stock_date"), "quarter_label", "warehouse_id"
        )
        .withColumns(
            {"stored_label": F.col("quarter_label"), "true_label": quarter_label()}
        )
        .filter(~stored_label.eqNullSafe(F.col("true_label")))
        .groupBy("true_label", "stored_label", mismatch_kind.alias("kind"))
        .agg(
            F.sum("report_count").alias("report_count"),
            F.count("*").alias("site_count"),
            total("units_shipped").alias("units_shipped"),
        )
    )
