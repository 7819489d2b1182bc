"""The two derived dimensions of the star schema: dates and quarterly targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions import periods
from stockwatt.functions.arithmetic import divide_truncated
from stockwatt.operators.quarters import get_company_targets
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, read_table

DIM_DATE = Table("dim_date")
DIM_TARGETS = Table("dim_quarterly_targets")
INCREMENTAL_CALENDAR = Table("calendar_dates")


def build_date_dimension(reports: DataFrame) -> DataFrame:
    """Build one row per distinct ``stock_date``. Weeks are ISO weeks, and Monday is weekday 0."""
    day = F.col("stock_date")
    return (
        reports.select(day)
        .distinct()
        .select(
            periods.date_key(day),
            day.alias("full_date"),
            F.year(day).alias("year"),
            periods.quarter_name(day).alias("quarter"),
            periods.quarter_label(day),
            F.month(day).alias("month"),
            periods.month_name(day),
            F.weekofyear(day).alias("week_of_year"),
            periods.iso_year(day),
            F.weekday(day).alias("day_of_week"),
            F.date_format(day, "EEEE").alias("day_name"),
            periods.is_weekend(day).alias("is_weekend"),
            (day == F.last_day(day)).alias("is_month_end"),
        )
    )


def build_targets_dimension(deployments: DataFrame) -> DataFrame:
    """Split each quarter's total into utility and residential storage, in GWh and whole units."""
    energy_type = "decimal(20,2)"
    utility_gwh = F.col("total_gwh") * F.lit(policy.UTILITY_SHARE)
    residential_gwh = F.col("total_gwh") * F.lit(policy.RESIDENTIAL_SHARE)
    return get_company_targets(deployments).select(
        "quarter_label",
        periods.quarter_name("quarter_start").alias("quarter"),
        F.year("quarter_start").alias("year"),
        F.col("total_gwh").cast(energy_type),
        utility_gwh.cast(energy_type).alias("utility_gwh"),
        residential_gwh.cast(energy_type).alias("residential_gwh"),
        divide_truncated(utility_gwh, policy.UTILITY_UNIT_GWH).alias("utility_units"),
        divide_truncated(residential_gwh, policy.RESIDENTIAL_UNIT_GWH).alias(
            "residential_units"
        ),
    )


def build_calendar_dimension(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish one row of calendar attributes per reported day, to slice the fact table by time."""
    calendar = build_date_dimension(read_table(spark, source, "daily_inventory"))
    return Store(spark, output).publish(DIM_DATE, calendar)


def build_quarterly_targets(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish and return the company's quarterly targets, split by storage type."""
    targets = build_targets_dimension(
        read_table(spark, source, "quarterly_deployments")
    )
    return Store(spark, output).publish(DIM_TARGETS, targets)


def append_calendar_dates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append the report dates missing from the stored calendar, and return the full calendar.

    Existing rows are never updated. Each run is one batch, numbered from 1 in ``added_in_batch``.
    """
    store = Store(spark, output)
    batch_id = store.progress.get("calendar_batches", 0) + 1
    reports = read_table(spark, source, "daily_inventory")
    dates = build_date_dimension(reports).withColumn("added_in_batch", F.lit(batch_id))
    existing_dates = store.read_or_empty(INCREMENTAL_CALENDAR, dates.schema)
    store.append(
        INCREMENTAL_CALENDAR, dates.join(existing_dates, "date_key", "left_anti")
    )
    store.commit(calendar_batches=batch_id)
    return store.read(INCREMENTAL_CALENDAR).select(
        "date_key", "full_date", "quarter_label", "is_weekend", "added_in_batch"
    )
