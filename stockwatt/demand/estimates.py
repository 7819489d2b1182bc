"""Approximate aggregations that trade a small, documented error for bounded memory per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import null_to_zero
from stockwatt.functions.energy import kwh_to_gwh, units_to_kwh
from stockwatt.functions.periods import (
    ALL_TIME,
    month_start,
    quarter_label,
    quarter_start,
    utc_date,
    year_month,
)
from stockwatt.operators.movements import normalized_movement_type
from stockwatt.operators.totals import (
    aggregate_reports,
    sum_by_keys,
    with_product,
    with_site,
)
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, read_table

PERCENTILES = {"p10": 0.10, "p50": 0.50, "p95": 0.95}
PERCENTILE_ACCURACY = 1000
SKETCH_SIZE_LOG2 = 14

REPORT_SAMPLE = Table("report_sample")


def approx_utilization_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 10th, 50th and 95th percentiles of reported utilization by country and quarter.

    Means and peaks do not show typical utilization. Each estimate is an observed value with a rank
    error of at most 0.1% of the group size.
    """
    readings = read_table(
        spark,
        source,
        "daily_inventory",
        "report_id",
        "warehouse_id",
        quarter_start("stock_date"),
        F.col("capacity_utilization_pct").cast("double").alias("utilization"),
    ).filter(F.col("utilization").isNotNull())
    estimates = F.percentile_approx(
        "utilization", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        with_site(readings, source, "country")
        .groupBy("country", "quarter_start")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select(
            "country",
            quarter_label(),
            "value_count",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def approx_distinct_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customer orders shipped from each country, by month and overall (``ALL``).

    Theta sketches are exact up to 16,384 orders and have a standard error of 0.8% above that.
    They are unaffected by duplicate events and merge losslessly across sites and months.
    """
    by_site = (
        read_table(spark, source, "stock_movements")
        .filter(
            F.col("order_id").isNotNull() & (normalized_movement_type() == "shipped")
        )
        .groupBy("warehouse_id", month_start(utc_date("moved_at")))
        .agg(F.theta_sketch_agg("order_id", SKETCH_SIZE_LOG2).alias("orders"))
    )
    merged_sketch = F.theta_union_agg("orders", SKETCH_SIZE_LOG2)
    return (
        with_site(by_site, source, "country")
        .withColumn("period", F.explode(F.array(year_month(), F.lit(ALL_TIME))))
        .groupBy("country", "period")
        .agg(F.theta_sketch_estimate(merged_sketch).alias("order_count"))
    )


def sampled_quarter_energy(
    spark: SparkSession, source: Source, output: str | None = None, *, one_in: int = 10
) -> DataFrame:
    """Publish a report sample for fast dashboards and extrapolate shipped GWh per quarter.

    Reports are sampled by a hash of their ID with probability ``1 / one_in``. The sample is
    independent of row order and retries, and sampled reports remain in it as the table grows.
    """
    reports = read_table(spark, source, "daily_inventory").filter(
        F.col("units_shipped").isNotNull()
    )
    sampled_reports = reports.filter(F.pmod(F.xxhash64("report_id"), one_in) == 0)
    extract = Store(spark, output).publish(
        REPORT_SAMPLE, _with_known_capacity(sampled_reports, source)
    )
    sample_totals = extract.groupBy(quarter_start("stock_date")).agg(
        F.count("*").alias("sample_rows"),
        F.sum(units_to_kwh("units_shipped")).alias("sample_kwh"),
    )
    by_product = aggregate_reports(reports, "product_id", quarter_start("stock_date"))
    population_counts = sum_by_keys(
        _with_known_capacity(by_product, source), ["quarter_start"], ["report_count"]
    )
    return population_counts.join(sample_totals, "quarter_start", "left").select(
        quarter_label(),
        "report_count",
        null_to_zero("sample_rows").alias("sample_rows"),
        kwh_to_gwh(null_to_zero("sample_kwh") * one_in).alias("estimated_gwh"),
    )


def _with_known_capacity(df: DataFrame, source: Source) -> DataFrame:
    return with_product(df, source, "capacity_kwh").filter(
        F.col("capacity_kwh").isNotNull()
    )
