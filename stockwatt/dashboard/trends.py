"""Time series measures.

Periods are derived from the report date, because the stored label can be misspelled by sites and
cannot be offset by a quarter. Reports are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwatt.functions import periods
from stockwatt.functions.arithmetic import (
    null_to_zero,
    percent,
    percent_change,
    safe_divide,
    rounded_percent,
    total,
)
from stockwatt.functions.energy import kwh_to_gwh, gwh_to_kwh, units_to_kwh
from stockwatt.functions.periods import (
    ALL_TIME,
    quarter_label,
    quarter_index,
    quarter_start,
)
from stockwatt.operators.latest import global_aggregate
from stockwatt.operators.ordered import cumulative_frame
from stockwatt.operators.quarters import (
    collect_daily_map,
    get_family_targets,
    quarter_lag_window,
)
from stockwatt.operators.totals import (
    aggregate_energy,
    aggregate_family_energy,
    aggregate_reports,
    read_reports_or_summary,
    with_product,
    with_site,
)
from stockwatt.sources.schemas import FAMILY_QUARTER_KEYS, FLOWS, PAIR_KEYS
from stockwatt.sources.tables import Source, read_table


def alert_rate_by_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reorder alert rate per quarter and overall (period ``ALL``)."""
    reports = read_reports_or_summary(spark, source)
    period_counts = aggregate_reports(reports, quarter_start("stock_date")).select(
        F.explode(F.array(quarter_label(), F.lit(ALL_TIME))).alias("period"),
        "report_count",
        "alert_rows",
    )
    all_time_placeholder = spark.range(1, numPartitions=1).select(
        F.lit(ALL_TIME).alias("period")
    )
    return (
        period_counts.unionByName(all_time_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            total("report_count").alias("total_rows"),
            total("alert_rows").alias("alert_rows"),
        )
        .withColumn("rate_pct", rounded_percent("alert_rows", "total_rows"))
    )


def prior_quarter_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Return each site's quarter-over-quarter and year-over-year change in shipped energy.

    If the site has no data for the comparison quarter, the row is kept and the comparison is null.
    """
    reports = read_reports_or_summary(spark, source)
    by_site_product = aggregate_reports(
        reports, *PAIR_KEYS, quarter_start("stock_date")
    )
    with_capacity = with_product(by_site_product, source, "capacity_kwh")
    with_lags = aggregate_energy(with_capacity, "warehouse_id", "quarter_start").select(
        "warehouse_id",
        "quarter_start",
        "shipped_kwh",
        F.max("shipped_kwh")
        .over(quarter_lag_window(["warehouse_id"]))
        .alias("previous"),
        F.max("shipped_kwh")
        .over(quarter_lag_window(["warehouse_id"], 4))
        .alias("year_ago"),
    )
    return with_site(with_lags, source).select(
        "warehouse_id",
        quarter_label(),
        kwh_to_gwh("shipped_kwh").alias("shipped_gwh"),
        kwh_to_gwh("previous").alias("previous_gwh"),
        kwh_to_gwh("year_ago").alias("year_ago_gwh"),
        kwh_to_gwh(F.col("shipped_kwh") - F.col("previous")).alias("change_gwh"),
        percent_change("shipped_kwh", "previous").alias("qoq_pct"),
        percent_change("shipped_kwh", "year_ago").alias("yoy_pct"),
    )


def surplus_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's quarterly and cumulative surplus of production over shipments."""
    reports = read_reports_or_summary(spark, source)
    cumulative_window = cumulative_frame(
        Window.partitionBy("product_id").orderBy("sort_key")
    )
    return (
        aggregate_reports(reports, "product_id", quarter_start("stock_date"))
        .select(
            "product_id",
            quarter_label(),
            quarter_index().alias("sort_key"),
            null_to_zero("units_produced").alias("produced"),
            null_to_zero("units_shipped").alias("shipped"),
        )
        .withColumn("surplus", F.col("produced") - F.col("shipped"))
        .withColumn("cumulative_surplus", F.sum("surplus").over(cumulative_window))
    )


def shipment_drop_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each quarter-over-quarter drop in a product family's shipped energy.

    The ``cause`` is ``demand`` if production still covered shipments, and ``supply`` otherwise.
    """
    by_family_quarter = aggregate_family_energy(spark, source).withColumns(
        {
            "previous": F.max("shipped_kwh").over(quarter_lag_window(["family_id"])),
            "surplus": F.col("produced_kwh") - F.col("shipped_kwh"),
        }
    )
    drop_kwh = F.col("previous") - F.col("shipped_kwh")
    return by_family_quarter.filter((F.col("previous") > 0) & (drop_kwh > 0)).select(
        "family_id",
        quarter_label(),
        kwh_to_gwh("shipped_kwh").alias("shipped_gwh"),
        kwh_to_gwh("previous").alias("previous_gwh"),
        percent(drop_kwh, "previous").alias("drop_pct"),
        kwh_to_gwh("surplus").alias("surplus_gwh"),
        F.when(F.col("surplus") >= 0, "demand").otherwise("supply").alias("cause"),
    )


def quarter_to_date_pace(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each family's quarter-to-date shipments with its prorated target, by day.

    Returns a row for every day of each quarter with a positive target, up to the latest report date.
    """
    columns = ("report_id", "product_id", "stock_date", "units_shipped")
    reports = read_table(spark, source, "daily_inventory", *columns)
    as_of_date = global_aggregate(reports, F.max("stock_date"))
    # A product has about one report per day, so pre-aggregating would not shrink the join input.
    shipped_by_day = (
        with_product(reports, source, "family_id", "capacity_kwh")
        .groupBy("family_id", "stock_date")
        .agg(F.sum(units_to_kwh("units_shipped")).alias("shipped_kwh"))
        .groupBy("family_id", quarter_start("stock_date"))
        .agg(collect_daily_map("stock_date", "shipped_kwh").alias("days"))
    )
    qtd_window = cumulative_frame(
        Window.partitionBy(*FAMILY_QUARTER_KEYS).orderBy("pace_date")
    )
    # A sort-merge join produces the partitioning that the window requires.
    daily_progress = (
        get_family_targets(read_table(spark, source, "quarterly_deployments"))
        .filter(F.col("total_gwh") > 0)
        .join(shipped_by_day.hint("merge"), list(FAMILY_QUARTER_KEYS), "left")
        .withColumn("pace_date", F.explode(periods.list_quarter_dates()))
        .filter(F.col("pace_date") <= as_of_date)
        .withColumn(
            "shipped",
            null_to_zero(F.sum(F.try_element_at("days", "pace_date")).over(qtd_window)),
        )
    )
    target_kwh = gwh_to_kwh("total_gwh")
    prorated_numerator = target_kwh * (F.datediff("pace_date", "quarter_start") + 1)
    return daily_progress.select(
        "family_id",
        "pace_date",
        kwh_to_gwh("shipped").alias("shipped_to_date_gwh"),
        safe_divide(kwh_to_gwh(prorated_numerator), periods.count_quarter_days()).alias(
            "due_to_date_gwh"
        ),
        percent("shipped", target_kwh).alias("pct_of_target"),
        (F.col("shipped") * periods.count_quarter_days() >= prorated_numerator).alias(
            "on_pace"
        ),
    )


def monthly_energy_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three inventory flows in GWh by month, zero-filling months without reports."""
    reports = read_reports_or_summary(spark, source)
    by_product = aggregate_reports(
        reports, "product_id", periods.month_start("stock_date")
    )
    by_month = aggregate_energy(
        with_product(by_product, source, "capacity_kwh"), "month_start"
    )
    month_sequence = F.sequence(
        periods.month_start(F.min("stock_date")),
        F.max("stock_date"),
        F.expr("INTERVAL 1 MONTH"),
    )
    month_spine = reports.agg(month_sequence.alias("months")).select(
        F.explode("months").alias("month_start")
    )
    return month_spine.join(by_month, "month_start", "left").select(
        periods.year_month(),
        periods.month_index().alias("sort_key"),
        null_to_zero("report_count").alias("report_count"),
        *(
            kwh_to_gwh(null_to_zero(f"{flow}_kwh")).alias(f"{flow}_gwh")
            for flow in FLOWS
        ),
    )


def period_sort_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return a numeric sort key for each month, quarter and year-month label.

    Charts would otherwise sort the labels alphabetically.
    """
    levels = {
        "month": (periods.month_name("month_start"), F.month("month_start")),
        "quarter": (quarter_label("month_start"), quarter_index("month_start")),
        "year_month": (periods.year_month(), periods.month_index()),
    }
    level_structs = (
        F.struct(
            F.lit(level).alias("level"), label.alias("label"), key.alias("sort_key")
        )
        for level, (label, key) in levels.items()
    )
    months = read_reports_or_summary(spark, source).select(
        periods.month_start("stock_date")
    )
    return months.distinct().select(F.inline(F.array(*level_structs))).distinct()
