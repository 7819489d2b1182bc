"""The main table for each dashboard page. Each page answers one question for one audience.

Measures are in GWh or dollars rather than unit counts, because capacity per unit can differ by a
factor of a thousand. Status flags compare exact kWh values without rounding.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions.arithmetic import (
    null_to_zero,
    percent,
    percent_change,
    safe_divide,
    total,
)
from stockwatt.functions.energy import kwh_to_gwh, gwh_to_kwh, units_to_kwh, kwh_to_usd
from stockwatt.functions.periods import quarter_label, quarter_index, quarter_start
from stockwatt.operators.latest import (
    deduplicate_reports,
    last_non_null,
    get_max_stock_date,
)
from stockwatt.operators.quarters import get_family_targets, quarter_lag_window
from stockwatt.operators.totals import (
    aggregate_family_energy,
    read_reports_or_summary,
    with_product,
    with_site,
)
from stockwatt.sources.schemas import PAIR_KEYS, MEASURE_COLUMNS
from stockwatt.sources.tables import Source, read_table


def daily_operations_page(spark: SparkSession, source: Source) -> DataFrame:
    """Return each site's stock status and whether its production covers its shipments.

    Intended for the logistics coordinator. Flows are quarter-to-date as of the latest report date.
    A site is ``running_low`` when the last known stock of its products covers less than a week at
    the quarter-to-date shipment rate.
    """
    reports = read_table(spark, source, "daily_inventory")
    as_of_date = get_max_stock_date(read_reports_or_summary(spark, source))
    quarter_reports = reports.filter(F.col("stock_date") >= quarter_start(as_of_date))
    by_site_product = (
        deduplicate_reports(quarter_reports, *MEASURE_COLUMNS)
        .groupBy(*PAIR_KEYS)
        .agg(
            last_non_null("closing_stock", "stock_date").alias("stock"),
            F.sum("units_produced").alias("produced"),
            F.sum("units_shipped").alias("shipped"),
            F.max(F.when(F.col("reorder_flag"), F.col("stock_date"))).alias(
                "last_flagged"
            ),
        )
    )
    by_site = (
        with_product(by_site_product, source, "capacity_kwh")
        .withColumn("flagged_today", F.col("last_flagged") == as_of_date)
        .groupBy("warehouse_id")
        .agg(
            *(
                total(units_to_kwh(column)).alias(column)
                for column in ("stock", "produced", "shipped")
            ),
            F.count_if("flagged_today").alias("products_flagged"),
        )
        .withColumn("days", F.datediff(as_of_date, quarter_start(as_of_date)) + 1)
    )
    safety_stock_numerator = F.col("shipped") * policy.SAFETY_COVER_DAYS
    return with_site(by_site, source, "warehouse_name").select(
        "warehouse_id",
        "warehouse_name",
        kwh_to_gwh("stock").alias("stock_gwh"),
        safe_divide(kwh_to_gwh(safety_stock_numerator), "days").alias("safety_gwh"),
        kwh_to_gwh("produced").alias("produced_gwh"),
        kwh_to_gwh("shipped").alias("shipped_gwh"),
        "products_flagged",
        (F.col("stock") * F.col("days") < safety_stock_numerator).alias("running_low"),
        (F.col("produced") >= F.col("shipped")).alias("keeping_pace"),
    )


def quarterly_review_page(spark: SparkSession, source: Source) -> DataFrame:
    """Return target attainment and shipment growth per product family and quarter.

    Intended for the director. Reports are assigned to quarters by date and are not deduplicated.
    Growth is relative to the previous quarter, whether or not that quarter had a target.
    """
    actuals = aggregate_family_energy(spark, source)
    targets = get_family_targets(read_table(spark, source, "quarterly_deployments"))
    previous_kwh = F.max("shipped_kwh").over(quarter_lag_window(["family_id"]))
    actuals_vs_targets = (
        targets.join(actuals, ["family_id", "quarter_start"], "full")
        .withColumns(
            {
                "actual": null_to_zero("shipped_kwh"),
                "previous": null_to_zero(previous_kwh),
            }
        )
        .filter(F.col("quarter_label").isNotNull())
    )
    return actuals_vs_targets.select(
        "family_id",
        "quarter_label",
        quarter_index().alias("sort_key"),
        F.col("total_gwh").cast("double").alias("target_gwh"),
        kwh_to_gwh("actual").alias("actual_gwh"),
        kwh_to_gwh("previous").alias("previous_gwh"),
        percent("actual", gwh_to_kwh("total_gwh")).alias("pct_achieved"),
        percent_change("actual", "previous").alias("growth_pct"),
        (F.col("actual") >= gwh_to_kwh("total_gwh")).alias("hit_target"),
    )


def capacity_risk_page(spark: SparkSession, source: Source) -> DataFrame:
    """Return capacity risk measures and inventory value per site and quarter.

    Intended for planning and finance. ``output_pct`` is production relative to one quarter of annual
    capacity. ``frozen_usd`` is the stock value on the site's last report date in the quarter; stock
    is never summed across days.
    """
    daily_reports = deduplicate_reports(
        read_table(spark, source, "daily_inventory"), *MEASURE_COLUMNS
    )
    by_site_product = daily_reports.groupBy(
        *PAIR_KEYS, quarter_start("stock_date")
    ).agg(
        F.sum("capacity_utilization_pct").alias("utilization"),
        F.count("capacity_utilization_pct").alias("readings"),
        F.max("capacity_utilization_pct").alias("peak"),
        F.count("*").alias("reports"),
        F.count_if("reorder_flag").alias("alerts"),
        F.sum("units_produced").alias("produced"),
        F.max("stock_date").alias("last_day"),
        F.max_by("closing_stock", "stock_date").alias("stock"),
    )
    site_quarter_keys = ("warehouse_id", "quarter_start")
    additive_columns = ("utilization", "readings", "reports", "alerts", "produced")
    agg_exprs = [
        *(total(name).alias(name) for name in additive_columns),
        F.max("peak").alias("peak"),
    ]
    by_site = (
        with_product(by_site_product, source, "capacity_kwh")
        .withColumns(
            {"produced": units_to_kwh("produced"), "stock": units_to_kwh("stock")}
        )
        .groupBy(*site_quarter_keys, "last_day")
        .agg(*agg_exprs, total("stock").alias("stock"))
        .groupBy(*site_quarter_keys)
        .agg(*agg_exprs, F.max_by("stock", "last_day").alias("stock"))
    )
    return with_site(by_site, source, "capacity_gwh").select(
        "warehouse_id",
        quarter_label(),
        safe_divide("utilization", "readings").alias("avg_utilization"),
        F.col("peak").cast("double").alias("peak_utilization"),
        percent("alerts", "reports").alias("alert_rate_pct"),
        percent(F.col("produced") * 4, gwh_to_kwh("capacity_gwh")).alias("output_pct"),
        kwh_to_usd("stock").alias("frozen_usd"),
    )
