"""Checks that the reported figures agree with each other and with the published totals."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import clamp_min
from stockwatt.functions.energy import kwh_to_gwh, gwh_to_kwh, units_to_kwh
from stockwatt.functions.periods import quarter_label, quarter_start
from stockwatt.operators.joins import join_lookup
from stockwatt.operators.latest import deduplicate_reports, pair_window
from stockwatt.operators.quarters import get_company_targets, get_family_targets
from stockwatt.operators.totals import sum_by_keys, with_product, with_site
from stockwatt.sources.schemas import FAMILY_QUARTER_KEYS, PAIR_DAY_KEYS
from stockwatt.sources.tables import Source, read_table


def reconcile_reported_totals(
    spark: SparkSession, source: Source, *, tolerance_gwh: Decimal = Decimal("0.01")
) -> DataFrame:
    """Reconcile published totals with reported energy shipped, by product family and quarter.

    A tolerance is needed because whole units never match a total exactly. ``status`` is ``match``,
    ``over`` or ``under``, or ``no_total`` or ``no_reports`` when one side is missing.
    """
    daily_df = deduplicate_reports(
        read_table(spark, source, "daily_inventory"), "units_shipped"
    )
    by_product_df = sum_by_keys(
        daily_df, ["product_id", quarter_start("stock_date")], ["units_shipped"]
    )
    reported_df = (
        with_product(by_product_df, source, "family_id", "capacity_kwh")
        .dropna()
        .groupBy(*FAMILY_QUARTER_KEYS)
        .agg(F.sum(units_to_kwh("units_shipped")).alias("shipped_kwh"))
    )
    published_df = get_family_targets(
        read_table(spark, source, "quarterly_deployments")
    ).dropna()
    difference_kwh = F.col("shipped_kwh") - gwh_to_kwh("total_gwh")
    status = (
        F.when(F.col("total_gwh").isNull(), "no_total")
        .when(F.col("shipped_kwh").isNull(), "no_reports")
        .when(F.abs(difference_kwh) <= gwh_to_kwh(tolerance_gwh), "match")
        .when(difference_kwh > 0, "over")
        .otherwise("under")
    )
    return published_df.join(reported_df, list(FAMILY_QUARTER_KEYS), "full").select(
        "family_id",
        quarter_label(),
        F.col("total_gwh").cast("double").alias("published_gwh"),
        kwh_to_gwh("shipped_kwh").alias("daily_gwh"),
        kwh_to_gwh(difference_kwh).alias("difference_gwh"),
        status.alias("status"),
    )


def stock_balance_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days on which production and shipments do not explain the change in stock.

    Breaks indicate recounts, losses or data entry errors. A day is only checked when its three
    measures and the previous day's stock are non-null, so the day after a gap is skipped.
    """
    measures = ["units_produced", "units_shipped", "closing_stock"]
    is_consecutive = (
        F.datediff("stock_date", F.lag("stock_date").over(pair_window())) == 1
    )
    previous_stock = F.when(
        is_consecutive, F.lag("closing_stock").over(pair_window())
    ).cast("bigint")
    balance = F.col("previous_stock") + F.col("units_produced") - F.col("units_shipped")
    return (
        deduplicate_reports(read_table(spark, source, "daily_inventory"), *measures)
        .withColumn("previous_stock", previous_stock)
        .dropna()
        .select(
            *PAIR_DAY_KEYS,
            "previous_stock",
            clamp_min(balance, 0).alias("expected_stock"),
            F.col("closing_stock").cast("bigint"),
        )
        .withColumn("difference", F.col("closing_stock") - F.col("expected_stock"))
        .filter(F.col("difference") != 0)
    )


def load_verification(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Return the first ``count`` shipment totals by quarter label and site name to check a load.

    Both keys sort lexicographically, so the order is stable across loads.
    """
    reports_df = read_table(spark, source, "daily_inventory")
    targets_df = get_company_targets(read_table(spark, source, "quarterly_deployments"))
    by_site_df = sum_by_keys(
        reports_df, ["quarter_label", "warehouse_id"], ["units_shipped"]
    )
    matched_df = join_lookup(
        by_site_df, targets_df.select("quarter_label"), "quarter_label"
    )
    keys = ["quarter_label", "warehouse_name"]
    sort_order = [F.asc_nulls_last(column) for column in keys]
    by_name_df = sum_by_keys(
        with_site(matched_df, source, "warehouse_name"), keys, ["units_shipped"]
    )
    return (
        by_name_df.orderBy(*sort_order)
        .limit(count)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("position"),
            *by_name_df.columns,
            F.format_number("units_shipped", 0).alias("units_text"),
        )
    )
