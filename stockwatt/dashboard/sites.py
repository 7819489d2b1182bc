"""Measures for comparing sites. Reports are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import percent, divide_truncated, total
from stockwatt.functions.energy import kwh_to_gwh, units_to_kwh
from stockwatt.functions.periods import quarter_start
from stockwatt.operators.latest import global_aggregate
from stockwatt.operators.ordered import with_ranks
from stockwatt.operators.totals import (
    aggregate_energy,
    aggregate_reports,
    read_reports_or_summary,
    with_product,
    with_site,
)
from stockwatt.session import materialize
from stockwatt.sources.schemas import PAIR_KEYS
from stockwatt.sources.tables import Source, read_table

# Grouping columns for each drill-down level, from coarsest to finest.
LOCATION_LEVELS = {
    "all": (),
    "country": ("country",),
    "site": ("country", "warehouse_id"),
}
TIME_LEVELS = {"all": (), "year": ("year",), "quarter": ("year", "quarter")}


def site_energy_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each site's shipment share and rank, by units and by energy.

    The two often differ: a site shipping many small batteries can lead in units but not in energy.
    """
    by_site_product = aggregate_reports(
        read_reports_or_summary(spark, source), *PAIR_KEYS
    )
    by_site = aggregate_energy(
        with_product(by_site_product, source, "capacity_kwh"), "warehouse_id"
    )
    volumes = by_site.select(
        "warehouse_id", F.col("units_shipped").alias("units"), "shipped_kwh"
    )
    sites = materialize(with_site(volumes, source, "warehouse_name"))
    ranked = with_ranks(
        sites, descending=True, units_rank="units", energy_rank="shipped_kwh"
    )
    return ranked.select(
        "warehouse_id",
        "warehouse_name",
        "units",
        kwh_to_gwh("shipped_kwh").alias("energy_gwh"),
        percent("units", global_aggregate(sites, F.sum("units"))).alias(
            "units_share_pct"
        ),
        percent("shipped_kwh", global_aggregate(sites, F.sum("shipped_kwh"))).alias(
            "energy_share_pct"
        ),
        "units_rank",
        "energy_rank",
    )


def alert_share_by_site(spark: SparkSession, source: Source) -> DataFrame:
    """Return each site's share of reorder alerts, with its shipment volume for context."""
    sites = _aggregate_site_volumes(spark, source, "warehouse_name")
    return sites.select(
        "warehouse_id",
        "warehouse_name",
        "units_shipped",
        "alert_rows",
        percent("alert_rows", global_aggregate(sites, F.sum("alert_rows"))).alias(
            "alert_share_pct"
        ),
    )


def volume_fragility_bands(
    spark: SparkSession, source: Source, *, bands: int = 10, new_since: int = 2025
) -> DataFrame:
    """Compare alert rates by site volume and age to show whether small or new sites alert more.

    Sites are bucketed into ``bands`` quantiles by units shipped, with band 1 the lowest; ties share
    a band. A site is new if it opened in the year ``new_since`` or later.
    """
    sites = _aggregate_site_volumes(spark, source, "opened_year")
    band = (
        divide_truncated(
            (F.col("rank") - 1) * bands, global_aggregate(sites, F.count("*"))
        )
        + 1
    )
    is_new = F.coalesce(F.col("opened_year") >= new_since, F.lit(False))
    band_stats = (
        with_ranks(sites, rank="units_shipped")
        .withColumns({"volume_band": band.cast("int"), "is_new": is_new})
        .groupBy("volume_band", "is_new")
        .agg(
            F.count("*").alias("site_count"),
            F.sum("units_shipped").alias("units_shipped"),
            F.sum("alert_rows").alias("alert_rows"),
            percent(F.sum("alert_rows"), F.sum("report_count")).alias("alert_rate_pct"),
        )
    )
    total_alerts = global_aggregate(sites, F.sum("alert_rows"))
    return band_stats.withColumn("alert_share_pct", percent("alert_rows", total_alerts))


def site_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize reporting for all sites, including those under construction or without reports.

    ``activity`` is ``no_rows``, ``idle`` or ``shipping``. ``rows_before_opening`` counts reports
    with shipments before the site's opening year, which indicate an incorrect date or opening year.
    """
    count_columns = ("report_count", "units_shipped", "alert_rows")
    by_year = (
        read_reports_or_summary(spark, source)
        .groupBy("warehouse_id", F.year("stock_date").alias("year"))
        .agg(
            *(F.sum(name).alias(name) for name in (*count_columns, "shipping_rows")),
            F.min("first_shipment").alias("first_shipment"),
        )
    )
    site_columns = ("warehouse_id", "warehouse_name", "status", "opened_year")
    rows_before_opening = F.when(
        F.col("year") < F.col("opened_year"), F.col("shipping_rows")
    )
    activity = (
        F.when(F.col("report_count") == 0, "no_rows")
        .when(F.col("first_shipment").isNull(), "idle")
        .otherwise("shipping")
    )
    return (
        read_table(spark, source, "warehouses", *site_columns)
        .join(by_year, "warehouse_id", "left")
        .groupBy(*site_columns)
        .agg(
            *(total(name).alias(name) for name in count_columns),
            total(rows_before_opening).alias("rows_before_opening"),
            F.min("first_shipment").alias("first_shipment"),
        )
        .withColumn("activity", activity)
    )


def energy_drilldown(spark: SparkSession, source: Source) -> DataFrame:
    """Precompute subtotals for drilling down from company to site and from all time to quarter.

    Rolled-up columns are null; ``place_level`` distinguishes a subtotal from an unknown country.
    """
    reports = read_reports_or_summary(spark, source)
    by_site_product = aggregate_reports(
        reports, *PAIR_KEYS, quarter_start("stock_date")
    )
    enriched = with_product(
        with_site(by_site_product, source, "country"), source, "capacity_kwh"
    ).withColumns(
        {
            "year": F.year("quarter_start"),
            "quarter": F.quarter("quarter_start"),
            "shipped_kwh": units_to_kwh("units_shipped"),
        }
    )
    grouping_sets = [
        [*location, *time]
        for location in LOCATION_LEVELS.values()
        for time in TIME_LEVELS.values()
    ]
    group_columns = grouping_sets[-1]
    return (
        enriched.groupingSets(grouping_sets, *group_columns)
        .agg(
            _rollup_level_name(LOCATION_LEVELS).alias("place_level"),
            _rollup_level_name(TIME_LEVELS).alias("time_level"),
            kwh_to_gwh(total("shipped_kwh")).alias("shipped_gwh"),
            F.sum("alert_rows").alias("alert_rows"),
            F.count_distinct("product_id").alias("product_count"),
        )
        .select(
            "place_level",
            "time_level",
            *group_columns,
            "shipped_gwh",
            "alert_rows",
            "product_count",
        )
    )


def _aggregate_site_volumes(
    spark: SparkSession, source: Source, *site_columns: str
) -> DataFrame:
    """Materialize totals per known site so that shares and ranks do not rescan the reports."""
    by_site = aggregate_reports(read_reports_or_summary(spark, source), "warehouse_id")
    volumes = by_site.select(
        "warehouse_id", "units_shipped", "report_count", "alert_rows"
    )
    return materialize(with_site(volumes.fillna(0), source, *site_columns))


def _rollup_level_name(levels: dict[str, tuple[str, ...]]) -> Column:
    """Return a subtotal's level name, based on how many hierarchy columns it is grouped by."""
    depth = sum(1 - F.grouping(column) for column in max(levels.values(), key=len))
    return F.get(F.lit(list(levels)), depth)
