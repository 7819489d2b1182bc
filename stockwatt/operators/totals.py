"""Totals of the daily reports, aggregated by id before any dimension table is joined.

There are hundreds of reports per site-product pair. Summing units first means that joins, name
columns and decimal arithmetic apply only to the aggregated rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import total
from stockwatt.functions.energy import units_to_kwh
from stockwatt.functions.periods import month_start, quarter_start
from stockwatt.operators.joins import join_lookup, join_lookups, union_all
from stockwatt.session import materialize_as_table
from stockwatt.sources.schemas import (
    FAMILY_QUARTER_KEYS,
    FLOW_COLUMNS,
    FLOWS,
    PAIR_KEYS,
)
from stockwatt.sources.tables import Source, read_table

MONTHLY_REPORTS = "monthly_reports"
SUMMED_COLUMNS = (*FLOW_COLUMNS, "report_count", "alert_rows")


def with_monthly_reports(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a monthly summary to a source, so callers of ``read_reports_or_summary`` share one scan.

    The summary has one row per pair, month and stored ``quarter_label``, dated by its latest report.
    """
    summary_df = (
        _with_counts(tables["daily_inventory"])
        .groupBy(*PAIR_KEYS, "quarter_label", month_start("stock_date"))
        .agg(
            *(F.sum(name).alias(name) for name in (*SUMMED_COLUMNS, "shipping_rows")),
            *(F.max(name).alias(name) for name in ("stock_date", "most_shipped")),
            F.min("first_shipment").alias("first_shipment"),
        )
        .drop("month_start")
    )
    return {**tables, MONTHLY_REPORTS: materialize_as_table(summary_df)}


def read_reports_or_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Read the monthly summary if present, else the reports, for measures needing no daily grain."""
    has_summary = isinstance(source, Mapping) and MONTHLY_REPORTS in source
    table_name = MONTHLY_REPORTS if has_summary else "daily_inventory"
    return _with_counts(read_table(spark, source, table_name))


def aggregate_reports(reports: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the flows, ``report_count`` and ``alert_rows`` per group, from reports or their summary.

    An all-null flow sums to null. Spark prunes the aggregates that the caller does not use.
    """
    return sum_by_keys(_with_counts(reports), keys, SUMMED_COLUMNS)


def aggregate_energy(totals_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up ``aggregate_reports`` output joined with ``capacity_kwh`` to ``<flow>_kwh`` per group."""
    return totals_df.groupBy(*keys).agg(
        *(total(units_to_kwh(f"units_{flow}")).alias(f"{flow}_kwh") for flow in FLOWS),
        *(
            total(name).alias(name)
            for name in (*FLOW_COLUMNS, "report_count", "alert_rows")
        ),
    )


def sum_by_keys(
    df: DataFrame, keys: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Sum ``columns`` per group, keeping their names."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in columns))


def count_table_rows(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return the ``row_count`` of each named table, including empty tables."""
    return union_all(
        df.select(F.lit(name).alias(name_column), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def with_site(
    df: DataFrame, source: Source, *columns: Column | str, how="inner"
) -> DataFrame:
    """Join ``columns`` from the site table; by default, rows with an unknown site are dropped."""
    sites = read_table(df.sparkSession, source, "warehouses", "warehouse_id", *columns)
    return join_lookup(df, sites, "warehouse_id", how)


def with_product(
    df: DataFrame, source: Source, *columns: Column | str, how="inner"
) -> DataFrame:
    """Join ``columns`` from the product table; by default, rows with an unknown product are dropped."""
    products = read_table(df.sparkSession, source, "products", "product_id", *columns)
    return join_lookup(df, products, "product_id", how)


def with_site_and_product(
    reports: DataFrame,
    source: Source,
    site_columns: Sequence[Column | str] = (),
    product_columns: Sequence[Column | str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join both the site and product tables to reports that cannot be pre-aggregated."""
    spark = reports.sparkSession
    sites = read_table(spark, source, "warehouses", "warehouse_id", *site_columns)
    products = read_table(spark, source, "products", "product_id", *product_columns)
    return join_lookups(reports, {"warehouse_id": sites, "product_id": products}, how)


def aggregate_family_energy(spark: SparkSession, source: Source) -> DataFrame:
    """Apply ``aggregate_energy`` to all reports, per product family and calendar quarter."""
    reports = read_reports_or_summary(spark, source)
    product_totals_df = aggregate_reports(
        reports, "product_id", quarter_start("stock_date")
    )
    enriched_df = with_product(product_totals_df, source, "family_id", "capacity_kwh")
    return aggregate_energy(
        enriched_df.dropna(subset="family_id"), *FAMILY_QUARTER_KEYS
    )


def _with_counts(reports: DataFrame) -> DataFrame:
    """Add the monthly summary's derived columns to raw reports, unless already present."""
    if "report_count" in reports.columns:
        return reports
    has_shipment = F.col("units_shipped") > 0
    return reports.withColumns(
        {
            "report_count": F.lit(1),
            "alert_rows": F.when(F.col("reorder_flag"), 1).otherwise(0),
            "shipping_rows": F.when(has_shipment, 1).otherwise(0),
            "first_shipment": F.when(has_shipment, F.col("stock_date")),
            "most_shipped": F.col("units_shipped"),
        }
    )
