"""Streaming jobs over daily reports. Lateness, order and batching do not affect the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import percent
from stockwatt.functions.energy import (
    kwh_to_gwh,
    gwh_to_kwh,
    units_to_kwh,
    total_kwh,
    kwh_to_usd,
)
from stockwatt.functions.periods import quarter_label, quarter_start
from stockwatt.loading.rules import has_missing_required_value
from stockwatt.operators.history import upsert_report_history
from stockwatt.operators.latest import get_latest_rows
from stockwatt.operators.quarters import get_family_targets
from stockwatt.operators.totals import with_product, with_site_and_product
from stockwatt.sources.journal import Journal
from stockwatt.sources.schemas import FAMILY_QUARTER_KEYS, PAIR_KEYS, PAIR_DAY_KEYS
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, read_stream, read_table
from stockwatt.streaming.runner import with_batch_cache, run_stream


def _get_latest_stock(rows: DataFrame) -> DataFrame:
    return get_latest_rows(rows, PAIR_KEYS, ("stock_date", "report_id"))


def _aggregate_progress(rows: DataFrame) -> DataFrame:
    """Sum shipment deltas per family and quarter, and compare them with the latest target."""
    return (
        rows.groupBy(*FAMILY_QUARTER_KEYS)
        .agg(
            F.max("through_date").alias("through_date"),
            total_kwh("shipped_kwh"),
            F.max_by("total_gwh", "revision").alias("total_gwh"),
            F.max("revision").alias("revision"),
        )
        .withColumn("pct_achieved", percent("shipped_kwh", gwh_to_kwh("total_gwh")))
    )


INGESTED_REPORTS = Table("ingested_reports", "stock_date")
REJECTED_REPORTS = Table("refused_reports")
STOCK_BOARD = Journal(Table("stock_board"), _get_latest_stock)
TARGET_PROGRESS = Journal(
    Table("target_progress", "quarter_start"), _aggregate_progress
)
PROCESSED_SHIPMENTS = Table("counted_shipments", "stock_date")


def stream_report_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append valid reports to the fact table with energy and USD measures, and return them.

    Incomplete reports and unknown sites or products are quarantined with a reason in the same commit.
    """

    def process_batch(store: Store, reports: DataFrame) -> None:
        site_columns = [F.lit(True).alias("site_known")]
        product_columns = [F.lit(True).alias("product_known"), "capacity_kwh"]
        enriched_reports = with_site_and_product(
            reports, source, site_columns, product_columns, "left"
        )
        rejection_reason = (
            F.when(has_missing_required_value("daily_inventory", reports), "null_value")
            .when(F.isnull("site_known"), "unknown_warehouse")
            .when(F.isnull("product_known"), "unknown_product")
        )
        validated_reports = enriched_reports.select(
            *reports.columns,
            quarter_label("stock_date").alias("calendar_quarter"),
            kwh_to_gwh(units_to_kwh("units_shipped")).alias("shipped_gwh"),
            kwh_to_usd(units_to_kwh("closing_stock")).alias("stock_value_usd"),
            rejection_reason.alias("reason"),
        )
        store.load(INGESTED_REPORTS, REJECTED_REPORTS, validated_reports, append=True)

    stream = read_stream(spark, source, "daily_inventory")
    ingested_reports = run_stream("report_ingest", stream, output, process_batch).read(
        INGESTED_REPORTS
    )
    return ingested_reports.select(
        "report_id",
        "stock_date",
        "calendar_quarter",
        *PAIR_KEYS,
        "reorder_flag",
        "shipped_gwh",
        "stock_value_usd",
    )


def stream_latest_stock(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Maintain and return the latest stock count for each warehouse-product pair.

    A late report for an earlier date never overwrites a later date. The streaming state holds one
    row per pair, and each batch writes only the pairs it contains.
    """
    report_columns = (
        "report_id",
        "stock_date",
        "closing_stock",
        "reorder_flag",
        "capacity_utilization_pct",
    )
    stock_counts = read_stream(spark, source, "daily_inventory").filter(
        F.isnotnull("closing_stock")
    )
    latest_stock = _get_latest_stock(stock_counts.select(*PAIR_KEYS, *report_columns))
    return STOCK_BOARD.read(
        run_stream("latest_stock", latest_stock, output, STOCK_BOARD.upsert)
    )


def stream_target_progress(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Maintain and return each product family's shipped energy against its quarterly target.

    When a report is re-sent, the superseded report's amount is subtracted.
    """

    def process_batch(store: Store, reports: DataFrame) -> None:
        product_deltas = (
            upsert_report_history(
                store, PROCESSED_SHIPMENTS, reports, ["units_shipped"]
            )
            .groupBy("product_id", quarter_start("stock_date"))
            .agg(
                F.max("stock_date").alias("through_date"),
                F.sum(F.col("sign") * F.col("units_shipped")).alias("units"),
            )
        )
        changes = (
            with_product(product_deltas, source, "family_id", "capacity_kwh")
            .dropna(subset="family_id")
            .withColumn("shipped_kwh", units_to_kwh("units"))
            .groupBy(*FAMILY_QUARTER_KEYS)
            .agg(F.max("through_date").alias("through_date"), total_kwh("shipped_kwh"))
            .withColumn("revision", F.lit(store.version))
        )
        targets = get_family_targets(
            read_table(store.spark, source, "quarterly_deployments")
        )
        TARGET_PROGRESS.upsert(
            store, changes.join(targets, list(FAMILY_QUARTER_KEYS), "left")
        )

    reports = read_stream(spark, source, "daily_inventory")
    stream = reports.select("report_id", *PAIR_DAY_KEYS, "units_shipped")
    store = run_stream(
        "target_progress", stream, output, with_batch_cache(process_batch)
    )
    return TARGET_PROGRESS.read(store).select(
        "family_id",
        quarter_label(),
        "through_date",
        kwh_to_gwh("shipped_kwh").alias("shipped_gwh"),
        F.col("total_gwh").cast("double").alias("target_gwh"),
        "pct_achieved",
    )
