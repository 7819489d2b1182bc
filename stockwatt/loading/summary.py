"""Incrementally maintain a monthly summary per site."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import total
from stockwatt.functions.periods import month_start, year_month
from stockwatt.operators.history import upsert_report_history, split_by_arrival
from stockwatt.sources.journal import Journal
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, read_table

SUMMARY_KEYS = ("warehouse_id", "month_start")
METRIC_COLUMNS = ("report_count", "units_produced", "units_shipped", "alert_rows")


def _aggregate_summary(rows: DataFrame) -> DataFrame:
    sums = (total(metric).alias(metric) for metric in METRIC_COLUMNS)
    return rows.groupBy(*SUMMARY_KEYS).agg(
        *sums, F.bool_or("refreshed").alias("refreshed")
    )


SUMMARY = Journal(
    Table("monthly_site_summary", "month_start", "month"), _aggregate_summary
)
SUMMARIZED_REPORTS = Table("summarized_reports", "stock_date")


def update_summary(
    store: Store, reports: DataFrame, *, is_refresh: bool = True
) -> None:
    """Merge a batch of reports into the affected site-months and commit.

    A resent report replaces the one previously counted for its day. If ``is_refresh`` is set,
    every site-month in the batch is marked as ``refreshed``.
    """
    columns = ("units_produced", "units_shipped", "reorder_flag")
    sign = F.col("sign")
    deltas = upsert_report_history(store, SUMMARIZED_REPORTS, reports, columns).select(
        "warehouse_id",
        month_start("stock_date"),
        sign.alias("report_count"),
        (sign * F.col("units_produced")).alias("units_produced"),
        (sign * F.col("units_shipped")).alias("units_shipped"),
        F.when(F.col("reorder_flag"), sign).alias("alert_rows"),
    )
    affected_keys = reports.select(
        "warehouse_id", month_start("stock_date"), F.lit(is_refresh).alias("refreshed")
    )
    SUMMARY.upsert(store, deltas.unionByName(affected_keys, allowMissingColumns=True))
    store.commit()


def refresh_monthly_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = date(2026, 1, 1),
) -> DataFrame:
    """Refresh the stored monthly summary with the reports that arrived on or after ``cutoff``.

    If ``output`` has no summary yet, it is initialized from the earlier reports. Returns the
    summary, which matches a full recomputation over all reports.
    """
    initial_reports, batch = split_by_arrival(
        read_table(spark, source, "daily_inventory"), cutoff
    )
    store = Store(spark, output)
    if not store.holds(SUMMARY.table):
        update_summary(store, initial_reports, is_refresh=False)
    update_summary(store, batch)
    return SUMMARY.read(store).select(
        "warehouse_id", year_month(), *METRIC_COLUMNS, "refreshed"
    )
