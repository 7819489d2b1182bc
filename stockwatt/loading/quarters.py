"""Load and restate a stored fact table by calendar quarter."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions.arithmetic import null_to_zero
from stockwatt.functions.periods import (
    date_key,
    parse_quarter,
    quarter_label,
    quarter_start,
)
from stockwatt.operators.latest import deduplicate_reports
from stockwatt.operators.quarters import quarter_cover, with_quarter_demand
from stockwatt.operators.totals import aggregate_reports, with_product, with_site
from stockwatt.sources.schemas import (
    INPUT_SCHEMAS,
    PAIR_KEYS,
    PAIR_DAY_KEYS,
    MEASURE_COLUMNS,
)
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, read_table, snapshot

LOADED_REPORTS = Table("loaded_reports", "stock_date")
STORED_REPORTS = Table("stored_reports", "stock_date")


def load_quarters(
    store: Store, source: Source, *, stop_in: date | None = None
) -> list[date]:
    """Load the quarters not yet committed to ``store`` and return their start dates.

    Quarters are written in one pass but committed individually, oldest first. If ``stop_in`` is
    set, quarters starting on or after that date are left uncommitted.
    """
    inputs = snapshot(
        store.spark, source, ["daily_inventory", "warehouses", "products"]
    )
    reports = inputs["daily_inventory"]
    committed = store.progress.get("loaded_quarters", [])
    quarter_starts = reports.select(quarter_start("stock_date")).distinct().collect()
    pending = sorted(
        start for (start,) in quarter_starts if start.isoformat() not in committed
    )
    if not pending:
        return []
    is_pending = (F.col("stock_date") >= pending[0]) & LOADED_REPORTS.period().isin(
        pending
    )
    complete_reports = reports.filter(is_pending).dropna()
    valid_reports = with_product(with_site(complete_reports, inputs), inputs).select(
        *reports.columns
    )
    draft = store.draft(LOADED_REPORTS, valid_reports)
    quarters_to_commit = [
        start for start in pending if stop_in is None or start < stop_in
    ]
    for period in map(date.isoformat, quarters_to_commit):
        committed = [*committed, period]
        folders = {period: draft.folders[period]} if period in draft.folders else {}
        store.adopt(replace(draft, folders=folders))
        store.commit(loaded_quarters=committed)
    return quarters_to_commit


def resume_fact_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run a resumable load of the reports that have no nulls and a known site and product.

    A restart skips committed quarters and reloads the rest, which were never visible to readers.
    Returns the committed fact table.
    """
    store = Store(spark, output)
    load_quarters(store, source)
    return store.read_or_empty(LOADED_REPORTS, INPUT_SCHEMAS["daily_inventory"]).select(
        F.col("report_id").alias("id"),
        date_key("stock_date"),
        "quarter_label",
        *PAIR_KEYS,
        *MEASURE_COLUMNS
    )


def restate_quarter(store: Store, table: Table, start_date: date) -> None:
    """Overwrite a quarter with its latest reports, recomputing reorder flags on seven-day cover."""
    periods = [start_date.isoformat()]
    stored = store.read(table, periods)
    latest_reports = deduplicate_reports(
        stored, *(name for name in stored.columns if name not in PAIR_DAY_KEYS)
    )
    is_low_stock = F.col("closing_stock") < quarter_cover(policy.SAFETY_COVER_DAYS)
    restated = with_quarter_demand(latest_reports).withColumn(
        "reorder_flag", is_low_stock.eqNullSafe(True)
    )
    store.replace_periods(table, restated.select(*stored.columns), periods)
    store.commit()


def replace_quarter(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    quarter: str = "Q4 2025"
) -> DataFrame:
    """Restate one quarter of the stored reports without rewriting any other partition.

    The reports are written first if they do not exist in ``output`` yet. Returns the row count,
    units shipped and alert count of every stored quarter after the restatement.
    """
    start_date = parse_quarter(quarter)
    store = Store(spark, output)
    if not store.holds(STORED_REPORTS):
        store.publish(STORED_REPORTS, read_table(spark, source, "daily_inventory"))
    restate_quarter(store, STORED_REPORTS, start_date)
    return aggregate_reports(
        store.read(STORED_REPORTS), quarter_start("stock_date")
    ).select(
        quarter_label(),
        F.col("report_count").alias("row_count"),
        null_to_zero("units_shipped").alias("units_shipped"),
        "alert_rows",
        (F.col("quarter_start") == start_date).alias("restated"),
    )
