"""End-to-end pipeline from quarterly totals to a loaded and verified star schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.periods import date_key
from stockwatt.loading.exports import csv_table, export_csv
from stockwatt.loading.rules import validate_master_table
from stockwatt.loading.star_schema import (
    ACCEPTED_TABLES,
    write_validated_rows,
    read_loaded_rows,
    write_derived_dimensions,
)
from stockwatt.operators.joins import union_all
from stockwatt.operators.totals import with_site
from stockwatt.operators.verification import require_equal_totals
from stockwatt.plans.daily_fact import (
    PLAN_SUMMARY,
    PLANNED_DAYS,
    aggregate_days,
    write_planned_days,
)
from stockwatt.sources.csv_layouts import DAILY, with_arrival
from stockwatt.sources.schemas import BUSINESS_KEYS, FLOW_COLUMNS, MASTER_TABLES
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, snapshot

SITE_QUARTER = ("quarter_label", "warehouse_id")
DIMENSION_VIOLATIONS = Table("dimension_violations")
LOAD_SUMMARY = Table("loaded_site_quarters")


def rebuild_from_totals_end_to_end(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the master tables, then build, load and verify the daily fact table.

    After a failure, rerunning with the same ``output`` resumes at the first unfinished stage. The
    load is verified before it commits, so a fact table that fails is never visible and is reloaded.
    Returns row counts and stock flows per quarter and site, read back from the loaded fact table.
    """
    store = Store(spark, output)
    run_stages(store, source)
    flow_columns = ("units_shipped", "units_produced", "units_received")
    accepted = store.read(LOAD_SUMMARY).filter(F.isnull("reason"))
    return accepted.select(*SITE_QUARTER, "fact_rows", *flow_columns)


def run_stages(store: Store, source: Source, *, through: str = "load") -> list[str]:
    """Run the pending stages up to and including ``through`` and return their names.

    Each stage commits its tables together with a progress checkpoint. After a complete run, the
    next one starts from the first stage, since the inputs may have changed.
    """
    stage_names = list(STAGES)
    completed_count = store.progress.get("rebuild_stages_done", 0) % len(stage_names)
    pending = stage_names[completed_count : stage_names.index(through) + 1]
    for name in pending:
        STAGES[name](store, source)
        store.commit(rebuild_stages_done=stage_names.index(name) + 1)
    return pending


def _read_published_master_tables(store: Store) -> dict[str, DataFrame]:
    return {name: store.read(csv_table(name)) for name in MASTER_TABLES}


def _run_publish_stage(store: Store, source: Source) -> None:
    export_csv(store, snapshot(store.spark, source, MASTER_TABLES))


def _run_build_stage(store: Store, source: Source) -> None:
    plan_inputs = snapshot(store.spark, source, ["supply_runs", "day_weights"])
    write_planned_days(store, {**_read_published_master_tables(store), **plan_inputs})


def _run_load_stage(store: Store, _: Source) -> None:
    """Load the files and reconcile totals; daily rows are rejected only for an unknown site.

    The loaded rows are scanned once to build a summary that all later steps reuse.
    """
    master_tables = _read_published_master_tables(store)
    _load_master_tables(store, master_tables)
    report_id = F.monotonically_increasing_id().alias("report_id")
    reports = with_arrival(store.read(PLANNED_DAYS).select(report_id, "*"))
    joined = with_site(
        reports, master_tables, F.lit(True).alias("is_known"), how="left"
    )
    reason = F.when(F.isnull("is_known"), "unknown_warehouse").alias("reason")
    validated = joined.select(*reports.columns, date_key("stock_date"), reason)
    write_validated_rows(store, DAILY, validated, in_place=True)
    totals = aggregate_days(read_loaded_rows(store, DAILY), *SITE_QUARTER, "reason")
    load_summary = store.replace(LOAD_SUMMARY, totals)
    require_equal_totals(
        load_summary,
        store.read(PLAN_SUMMARY),
        SITE_QUARTER,
        ["fact_rows", *FLOW_COLUMNS],
    )
    write_derived_dimensions(store, _get_loaded_dates(load_summary))


def _get_loaded_dates(load_summary: DataFrame) -> DataFrame:
    """Expand the loaded date ranges into dates; a planned quarter has a row for every day."""
    date_ranges = load_summary.select("first_date", "last_date").distinct()
    return date_ranges.select(
        F.explode(F.sequence("first_date", "last_date")).alias("stock_date")
    )


def _load_master_tables(store: Store, master_tables: dict[str, DataFrame]) -> None:
    """Load the master tables, quarantining invalid quarterly totals.

    Invalid sites and products are reported but still loaded, because planned rows reference them.
    """
    validated = {
        name: validate_master_table(name, df) for name, df in master_tables.items()
    }
    write_validated_rows(
        store, "quarterly_deployments", validated.pop("quarterly_deployments")
    )
    violations = union_all(
        df.dropna(subset="reason").select(
            F.lit(ACCEPTED_TABLES[name].name).alias("table_name"),
            F.concat(*BUSINESS_KEYS[name]).alias("record_key"),
            "reason",
        )
        for name, df in validated.items()
    )
    store.replace_all(
        {
            DIMENSION_VIOLATIONS: violations,
            **{ACCEPTED_TABLES[n]: master_tables[n] for n in validated},
        }
    )


STAGES: dict[str, Callable[[Store, Source], None]] = {
    "publish": _run_publish_stage,
    "build": _run_build_stage,
    "load": _run_load_stage,
}
