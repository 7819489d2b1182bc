"""Tests for the read, shuffle and write volume of batches and refreshes, using task metrics."""

from datetime import timedelta

import pytest

from stockwatt import dashboard, loading, streaming
from stockwatt.loading.star_schema import StarTables
from stockwatt.quality import duplicate_key_report
from stockwatt.session import PARTITION_BYTES_SETTING
from stockwatt.sources.schemas import INPUT_SCHEMAS, STAR_INPUTS
from stockwatt.sources.tables import snapshot
from tests.support import (
    day,
    deployment,
    utc_timestamp,
    movement,
    product,
    report,
    count_parquet_rows,
    site,
    supply_run,
    task_totals,
    write_tables,
)

SITES, DAYS = 100, 200
ROWS = SITES * DAYS


def correction(correction_id: int, row: dict) -> dict:
    overrides = {
        "correction_id": correction_id,
        "is_delete": correction_id % 5 == 0,
        "units_shipped": 99,
    }
    return {**row, **overrides, "issued_at": utc_timestamp("2026-01-01")}


@pytest.fixture
def reports():
    site_dates = (
        (f"W{n % SITES}", day("2025-01-01") + timedelta(days=n // SITES))
        for n in range(ROWS)
    )
    return [
        report(
            n,
            date,
            warehouse_id=warehouse_id,
            units_shipped=n,
            reorder_flag=date.day % 7 == 0,
        )
        for n, (warehouse_id, date) in enumerate(site_dates)
    ]


@pytest.fixture
def folder(spark, tmp_path, reports):
    events = [
        movement(
            n,
            str(row["stock_date"]),
            "shipped",
            1,
            warehouse_id=row["warehouse_id"],
            order_id=n,
        )
        for n, row in enumerate(reports)
    ]
    tables = {
        "warehouses": [site(f"W{n}") for n in range(SITES)],
        "products": [product("P1")],
        "quarterly_deployments": [deployment("Q1 2025", "2")],
        "daily_inventory": reports,
        "stock_movements": events,
    }
    write_tables(tmp_path / "in", **{**dict.fromkeys(INPUT_SCHEMAS, ()), **tables})
    return tmp_path / "in"


@pytest.mark.parametrize("name", streaming.__all__)
def test_late_row_cost_is_bounded_by_its_site_product_key(
    spark, folder, tmp_path, name
):
    job = getattr(streaming, name)
    output = tmp_path / "out"
    job(spark, folder, output)
    rows_before = count_parquet_rows(output)
    late_report = report(ROWS, "2025-01-03", units_shipped=7, reorder_flag=True)
    write_tables(
        folder,
        daily_inventory=[late_report],
        inventory_corrections=[correction(1, late_report)],
        stock_movements=[movement(ROWS, "2025-01-03", "shipped", 7)],
    )
    with task_totals(spark) as totals:
        job(spark, folder, output)
    replays_key_history = name == "stream_low_stock_alerts"
    assert 0 < count_parquet_rows(output) - rows_before <= 8
    assert 0 < totals["shuffled"] < (5 * DAYS if replays_key_history else 50)


def test_large_initial_alert_batch_reads_and_shuffles_reports_once(
    spark, configure, tmp_path, reports
):
    partition_bytes = 16 * ROWS // spark.sparkContext.defaultParallelism
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            PARTITION_BYTES_SETTING: str(partition_bytes),
        }
    )
    low_stock_in_may = [
        {**row, "reorder_flag": row["stock_date"].month == 5} for row in reports
    ]
    source = write_tables(tmp_path, daily_inventory=low_stock_in_may)
    with task_totals(spark) as totals:
        alerts = streaming.stream_low_stock_alerts(spark, source).collect()
    assert len(alerts) == 2 * SITES
    assert totals["read"] < 1.1 * ROWS
    assert totals["shuffled"] < 1.1 * ROWS


def test_dashboard_scans_fact_table_at_most_six_times(spark, folder):
    with task_totals(spark) as totals:
        dashboard.refresh_dashboard(
            spark, StarTables(snapshot(spark, folder, STAR_INPUTS))
        )
    assert 1 <= totals["read"] // ROWS <= 6


def test_loading_three_quarters_scans_source_twice(spark, folder):
    with task_totals(spark) as totals:
        loading.resume_fact_load(spark, folder)
    assert totals["read"] // ROWS == 2


def test_duplicate_key_report_shuffles_each_row_once(spark, folder):
    with task_totals(spark) as totals:
        duplicate_key_report(spark, folder).collect()
    assert totals["shuffled"] < 1.01 * totals["read"]


def test_rebuild_does_not_shuffle_daily_rows(spark, folder):
    write_tables(
        folder, supply_runs=[supply_run(n, f"W{n}", "P1") for n in range(SITES)]
    )
    with task_totals(spark) as totals:
        load_summary = loading.rebuild_from_totals_end_to_end(spark, folder).collect()
    assert [row.fact_rows for row in load_summary] == [90] * SITES
    assert totals["shuffled"] < 90 * SITES / 3


def test_rebuild_scans_daily_files_twice_and_fact_table_once(spark, folder):
    write_tables(
        folder, supply_runs=[supply_run(n, f"W{n}", "P1") for n in range(SITES)]
    )
    with task_totals(spark) as totals:
        loading.rebuild_from_totals_end_to_end(spark, folder).collect()
    assert totals["read"] // (90 * SITES) == 3
