"""Test streaming jobs with out-of-order data, multiple micro-batches, restarts and batch replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from stockwatt import streaming
from stockwatt.session import PARTITION_BYTES_SETTING
from stockwatt.sources.schemas import PAIR_DAY_KEYS
from stockwatt.sources.store import Store
from stockwatt.sources.tables import SourceError, read_stream
from stockwatt.streaming import alerts
from stockwatt.streaming.runner import TRIGGER_SETTING
from tests.support import (
    assert_matches_sql,
    day,
    report,
    collect_sorted_rows,
    write_tables,
)


def inject_commit_failure(monkeypatch, *, after_commit: bool) -> None:
    """Make the next batch fail after writing its data, either before or after the commit."""
    original_commit = Store.commit

    def failing_commit(store, **progress):
        if after_commit:
            original_commit(store, **progress)
        raise OSError("lost the cluster")

    monkeypatch.setattr(Store, "commit", failing_commit)


def test_late_reports_add_update_and_retract_alert_events(spark, tmp_path):
    def run_batch(*flag_rows):
        reports = [
            report(report_id, date_str, reorder_flag=flag)
            for report_id, date_str, flag in flag_rows
        ]
        folder = write_tables(tmp_path / "in", daily_inventory=reports)
        alerts_df = streaming.stream_low_stock_alerts(spark, folder, tmp_path / "out")
        return collect_sorted_rows(alerts_df.select("stock_date", "event", "days_open"))

    raised_event = (day("2024-12-30"), "raised", None)
    assert run_batch((1, "2024-12-30", True), (2, "2025-02-01", True)) == [raised_event]
    assert run_batch((3, "2025-07-01", False)) == [
        raised_event,
        (day("2025-07-01"), "cleared", 183),
    ]
    assert run_batch((4, "2025-04-01", False)) == [
        raised_event,
        (day("2025-04-01"), "cleared", 92),
    ]
    assert run_batch((5, "2024-12-30", None), (0, "2025-02-01", False)) == [
        (day("2025-02-01"), "raised", None),
        (day("2025-04-01"), "cleared", 59),
    ]
    assert run_batch((6, "2025-02-01", False)) == []


@pytest.mark.parametrize("large", [False, True])
def test_first_batch_with_nulls_and_duplicates_emits_events_and_stores_daily_state(
    spark, configure, tmp_path, large
):
    def run_batch(*reports):
        folder = write_tables(tmp_path / "in", daily_inventory=reports)
        alerts_df = streaming.stream_low_stock_alerts(spark, folder, tmp_path / "out")
        return collect_sorted_rows(
            alerts_df.select("warehouse_id", "stock_date", "event", "days_open")
        )

    if large:
        configure(
            {"spark.sql.autoBroadcastJoinThreshold": "-1", PARTITION_BYTES_SETTING: "1"}
        )
    flags = {"03-29": True, "03-30": None, "03-31": True, "04-01": True, "04-02": True}
    daily_reports = [
        report(n, f"2025-{month_day}", reorder_flag=flags[month_day])
        for n, month_day in enumerate(flags)
    ]
    same_day_reports = [
        report(6, "2025-10-01"),
        report(5, "2025-10-01", reorder_flag=True),
    ]
    null_warehouse_row = report(7, "2025-01-01", warehouse_id=None, reorder_flag=True)
    null_date_row = {
        **null_warehouse_row,
        "report_id": 8,
        "warehouse_id": "W2",
        "stock_date": None,
    }
    null_id_row = {**null_warehouse_row, "report_id": None, "warehouse_id": "W3"}
    null_key_events = [
        ("W2", None, "raised", None),
        (None, day("2025-01-01"), "raised", None),
    ]
    assert run_batch(
        *daily_reports,
        *daily_reports,
        *same_day_reports,
        null_warehouse_row,
        null_date_row,
        null_id_row,
    ) == [
        ("W1", day("2025-03-29"), "raised", None),
        ("W1", day("2025-10-01"), "cleared", 186),
        *null_key_events,
    ]
    state_df = Store(spark, tmp_path / "out").read(alerts.REPORTED_FLAGS)
    assert (state_df.count(), state_df.columns) == (
        9,
        [*PAIR_DAY_KEYS, "report_id", *alerts.FLAG_COLUMNS],
    )
    assert run_batch(report(9, "2025-04-01")) == [
        ("W1", day("2025-03-29"), "raised", None),
        ("W1", day("2025-04-01"), "cleared", 3),
        ("W1", day("2025-04-02"), "raised", None),
        ("W1", day("2025-10-01"), "cleared", 182),
        *null_key_events,
    ]


def test_alert_log_is_empty_until_first_file_arrives(spark, tmp_path):
    (tmp_path / "in" / "daily_inventory.parquet").mkdir(parents=True)
    assert streaming.stream_low_stock_alerts(
        spark, tmp_path / "in", tmp_path / "out"
    ).isEmpty()
    write_tables(
        tmp_path / "in", daily_inventory=[report(1, "2025-01-01", reorder_flag=True)]
    )
    assert (
        streaming.stream_low_stock_alerts(
            spark, tmp_path / "in", tmp_path / "out"
        ).count()
        == 1
    )


def test_ingests_files_regardless_of_modification_time(spark, tmp_path):
    folder = write_tables(tmp_path / "in", daily_inventory=[report(1, "2025-01-01")])
    streaming.stream_latest_stock(spark, folder, tmp_path / "out")
    write_tables(tmp_path / "in", daily_inventory=[report(2, "2025-01-01")])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        tmp_path / "in" / "daily_inventory.parquet" / "1.parquet",
        (one_year_ago, one_year_ago),
    )
    assert (
        streaming.stream_latest_stock(spark, folder, tmp_path / "out").first().report_id
        == 2
    )


def test_latest_stock_is_empty_until_first_file_arrives(spark, tmp_path):
    (tmp_path / "in" / "daily_inventory.parquet").mkdir(parents=True)
    assert streaming.stream_latest_stock(
        spark, tmp_path / "in", tmp_path / "out"
    ).isEmpty()
    write_tables(tmp_path / "in", daily_inventory=[report(1, "2025-01-01")])
    assert (
        streaming.stream_latest_stock(spark, tmp_path / "in", tmp_path / "out").count()
        == 1
    )


def test_processing_time_trigger_keeps_ingesting_new_files(spark, configure, tmp_path):
    def add_file_and_await_commit(report_id: int) -> None:
        write_tables(
            tmp_path / "staged", daily_inventory=[report(report_id, "2025-01-01")]
        )
        next((tmp_path / "staged").glob("*/*")).rename(
            input_folder / f"{report_id}.parquet"
        )
        deadline = time.monotonic() + 120
        while Store(spark, tmp_path / "out").version < report_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    input_folder = tmp_path / "in" / "daily_inventory.parquet"
    input_folder.mkdir(parents=True)
    configure({TRIGGER_SETTING: "100 milliseconds"})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_latest_stock, spark, tmp_path / "in", tmp_path / "out"
        )
        try:
            add_file_and_await_commit(1)
            add_file_and_await_commit(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().first().report_id == 2


def test_rejects_batch_dataframe_as_source(spark):
    with pytest.raises(SourceError, match="streaming DataFrame"):
        streaming.stream_daily_flows(spark, {"stock_movements": spark.range(1)})


def test_accepts_streaming_dataframe_as_source(spark, sample_folder):
    source = {"daily_inventory": read_stream(spark, sample_folder, "daily_inventory")}
    latest_stock_df = streaming.stream_latest_stock(spark, source)
    assert_matches_sql(latest_stock_df, "stream_latest_stock", sample_folder)
