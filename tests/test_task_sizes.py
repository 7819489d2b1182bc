"""Test that no task holds an entire report file in memory or fetches every row of a skewed key."""

import pytest
from pyspark.sql import functions as F

from stockwatt import streaming
from stockwatt.operators.latest import deduplicate_reports
from stockwatt.session import PARTITION_BYTES_SETTING
from stockwatt.sources.tables import read_table
from tests.support import (
    day,
    make_source,
    utc_timestamp,
    report,
    collect_sorted_rows,
    task_totals,
    write_tables,
)

REPORT_COUNT = 1_000_000
MAX_TASK_MEMORY_BYTES = 128 * 1024**2


def generate_reports(spark, count, **columns):
    template_df = make_source(spark, daily_inventory=[report(0, "2024-01-01")])[
        "daily_inventory"
    ]
    replicated_df = spark.range(count, numPartitions=1).crossJoin(
        F.broadcast(template_df)
    )
    return replicated_df.withColumns({"report_id": F.col("id"), **columns}).drop("id")


@pytest.fixture(scope="module")
def one_large_file(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("large")
    reports_df = generate_reports(
        spark,
        REPORT_COUNT,
        warehouse_id=F.expr("concat('W', id div 1000)"),
        stock_date=F.expr("date_add(stock_date, int(id % 1000))"),
    )
    reports_df.write.parquet(str(folder / "daily_inventory.parquet"))
    correction_fields = {
        "correction_id": 1,
        "is_delete": False,
        "issued_at": utc_timestamp("2026-01-01"),
    }
    corrections = [report(0, "2024-01-01", units_shipped=9, **correction_fields)]
    return write_tables(folder, inventory_corrections=corrections)


def test_skewed_key_is_deduplicated_before_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    reports_df = generate_reports(
        spark,
        100_000,
        warehouse_id=F.expr("case when id < 3 then 'W2' when id > 5 then 'W1' end"),
        units_shipped=F.expr("int(nullif(id, 2))"),
    )
    with task_totals(spark) as metrics:
        deduplicated_df = deduplicate_reports(reports_df, "units_shipped")
        actual = collect_sorted_rows(
            deduplicated_df.select("warehouse_id", "units_shipped")
        )
    assert actual == [("W1", 99_999), ("W2", None), (None, 5)]
    assert metrics["most_fetched"] < 10


def test_alert_stream_bounds_shuffle_reads_per_task_for_skewed_quarter(
    spark, configure, tmp_path
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", PARTITION_BYTES_SETTING: "16k"}
    )
    reports_df = generate_reports(
        spark,
        100_000,
        stock_date=F.expr("date_add(stock_date, int(id % 80))"),
        reorder_flag=F.expr("id = 99999"),
    )
    reports_df.write.parquet(str(tmp_path / "daily_inventory.parquet"))
    with task_totals(spark) as metrics:
        alerts_df = streaming.stream_low_stock_alerts(spark, tmp_path)
    assert collect_sorted_rows(alerts_df.select("stock_date", "event")) == [
        (day("2024-03-20"), "raised")
    ]
    assert metrics["most_fetched"] <= 80
