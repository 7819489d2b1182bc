"""Test published reports and dashboard extracts as read by downstream consumers."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockwatt import dashboard, loading, reports
from stockwatt.dashboard.refresh import PAGES
from stockwatt.loading.star_schema import FACT, read_star_tables
from stockwatt.sources.fixed_names import publish_by_name
from stockwatt.sources.folders import Folder
from stockwatt.sources.store import Store, Table
from tests.support import (
    assert_matches_sql,
    make_source,
    report,
    collect_sorted_rows,
    task_totals,
    write_tables,
)


def test_rerun_overwrites_reports_even_when_format_changes(spark, odd_folder, tmp_path):
    reports.run_analytical_reports(spark, odd_folder, tmp_path, quarter="Q2 2025")
    counts = reports.run_analytical_reports(
        spark, odd_folder, tmp_path, file_format="csv"
    )
    store = Store(spark, tmp_path)
    assert [name for name, _ in collect_sorted_rows(counts)] == store.table_names()
    for name in store.table_names():
        assert_matches_sql(store.read(Table(name)), name, odd_folder)


def test_latest_scorecard_uses_last_reported_quarter(spark, sample_folder):
    latest = reports.inventory_health_scorecard(spark, sample_folder, quarter="latest")
    assert_matches_sql(latest, "inventory_health_scorecard", sample_folder)


def test_all_extracts_are_built_from_star_schema_in_one_commit(
    spark, sample_folder, tmp_path
):
    counts = collect_sorted_rows(
        dashboard.refresh_dashboard(spark, sample_folder, tmp_path / "out")
    )
    store = Store(spark, tmp_path / "out")
    accepted = {
        name: df.toArrow().to_pylist() for name, df in read_star_tables(store).items()
    }
    clean_folder = write_tables(tmp_path / "clean", **accepted)
    assert store.version == 1
    assert len(counts) == sum(map(len, PAGES.values()))
    for page, extract, row_count in counts:
        job = PAGES[page][extract]
        published = store.read(Table(extract))
        assert_matches_sql(published, getattr(job, "func", job).__name__, clean_folder)
        assert published.count() == row_count > 0


def test_dashboard_publishes_nothing_when_one_extract_fails(
    spark, empty_folder, tmp_path, monkeypatch
):
    def fail_extract(spark, source):
        raise OSError("lost the cluster")

    loading.load_star_schema(spark, empty_folder, tmp_path / "star")
    star_tables = read_star_tables(Store(spark, tmp_path / "star"))
    monkeypatch.setitem(PAGES["capacity_risk"], "alert_rate", fail_extract)
    with pytest.raises(OSError, match="lost the cluster"):
        dashboard.refresh_dashboard(spark, star_tables, tmp_path / "out")
    assert Store(spark, tmp_path / "out").table_names() == []


def test_external_reader_sees_only_latest_published_version(
    spark, odd_folder, tmp_path
):
    result = loading.rehearse_republication(spark, odd_folder, tmp_path)
    first, second = (
        result.filter(f"publication = {n}").drop("publication") for n in (1, 2)
    )
    assert_matches_sql(second, "publish_stable_tables", odd_folder)
    counts = [df.filter("period = 'ALL'").dropna().first() for df in (first, second)]
    assert (
        counts[0].row_count
        < counts[1].row_count
        == len(pq.read_table(tmp_path / FACT.name))
    )


def test_failed_publish_preserves_data_and_date_filter_prunes_scan(
    spark, tmp_path, monkeypatch
):
    def publish(units):
        daily_reports = [report(1, "2025-01-01"), report(2, "2025-01-02")]
        df = make_source(spark, daily_inventory=daily_reports)[
            "daily_inventory"
        ].withColumn("units", units)
        publish_by_name(spark, tmp_path, {FACT: df, Table("other"): df})

    def fail_on_last_table(folder, name, new_name):
        if name.startswith("_staged") and new_name == "other":
            raise OSError("lost the cluster")
        original_rename(folder, name, new_name)

    publish(F.lit(1))
    with pytest.raises(Exception, match="broken input"):
        publish(F.raise_error("broken input").cast("int"))
    original_rename = Folder.rename
    monkeypatch.setattr(Folder, "rename", fail_on_last_table)
    with pytest.raises(OSError, match="lost the cluster"):
        publish(F.lit(2))
    with task_totals(spark) as metrics:
        one_day = spark.read.parquet(str(tmp_path / FACT.name)).filter(
            "stock_date = '2025-01-02'"
        )
        assert [row.units for row in one_day.collect()] == [1]
    assert metrics["read"] == 1
    assert pq.read_table(tmp_path / "other")["units"].to_pylist() == [1, 1]
