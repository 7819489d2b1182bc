"""Test load idempotency, failure recovery, incremental batches and malformed input handling."""

from datetime import date

import pytest

from stockwatt import loading
from stockwatt.loading import quarters, rebuild, star_schema, summary
from stockwatt.operators.verification import VerificationError
from stockwatt.plans import build_daily_inventory_from_movements, daily_fact
from stockwatt.plans.targets import allocate_run_units
from stockwatt.sources.store import Store
from stockwatt.sources.tables import SourceError, read_table
from tests.support import (
    assert_matches_sql,
    write_csv_file,
    deployment,
    get_file_mtimes,
    make_source,
    product,
    report,
    collect_sorted_rows,
    count_parquet_rows,
    run_sql,
    site,
    supply_run,
)

# Synthetic test files with intentional data quality errors.
SITES_CSV = (
    "warehouse_id,warehouse_name,state_name,country,primary_product,"
    "capacity_gwh,status,opened_year\r\n"
    'W1,"Hall ""B"",\nEast",North,Arland,Block,10,active,2020\r\n'
    "W2,Twin,North,Arland,Block,10,active,2020\r\n"
    "W2,Other twin,North,Arland,Block,10,active,2020\r\n"
    "W3,Typo,North,Arland,Block,ten,active,2020\r\n"
    'W4,"",North,Arland,Block,10,active,2020\r\n'
    "W5,,North,Arland,Block,10,active,2020\r\n"
)
PRODUCTS_CSV = (
    "product_id,product_name,product_type,capacity_kwh,unit_weight_tons,family_id,plan_share\n"
    "P1,Block,utility,3900,35,,\n"
)
DEPLOYMENTS_CSV = "family_id,quarter_name,cal_year,total_gwh\n1,Q1,2025,1.5\n2,Q1,2025,2\n1,FY,2025,9\n"
REPORT_HEADER = (
    "report_id,stock_date,quarter_label,warehouse_id,product_id,units_received,units_produced,"
    "units_shipped,closing_stock,reorder_flag,capacity_utilization_pct,reported_at\n"
)


def report_line(report_id: int, warehouse_id: str, shipped: str = "3") -> str:
    measures = f"1,2,{shipped},4,false,5.5"
    return f"{report_id},2025-01-0{report_id},Q1 2025,{warehouse_id},P1,{measures},2025-02-01\n"


@pytest.fixture
def delivery(tmp_path):
    lines = [report_line(1, "W1"), report_line(2, "W2"), report_line(3, "W1", "many")]
    write_csv_file("warehouses", SITES_CSV, tmp_path)
    write_csv_file("products", PRODUCTS_CSV, tmp_path)
    write_csv_file("quarterly_deployments", DEPLOYMENTS_CSV, tmp_path)
    write_csv_file(
        "daily_inventory", REPORT_HEADER + "".join(lines) + "4,cut off\n", tmp_path
    )
    return tmp_path


@pytest.fixture
def small_plan(spark):
    return make_source(
        spark,
        warehouses=[site("W1")],
        products=[product("P1")],
        quarterly_deployments=[deployment("Q1 2025", "2")],
        supply_runs=[supply_run(1, "W1", "P1"), supply_run(2, "W404", "P1")],
        day_weights=[],
    )


def test_csv_load_accepts_valid_rows_and_rejects_invalid_rows(spark, delivery):
    for _ in range(2):
        assert collect_sorted_rows(
            loading.load_csv_delivery(spark, delivery, delivery / "star")
        ) == [
            ("dim_date", 3, 0),
            ("dim_product", 1, 0),
            ("dim_quarterly_targets", 1, 1),
            ("dim_warehouse", 2, 4),
            ("fact_daily_inventory", 1, 3),
        ]
    store = Store(spark, delivery / "star")
    rejected_sites = store.read(star_schema.REJECTED_TABLES["warehouses"]).select(
        "warehouse_id", "reason"
    )
    assert dict(collect_sorted_rows(rejected_sites)) == {
        "W2": "repeated_key",
        "W3": "malformed",
        "W5": "null_value",
    }
    rejected_reports = store.read(star_schema.REJECTED_TABLES["daily_inventory"])
    assert collect_sorted_rows(
        rejected_reports.select("report_id", "reason", "malformed_record")
    ) == [
        (2, "rejected_warehouse", None),
        (3, "malformed", report_line(3, "W1", "many").strip()),
        (4, "malformed", "4,cut off"),
    ]


def test_malformed_optional_field_rejects_product_and_its_fact_rows(spark, delivery):
    write_csv_file("products", PRODUCTS_CSV.replace("35,,", "35,,half"), delivery)
    counts = collect_sorted_rows(loading.load_csv_delivery(spark, delivery))
    assert {("dim_product", 0, 1), ("fact_daily_inventory", 0, 4)} <= set(counts)


def test_load_publishes_nothing_when_verification_fails(spark, delivery):
    write_csv_file(
        "daily_inventory", REPORT_HEADER + report_line(1, "W1") * 2, delivery
    )
    with pytest.raises(VerificationError, match="share an id"):
        loading.load_csv_delivery(spark, delivery, delivery / "star")
    assert Store(spark, delivery / "star").table_names() == []


def test_csv_load_maps_columns_by_header_and_rejects_unknown_columns(spark, delivery):
    write_csv_file(
        "warehouses",
        SITES_CSV.replace("state_name,country", "country,state_name"),
        delivery,
    )
    loading.load_csv_delivery(spark, delivery, delivery / "star")
    sites = Store(spark, delivery / "star").read(star_schema.DIM_WAREHOUSE)
    assert sites.first().country == "North"
    write_csv_file("warehouses", SITES_CSV.replace("state_name", "region"), delivery)
    with pytest.raises(SourceError, match="region"):
        loading.load_csv_delivery(spark, delivery, delivery / "star")


def test_interrupted_load_hides_uncommitted_quarter_and_resumes(spark, tmp_path):
    starts = [date(2024, 7, 1), date(2024, 10, 1), date(2025, 1, 1), date(2025, 4, 1)]
    reports = [report(report_id, start) for report_id, start in enumerate(starts)]
    dimensions = {"warehouses": [site("W1")], "products": [product("P1")]}
    source = make_source(spark, daily_inventory=reports, **dimensions)

    def read_committed_ids():
        loaded = Store(spark, tmp_path).read(quarters.LOADED_REPORTS)
        return sorted(row.report_id for row in loaded.collect())

    assert (
        quarters.load_quarters(Store(spark, tmp_path), source, stop_in=starts[2])
        == starts[:2]
    )
    assert read_committed_ids() == [0, 1]
    assert count_parquet_rows(tmp_path) == 4

    assert quarters.load_quarters(Store(spark, tmp_path), source) == starts[2:]
    assert read_committed_ids() == [0, 1, 2, 3]
    assert Store(spark, tmp_path).version == len(starts)

    mtimes_after_load = get_file_mtimes(tmp_path)
    assert loading.resume_fact_load(spark, source, tmp_path).count() == 4
    assert get_file_mtimes(tmp_path) == mtimes_after_load


def test_load_with_simulated_interruption_matches_uninterrupted_load(spark, odd_folder):
    loaded = loading.rehearse_stopped_load(spark, odd_folder)
    assert_matches_sql(loaded, "resume_fact_load", odd_folder)


def test_default_append_uses_one_batch_and_one_commit(spark, odd_folder, tmp_path):
    calendar = loading.append_calendar_dates(spark, odd_folder, tmp_path)
    assert {row.added_in_batch for row in calendar.collect()} == {1}
    assert Store(spark, tmp_path).version == 1


def test_replace_quarter_is_idempotent_and_preserves_other_partitions(
    spark, odd_folder, tmp_path
):
    locations = []
    for _ in range(2):
        result = loading.replace_quarter(spark, odd_folder, tmp_path)
        assert_matches_sql(result, "replace_quarter", odd_folder)
        locations.append(set(Store(spark, tmp_path).locations(quarters.STORED_REPORTS)))
    assert [path[-10:] for path in locations[0] ^ locations[1]] == ["2025-10-01"] * 2


def test_monthly_summary_refresh_is_idempotent(spark, odd_folder, tmp_path):
    for _ in range(2):
        result = loading.refresh_monthly_summary(spark, odd_folder, tmp_path)
        assert_matches_sql(result, "refresh_monthly_summary", odd_folder)


def test_only_higher_id_supersedes_summarized_report(spark, tmp_path):
    store = Store(spark, tmp_path)

    def apply_batch(*reports, is_refresh=True):
        batch = make_source(spark, daily_inventory=reports)["daily_inventory"]
        summary.update_summary(store, batch, is_refresh=is_refresh)

    initial_reports = [
        report(10 + month, f"2025-0{month}-05", units_shipped=5) for month in (1, 2, 7)
    ]
    apply_batch(*initial_reports, is_refresh=False)
    q3_locations = store.locations(summary.SUMMARY.table, ["2025-07-01"])
    apply_batch(
        report(20, "2025-01-05", reorder_flag=True),
        report(1, "2025-02-05", units_shipped=9),
    )
    assert [row[2:] for row in collect_sorted_rows(summary.SUMMARY.read(store))] == [
        (1, 0, 0, 1, True),
        (1, 0, 5, 0, True),
        (1, 0, 5, 0, False),
    ]
    assert store.locations(summary.SUMMARY.table, ["2025-07-01"]) == q3_locations


def test_rebuild_resumes_from_failed_stage(spark, small_plan, tmp_path, monkeypatch):
    original_load = rebuild.STAGES["load"]

    def load_and_fail(store, source):
        original_load(store, source)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setitem(rebuild.STAGES, "load", load_and_fail)
        loading.rebuild_from_totals_end_to_end(spark, small_plan, tmp_path)
    interrupted_store = Store(spark, tmp_path)
    assert not interrupted_store.holds(star_schema.FACT)

    result = loading.rebuild_from_totals_end_to_end(spark, small_plan, tmp_path)
    assert collect_sorted_rows(result) == [("Q1 2025", "W1", 90, 1000, 1050, 1100)]
    resumed_store = Store(spark, tmp_path)
    assert resumed_store.locations(
        daily_fact.PLANNED_DAYS
    ) == interrupted_store.locations(daily_fact.PLANNED_DAYS)
    rejected = resumed_store.read(star_schema.REJECTED_TABLES["daily_inventory"])
    assert collect_sorted_rows(rejected.groupBy("warehouse_id", "reason").count()) == [
        ("W404", "unknown_warehouse", 90)
    ]
    assert rebuild.run_stages(resumed_store, small_plan, through="publish") == [
        "publish"
    ]


@pytest.mark.parametrize("flow", ["units_shipped", "units_produced", "units_received"])
def test_rebuild_with_missing_units_commits_no_fact_table_and_recovers(
    spark, small_plan, tmp_path, monkeypatch, flow
):
    original_with_arrival = rebuild.with_arrival
    with monkeypatch.context() as patch, pytest.raises(VerificationError):
        patch.setattr(
            rebuild,
            "with_arrival",
            lambda df: original_with_arrival(df).replace([11, 12], 0, flow),
        )
        loading.rebuild_from_totals_end_to_end(spark, small_plan, tmp_path)
    assert not Store(spark, tmp_path).holds(star_schema.FACT)
    assert rebuild.run_stages(Store(spark, tmp_path), small_plan) == ["load"]
    assert Store(spark, tmp_path).read(star_schema.FACT).count() == 90


def test_rebuild_reports_dimension_violations_and_keeps_fact_rows(
    spark, small_plan, tmp_path
):
    invalid_tables = make_source(
        spark,
        warehouses=[site("W1", warehouse_name="x" * 300), site("W404", country=None)],
        quarterly_deployments=[deployment("Q1 2025", "2"), deployment("FY 2025", "9")],
    )
    result = loading.rebuild_from_totals_end_to_end(
        spark, {**small_plan, **invalid_tables}, tmp_path
    )
    store = Store(spark, tmp_path)
    assert [row.fact_rows for row in result.collect()] == [90, 90]
    assert collect_sorted_rows(store.read(rebuild.DIMENSION_VIOLATIONS)) == [
        ("dim_warehouse", "W1", "too_wide"),
        ("dim_warehouse", "W404", "null_value"),
    ]
    rejected_totals = store.read(star_schema.REJECTED_TABLES["quarterly_deployments"])
    assert rejected_totals.first().reason == "not_a_quarter"


def test_rebuild_handles_extreme_years_and_multiple_runs_per_pair(spark, small_plan):
    days_per_quarter = {"Q1 0": 91, "Q4 -2025": 92, "Q4 1582": 92, "Q1 12025": 90}
    overrides = make_source(
        spark,
        quarterly_deployments=[deployment(label, "2") for label in days_per_quarter],
        supply_runs=[
            supply_run(run_id, "W1", "P1", from_year=-9999) for run_id in (1, 2)
        ],
    )
    result = loading.rebuild_from_totals_end_to_end(spark, {**small_plan, **overrides})
    expected = [
        (label, "W1", 2 * count, 2000, 2100, 2200)
        for label, count in days_per_quarter.items()
    ]
    assert collect_sorted_rows(result) == sorted(expected)


@pytest.mark.parametrize(
    ("runs", "loaded_days", "dates"),
    [
        ([], [], 0),
        ([supply_run(1, None, "P1"), supply_run(2, "W1", None)], [], 182),
        ([supply_run(1, "W1", "P1", weight=None)] * 2, [180, 184], 182),
        ([supply_run(1, "W1", "P1"), supply_run(2, "W404", "P2")], [90, 92], 274),
    ],
    ids=[
        "no runs",
        "null ids",
        "a repeated idle run",
        "a quarter of refused days only",
    ],
)
def test_rebuild_counts_accepted_rows_and_date_dimension_covers_all_rows(
    spark, small_plan, tmp_path, runs, loaded_days, dates
):
    totals = [
        deployment("Q1 2025", "2"),
        deployment("Q3 2025", "0"),
        deployment("Q4 1582", "1", 2),
    ]
    overrides = make_source(
        spark,
        products=[product("P1"), product("P2", family_id=2)],
        quarterly_deployments=[*totals, {**totals[0], "cal_year": None}],
        supply_runs=runs,
    )
    result = loading.rebuild_from_totals_end_to_end(
        spark, {**small_plan, **overrides}, tmp_path
    )
    assert sorted(row.fact_rows for row in result.collect()) == loaded_days
    store = Store(spark, tmp_path)
    calendar = collect_sorted_rows(store.read(star_schema.DIM_DATE).select("date_key"))
    stored = star_schema.read_loaded_rows(store, "daily_inventory")
    assert calendar == collect_sorted_rows(stored.select("date_key").distinct())
    assert len(calendar) == dates


def test_site_allocation_assigns_remainder_to_each_row_of_last_active_run(
    spark, small_plan
):
    runs = [
        supply_run(1, "W1", "P1"),
        supply_run(None, "W2", "P1"),
        supply_run(3, None, "P1"),
        supply_run(4, "W4", "P1", weight=None),
        supply_run(5, "W5", "P1", from_year=None),
        supply_run(6, "W6", "P2"),
        *[supply_run(7, "W7", "P2")] * 2,
        supply_run(8, "W8", "P3", weight=0),
        supply_run(9, "W9", None),
    ]
    overrides = make_source(
        spark, products=map(product, ["P1", "P2", "P3"]), supply_runs=runs
    )
    allocations = allocate_run_units(spark, {**small_plan, **overrides})
    assert collect_sorted_rows(allocations.select("run_id", "site_units")) == [
        (1, 666),
        (3, 668),
        (4, 0),
        (5, 0),
        (6, 666),
        (7, 668),
        (7, 668),
        (8, 0),
        (None, 666),
    ]


def test_build_with_missing_days_is_not_published(
    spark, small_plan, tmp_path, monkeypatch
):
    original_spread = daily_fact.spread_over_days
    monkeypatch.setattr(
        daily_fact,
        "spread_over_days",
        lambda *args: original_spread(*args).filter("day(plan_date) < 31"),
    )
    with pytest.raises(VerificationError):
        daily_fact.build_daily_inventory_from_totals(spark, small_plan, tmp_path)
    assert Store(spark, tmp_path).table_names() == []


def test_invalid_movements_are_written_to_rejected_table(spark, odd_folder, tmp_path):
    build_daily_inventory_from_movements(spark, odd_folder, tmp_path)
    rejected = Store(spark, tmp_path).read(daily_fact.REJECTED_MOVEMENTS)
    expected_sql = """
        SELECT movement_id FROM stock_movements
        WHERE product_id IS NULL OR units IS NULL OR movement_type IS NULL
            OR lower(trim(movement_type, ' ')) NOT IN ('received', 'produced', 'shipped')
    """
    assert collect_sorted_rows(rejected.select("movement_id")) == collect_sorted_rows(
        run_sql(expected_sql, odd_folder)
    )
    assert {row.reason for row in rejected.collect()} == {
        "no_product",
        "no_units",
        "other_type",
    }
