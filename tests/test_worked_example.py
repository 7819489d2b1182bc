"""Test the CSV-to-report pipeline for a manufacturer with three active sites and nine quarterly totals.

Expected values are calculated directly from the totals and do not depend on the daily weights.
"""

import pytest
from pyspark.sql import functions as F

from stockwatt import dashboard, loading, quality, reports, stock
from stockwatt.loading.dimensions import DIM_DATE, DIM_TARGETS
from stockwatt.loading.star_schema import FACT, read_star_tables
from stockwatt.plans.daily_fact import PLANNED_DAYS
from stockwatt.sources.csv_layouts import compact_csv_tables
from stockwatt.sources.store import Store
from tests.support import write_csv_file, collect_sorted_rows

# Per quarter: GWh, the equivalent utility and residential units, and utility unit growth (%).
EXPECTED_QUARTERLY_RESULTS = {
    "Q1 2024": (4.1, 946, 30370, None),
    "Q2 2024": (9.4, 2169, 69629, 129.3),
    "Q3 2024": (6.9, 1592, 51111, -26.6),
    "Q4 2024": (11.0, 2538, 81481, 59.4),
    "Q1 2025": (10.4, 2400, 77037, -5.4),
    "Q2 2025": (9.6, 2215, 71111, -7.7),
    "Q3 2025": (12.5, 2884, 92592, 30.2),
    "Q4 2025": (14.2, 3276, 105185, 13.6),
    "Q1 2026": (8.8, 2030, 65185, -38.0),
}
# Site, location and product names are fictional.
INPUT_FILES = {
    "warehouses": [
        "id,name,state,country,Product,capacity_gwh,status,opened_year",
        "A,Old Works,North,Arland,Block,40,active,2022",
        "B,New Works,East,Borvia,Block,20,active,2025",
        "C,Home Works,South,Arland,Wall,6,active,2019",
        "D,Future Works,West,Arland,Block,50,construction,2026",
    ],
    "products": [
        "id,name,type,capacity_kWh,unit_weight_tons",
        "BIG,Block,utility,3900,35",
        "SMALL,Wall,residential,13.5,0.1",
    ],
    "plan_shares": ["product_id,plan_share", "BIG,0.9", "SMALL,0.1"],
    "supply_runs": [
        "run_id,warehouse_id,product_id,site_weight,from_year",
        "1,A,BIG,67,2022",
        "2,B,BIG,33,2025",
        "3,C,SMALL,1,2019",
    ],
    "quarterly_deployments": [
        "quarter,year,GWh",
        *(
            f"{label.replace(' ', ',')},{metrics[0]}"
            for label, metrics in EXPECTED_QUARTERLY_RESULTS.items()
        ),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    for name, lines in INPUT_FILES.items():
        write_csv_file(name, "\n".join(lines), folder)
    return folder


@pytest.fixture(scope="module")
def store(spark, folder):
    loading.rebuild_from_totals_end_to_end(
        spark, compact_csv_tables(spark, folder), folder / "out"
    )
    return Store(spark, folder / "out")


@pytest.fixture
def star(store):
    return read_star_tables(store)


def test_fact_table_has_one_row_per_active_site_per_day(store):
    assert (store.read(FACT).count(), store.read(DIM_DATE).count()) == (2463, 821)


def test_unit_targets(store):
    targets_df = store.read(DIM_TARGETS).select(
        "quarter_label", "utility_units", "residential_units"
    )
    assert collect_sorted_rows(targets_df) == sorted(
        (label, *row[1:3]) for label, row in EXPECTED_QUARTERLY_RESULTS.items()
    )


def test_daily_shipments_reconcile_with_reported_totals(spark, star):
    shipments_df = reports.quarterly_shipments_vs_target(spark, star)
    expected = [
        (label, total, total, 100.0)
        for label, (total, *_) in EXPECTED_QUARTERLY_RESULTS.items()
    ]
    assert shipments_df.collect() == expected
    reconciled_df = quality.reconcile_reported_totals(spark, star)
    assert {row.status for row in reconciled_df.collect()} == {"match"}


def test_qoq_growth_spans_year_boundaries_and_excludes_first_quarter(spark, star):
    growth_df = reports.quarterly_growth_by_product(spark, star).filter(
        "product_id = 'BIG'"
    )
    expected = [
        (label, row[3]) for label, row in EXPECTED_QUARTERLY_RESULTS.items() if row[3]
    ]
    assert growth_df.select("current_quarter", "qoq_growth_pct").collect() == expected


def test_surplus_percentage_is_null_before_site_opens(spark, star):
    gaps_df = reports.production_shipment_gap(spark, star).filter(
        "warehouse_name = 'New Works'"
    )
    surplus_by_quarter = {
        row.quarter_label: (row.surplus, row.surplus_pct) for row in gaps_df.collect()
    }
    assert list(surplus_by_quarter) == list(EXPECTED_QUARTERLY_RESULTS)
    assert (surplus_by_quarter["Q4 2024"], surplus_by_quarter["Q1 2025"]) == (
        (0, None),
        (39, 4.9),
    )


def test_site_rankings_differ_by_units_and_energy(spark, star):
    shares_df = dashboard.site_energy_share(spark, star)
    actual_df = shares_df.select(
        "warehouse_id", "units", F.round("energy_gwh", 1), *shares_df.columns[-2:]
    )
    assert collect_sorted_rows(actual_df) == [
        ("A", 15_823, 61.7, 2, 1),
        ("B", 4_227, 16.5, 3, 2),
        ("C", 643_701, 8.7, 1, 3),
    ]


def test_latest_inventory_value(spark, star):
    values_df = stock.inventory_value_latest(spark, star)
    actual_df = values_df.select(
        "warehouse_id", "stock_units", F.round(F.col("value_usd") / 1e6, 1)
    )
    assert collect_sorted_rows(actual_df) == [
        ("A", 204, 230.7),
        ("B", 100, 113.1),
        ("C", 9_777, 38.3),
    ]


def test_star_schema_is_queryable_with_sql(spark, store):
    store.create_views()
    year_end_stock_df = spark.sql("""
        SELECT d.year, sum(f.closing_stock)
        FROM fact_daily_inventory f
        JOIN dim_date d USING (date_key)
        JOIN dim_warehouse w USING (warehouse_id)
        WHERE d.is_month_end AND d.month_name = 'December' AND w.country = 'Borvia'
        GROUP BY d.year
    """)
    assert collect_sorted_rows(year_end_stock_df) == [
        (2024, 0),
        (2025, 9 * 1082 // 92 + 54),
    ]


def test_site_under_construction_is_reported_as_no_rows(spark, star):
    activity_df = dashboard.site_completeness(spark, star).select(
        "warehouse_id", "activity"
    )
    assert dict(collect_sorted_rows(activity_df)) == {
        **dict.fromkeys("ABC", "shipping"),
        "D": "no_rows",
    }


def test_planned_days_round_trip_as_compact_daily_reports(spark, folder, store, star):
    (location,) = store.locations(PLANNED_DAYS)
    (folder / "daily_inventory.csv").symlink_to(location)
    source = compact_csv_tables(spark, folder)
    assert collect_sorted_rows(quality.inventory_profile(spark, source))[0][-5:] == (
        3,
        2,
        3,
        0,
        1,
    )
    for report in (reports.monthly_shipment_trend, stock.quarterly_safety_stock):
        assert collect_sorted_rows(report(spark, source)) == collect_sorted_rows(
            report(spark, star)
        )
