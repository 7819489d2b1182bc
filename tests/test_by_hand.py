"""Small test cases with hand-calculated expected results, independent of any SQL statement."""

from datetime import timedelta
from decimal import Decimal

import pytest

from stockwatt import demand, orders, plans, quality, stock
from tests.support import (
    day,
    deployment,
    make_source,
    utc_timestamp,
    movement,
    order_line,
    product,
    report,
    collect_sorted_rows,
    supply_run,
)

MONDAY = day("2025-01-06")


def make_daily_reports(daily_measures: list[tuple | None], **values) -> list[dict]:
    """Build daily reports from (shipped, closing stock) pairs starting ``MONDAY``; None skips a day."""
    reported_days = (
        (n, measures) for n, measures in enumerate(daily_measures) if measures
    )
    return [
        report(
            n,
            MONDAY + timedelta(days=n),
            units_shipped=shipped,
            closing_stock=on_hand,
            **values,
        )
        for n, (shipped, on_hand) in reported_days
    ]


def test_idle_stock_counts_only_observed_days_with_stock(spark):
    cases = {
        "starts empty": [(0, 0), *[(0, 500)] * 60],
        "two reports": [(0, 500), *[None] * 89, (0, 20)],
        "unknown shipments": [(None, 500 - n) for n in range(40)],
        "fell in a gap": [*[(0, 500)] * 20, None, *[(0, 20)] * 20],
        "stayed in a gap": [*[(0, 7)] * 15, None, (None, 7), *[(0, 7)] * 15],
        "shipped once": [*[(0, 9)] * 29, (1, 8), *[(0, 8)] * 29],
    }
    reports = [
        row
        for name, days in cases.items()
        for row in make_daily_reports(days, warehouse_id=name)
    ]
    result_df = stock.idle_stock(
        spark, make_source(spark, daily_inventory=reports, products=[product("P1")])
    )
    assert collect_sorted_rows(result_df.drop("product_id")) == [
        ("starts empty", day("2025-01-07"), day("2025-03-07"), 60, 500, 145_000_000),
        ("stayed in a gap", MONDAY, day("2025-02-06"), 30, 7, 2_030_000),
    ]


def test_stock_value_bridge_accounts_for_added_and_removed_products(spark):
    stock_counts = [
        ("01-31", "P1", 10),
        ("01-31", "P2", 1),
        ("02-28", "P1", 12),
        ("02-28", "P3", 2),
    ]
    source = make_source(
        spark,
        products=[
            product(product_id, capacity_kwh=Decimal(1))
            for product_id in ("P1", "P2", "P3")
        ],
        product_costs=[
            {
                "cost_id": 1,
                "product_id": "P1",
                "valid_from": day("2025-02-01"),
                "usd_per_kwh": 300,
            }
        ],
        daily_inventory=[
            report(n, f"2025-{month_day}", product_id=product_id, closing_stock=units)
            for n, (month_day, product_id, units) in enumerate(stock_counts)
        ],
    )
    assert collect_sorted_rows(stock.stock_value_bridge(spark, source)) == [
        ("W1", day("2025-01-31"), 2, 0, 3190, 0, 0, 0, 3190),
        ("W1", day("2025-02-28"), 3, 3190, 580, -290, 580, 120, 4180),
    ]


def test_day_weights_ignore_superseded_reports_and_product_size_and_drive_allocation(
    spark,
):
    flat_reports = [
        *make_daily_reports([(10, 0)] * 28),
        report(-1, MONDAY, units_shipped=9999),
    ]
    weekday_reports = make_daily_reports(
        [(1, 0) if n % 7 < 5 else None for n in range(28)], product_id="P2"
    )
    monday_peak_reports = make_daily_reports(
        [(5 * (n % 7 == 0), 0) for n in range(28)], product_id="P3"
    )
    source = make_source(
        spark,
        daily_inventory=flat_reports + weekday_reports + monday_peak_reports,
        products=[
            product("P1"),
            product("P2", capacity_kwh=Decimal(1)),
            product("P3", family_id=2),
        ],
        quarterly_deployments=[
            deployment("Q2 2025", "0.91", family_id) for family_id in (1, 2)
        ],
    )
    weights_df = plans.learn_day_weights(spark, source)
    plan_df = plans.allocate_totals_to_days(
        spark, {**source, "day_weights": weights_df}
    )
    plan_rows = plan_df.join(weights_df, ["family_id", "plan_date"]).collect()
    distinct_allocations = {
        (r.family_id, r.plan_date.weekday() == 0, r.shipped_weight, r.shipped_mwh)
        for r in plan_rows
    }
    assert distinct_allocations == {
        (1, True, 1, 10),
        (1, False, 1, 10),
        # The plan clamps a weight of 0 to 0.1, so the weekly 70 MWh is split 7 : (6 * 0.1).
        (2, True, 7, 64),
        (2, False, 0, 1),
    }


def test_supply_plan_coverage_breaks_down_unallocated_total_by_cause(spark):
    source = make_source(
        spark,
        quarterly_deployments=[deployment("Q1 2025", "10")],
        products=[
            product("P1", plan_share=Decimal("0.5"), capacity_kwh=Decimal(2_000_000)),
            product("P2", plan_share=Decimal("0.2"), capacity_kwh=None),
            product("P3", plan_share=Decimal("0.25")),
        ],
        supply_runs=[
            supply_run(1, "W1", "P1"),
            supply_run(2, "W1", "P3", from_year=2026),
        ],
    )
    result_df = plans.supply_plan_coverage(spark, source)
    assert collect_sorted_rows(result_df) == [(1, "Q1 2025", 10, 0.5, 2, 1, 2.5, 4)]


def test_planning_check_compares_assumed_and_observed_ratios(spark):
    source = make_source(
        spark,
        products=[
            product("P1"),
            product("P2", product_type=" Residential", capacity_kwh=Decimal(10)),
        ],
        daily_inventory=[
            report(1, MONDAY, units_shipped=3, units_produced=6, units_received=2),
            report(2, MONDAY, product_id="P2", units_shipped=100),
        ],
    )
    assert collect_sorted_rows(
        plans.planning_assumption_check(spark, source).drop("quarter_label")
    ) == [
        ("production", 105, 150),
        ("receipts", 110, 50),
        ("residential", 10, 25),
        ("utility", 90, 75),
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(spark):
    volumes = {"P1": 70, "P2": 10, "P3": 10, "P4": 5, "P5": 5, "P6": 0}
    reports = [
        report(1, MONDAY, product_id=product_id, units_shipped=n)
        for product_id, n in volumes.items()
    ]
    source = make_source(spark, daily_inventory=reports, products=map(product, volumes))
    actual_rows = collect_sorted_rows(demand.product_volume_classes(spark, source))
    assert [row[3:] for row in actual_rows] == [
        (70, "A"),
        (80, "A"),
        (90, "B"),
        (95, "B"),
        (100, "C"),
    ]


def test_punctuality_and_restatement_handle_late_resent_and_corrected_reports(spark):
    late_timestamp = utc_timestamp("2025-04-10")
    reports = [
        report(1, "2025-03-29", units_shipped=10),
        report(2, "2025-03-30", units_shipped=10),
        report(3, "2025-03-30", units_shipped=12, reported_at=late_timestamp),
        report(4, "2025-03-31", units_shipped=18, reported_at=late_timestamp),
    ]
    deletion = {
        **reports[0],
        "correction_id": 1,
        "is_delete": True,
        "issued_at": late_timestamp,
    }
    source = make_source(
        spark, daily_inventory=reports, inventory_corrections=[deletion]
    )
    punctuality_df = quality.site_reporting_punctuality(spark, source)
    assert collect_sorted_rows(punctuality_df) == [
        ("W1", "Q1 2025", 3, 1, 1, 10, pytest.approx(100 / 3))
    ]
    restatement_df = quality.quarter_close_restatement(spark, source)
    assert collect_sorted_rows(restatement_df) == [("Q1 2025", 20, 18, 2, -10, 30, 50)]


@pytest.fixture
def order_book(spark):
    """Order 1 has lines of 10 and 5 units and ships 8, then 4. Order 2 is overshipped, 3 unshipped."""
    lines = [
        order_line(2, "2025-01-02", "2025-01-20", 10),
        order_line(1, "2025-01-02", "2025-03-10", 5),
        order_line(3, "2025-03-01", "2025-03-05", 1, order_id=2),
        order_line(4, "2025-03-01", "2025-03-17", 6, order_id=3),
        order_line(5, "2025-03-01", "2025-04-01", 9, order_id=3),
    ]
    events = [
        movement(1, "2025-01-20T23:59", "shipped", 8, warehouse_id="W2"),
        movement(2, "2025-03-01", "shipped", 4),
        movement(3, "2025-03-02", "shipped", 50, order_id=2),
        movement(4, "2025-03-10", "produced", 7),
    ]
    return make_source(
        spark,
        customer_orders=lines * 2,
        stock_movements=events * 2,
        products=[product("P1")],
    )


def test_overshipment_does_not_fill_other_orders(spark, order_book):
    result_df = orders.order_fill_rate(spark, order_book)
    assert collect_sorted_rows(result_df) == [
        ("W1", "P1", "Q1 2025", 3, 1, 16, 8 + 2 + 1, 68.75)
    ]


def test_stock_is_not_double_allocated_across_order_lines(spark, order_book):
    actual_rows = collect_sorted_rows(orders.next_week_order_cover(spark, order_book))
    assert [(row[0], *row[5:]) for row in actual_rows] == [
        (1, 3, 3, 0, 0),
        (4, 6, 4, 2, 580_000),
    ]


def test_backlog_carries_forward_through_month_without_activity(spark, order_book):
    assert collect_sorted_rows(orders.order_backlog_by_month(spark, order_book)) == [
        ("W1", "2025-01", 0.015, 0.008, 0.007, 0.002),
        ("W1", "2025-02", 0, 0, 0.007, 0.002),
        ("W1", "2025-03", 0.016, 0.005, 0.018, 0.009),
    ]
