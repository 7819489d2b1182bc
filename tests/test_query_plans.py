"""Test the physical plan properties that jobs need in order to scale to large tables."""

import inspect
import re

import pytest

from stockwatt.catalog import get_jobs
from stockwatt.plans.targets import allocate_run_units

READ_ONLY_JOBS = [
    name
    for name, job in get_jobs().items()
    if "output" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(spark, odd_folder, capsys):
    def explain(name: str) -> str:
        get_jobs()[name](spark, odd_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}$", plan, re.MULTILINE))


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_udf_cross_join_or_unbounded_broadcast(
    plan_of, as_if_large, name
):
    plan = plan_of(name)
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    # With automatic broadcast joins disabled, only bounded broadcasts remain: the carry-over values
    # between blocks (one row per boundary) and the top-N list of hot keys.
    for columns in re.findall(r"\) BroadcastExchange\n(.*)", plan):
        assert "_block" in columns or f"TakeOrderedAndProject\n{columns}" in plan


def test_scans_prune_unused_columns(plan_of):
    read_schema = "struct<quarter_label:string,product_id:string,units_shipped:int>"
    assert f"ReadSchema: {read_schema}" in plan_of("quarterly_shipments_vs_target")


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("inventory_health_scorecard", "EqualTo(quarter_label,Q1 2026)"),
        ("weekday_weekend_pattern", "GreaterThan(units_shipped,0)"),
        ("daily_operations_page", "GreaterThanOrEqual(stock_date,2026-01-01)"),
        ("inventory_value_latest", "EqualTo(stock_date,2026-03-31)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "alert_episodes",
        "dense_daily_flows",
        "quarterly_safety_stock",
        "rolling_safety_stock",
        "stock_balance_breaks",
        "stock_rollforward_quarterly",
    ],
)
def test_windows_share_one_shuffle_and_sort_after_deduplication(plan_of, name):
    plan = plan_of(name)
    assert (count_plan_nodes(plan, "Exchange"), count_plan_nodes(plan, "Sort")) == (
        2,
        1,
    )


@pytest.mark.parametrize("name", ["allocate_totals_to_days", "quarter_to_date_pace"])
def test_generated_days_are_never_shuffled(plan_of, name):
    downstream_plan, generate_node, _ = plan_of(name).partition("Generate")
    assert generate_node and "Exchange" not in downstream_plan


def test_site_weights_are_summed_once_per_product(
    spark, as_if_large, odd_folder, capsys
):
    allocations = allocate_run_units(spark, odd_folder).select(
        "run_id", "warehouse_id", "site_units"
    )
    assert allocations.collect()
    allocations.explain()
    final_plan, _, _ = capsys.readouterr().out.partition("== Initial Plan ==")
    assert final_plan.count("partial_sum(weight") == 1


def test_top_shipment_days_avoids_full_sort(plan_of):
    assert count_plan_nodes(plan_of("top_shipment_days"), "Sort") == 0
