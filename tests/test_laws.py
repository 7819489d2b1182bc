"""Check job output invariants against the sample tables using pandas."""

import numpy as np
import pandas as pd
import pytest

from stockwatt import plans, stock

PAIR_KEYS = ["warehouse_id", "product_id"]


@pytest.fixture(scope="module")
def table(sample_folder):
    return lambda name: pd.read_parquet(f"{sample_folder}/{name}.parquet")


@pytest.fixture(scope="module")
def days(table):
    """Latest report per warehouse, product and date, with its quarter's shipments and day count."""
    reports = table("daily_inventory").sort_values("report_id")
    latest = reports.drop_duplicates([*PAIR_KEYS, "stock_date"], keep="last")
    quarter = pd.PeriodIndex(latest.stock_date, freq="Q")
    shipped = latest.groupby([*PAIR_KEYS, quarter]).units_shipped.transform("sum")
    return latest.assign(
        shipped=shipped, length=(quarter.end_time - quarter.start_time).days + 1
    )


def filter_positive(totals: pd.Series) -> dict:
    return totals[totals > 0].to_dict()


def test_transfers_equal_minimum_of_shortfall_and_surplus(
    spark, sample_folder, table, days
):
    days = days[
        (days.closing_stock >= 0)
        & days.warehouse_id.isin(table("warehouses").warehouse_id)
    ]
    shortfall = (7 * days.shipped.clip(0) // days.length - days.closing_stock).clip(0)
    surplus = (days.closing_stock - 9 * days.shipped.clip(0) // days.length).clip(0)
    product_days = days.assign(need=shortfall, spare=surplus).groupby(
        ["stock_date", "product_id"]
    )
    transfers = plans.stock_transfer_proposals(spark, sample_folder).toPandas()
    actual = transfers.groupby(["plan_date", "product_id"]).units.sum().to_dict()
    assert (
        actual
        == filter_positive(product_days[["need", "spare"]].sum().min(axis=1))
        != {}
    )


def test_allocation_respects_site_capacity_and_meets_demand_up_to_run_caps(
    spark, sample_folder, table
):
    runs = plans.capacity_capped_site_split(spark, sample_folder).toPandas()
    sites = runs.groupby(
        ["warehouse_id", "quarter_label"], as_index=False
    ).allocated_gwh.sum()
    sites = sites.merge(table("warehouses"))
    assert (sites.allocated_gwh <= sites.capacity_gwh.astype(float) / 4 + 1e-9).all()

    targets = table("quarterly_deployments").merge(table("products"))
    targets["quarter_label"] = targets.quarter_name + " " + targets.cal_year.astype(str)
    planned = runs.groupby(["product_id", "quarter_label"], as_index=False)
    planned = planned[["allocated_gwh", "cap_gwh"]].sum().merge(targets)
    demand = (planned.total_gwh * planned.plan_share).astype(float)
    assert np.allclose(planned.allocated_gwh, np.minimum(demand, planned.cap_gwh))
    assert set(demand > planned.cap_gwh) == {True, False}


def test_calibrated_threshold_is_highest_within_alert_rate_limit(
    spark, sample_folder, days
):
    thresholds = stock.calibrate_alert_threshold(spark, sample_folder).toPandas()
    eligible = days[(days.closing_stock >= 0) & (days.shipped > 0)].merge(thresholds)

    def compute_alert_rates(extra_tenths: int) -> pd.Series:
        tenths = (eligible.cover_days * 10).round() + extra_tenths
        alerts = eligible.closing_stock < tenths * eligible.shipped // (
            10 * eligible.length
        )
        return alerts.groupby(eligible.warehouse_id).mean()

    assert (compute_alert_rates(0) <= 0.013).all()
    assert set(
        compute_alert_rates(1)[thresholds.warehouse_id[thresholds.cover_days < 30]]
        > 0.013
    ) == {True}


def test_age_bands_sum_to_produced_minus_shipped(spark, sample_folder, table):
    events = table("stock_movements").drop_duplicates("movement_id").query("units > 0")
    signs = (
        events.movement_type.str.strip().str.lower().map({"produced": 1, "shipped": -1})
    )
    net = events.assign(net=events.units * signs).groupby(PAIR_KEYS).net.sum()
    bands = stock.stock_age_profile(spark, sample_folder).toPandas()
    assert (
        bands.groupby(PAIR_KEYS).remaining_units.sum().to_dict()
        == filter_positive(net)
        != {}
    )


def test_episodes_cover_every_flagged_day_once(spark, sample_folder, days):
    episodes = stock.alert_episodes(spark, sample_folder).toPandas()
    flagged = days[days.reorder_flag.eq(True)].groupby(PAIR_KEYS).size()
    assert episodes.groupby(PAIR_KEYS).length_days.sum().to_dict() == flagged.to_dict()


def test_value_bridge_reconciles_with_month_end_site_values(spark, large_sample_folder):
    join_keys = ["warehouse_id", "month_end"]
    values = stock.month_end_value_at_product_cost(
        spark, large_sample_folder
    ).toPandas()
    bridge = stock.stock_value_bridge(spark, large_sample_folder).toPandas()
    months = (
        bridge.merge(values, "outer", join_keys)
        .fillna({"value_usd": 0})
        .sort_values(join_keys)
    )
    bridge_totals = months[
        ["opening_usd", "entered_usd", "left_usd", "volume_usd", "cost_usd"]
    ].sum(axis=1)
    previous_values = months.groupby("warehouse_id").value_usd.shift(fill_value=0)
    assert np.allclose(months.closing_usd, months.value_usd, rtol=1e-12)
    assert np.allclose(months.opening_usd, previous_values, rtol=1e-12)
    assert np.allclose(bridge_totals, months.value_usd, rtol=0, atol=0.01)
