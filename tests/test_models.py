"""Test fitted models for holdout accuracy, data leakage and edge case handling."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockwatt import models
from stockwatt.sources.tables import snapshot
from stockwatt.models.reorder_risk import build_risk_features
from tests.support import (
    assert_same_rows,
    make_source,
    product,
    report,
    collect_sorted_rows,
    run_sql,
)

PAIR_KEYS = ["warehouse_id", "product_id"]
LATEST_REPORTS_CTE = """
    WITH counting AS (
        FROM daily_inventory
        QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
    )
"""
WEEKDAY_PROFILES_SQL = f"""
    {LATEST_REPORTS_CTE},
    means AS (
        SELECT warehouse_id, product_id, isodow(stock_date) AS weekday, avg(units_shipped) AS mean,
            count(*) FILTER (units_shipped > 0) AS shipping_days
        FROM counting WHERE units_shipped >= 0 GROUP BY ALL
    )
    SELECT warehouse_id, product_id, list(mean ORDER BY weekday) AS means
    FROM means GROUP BY ALL HAVING count(*) = 7 AND sum(shipping_days) >= 28
"""


def build_tables_with_altered_future(spark, folder, cutoff_date: str):
    """Return the source tables with inventory values altered after ``cutoff_date``."""
    source = snapshot(spark, folder, ["daily_inventory", "products"])
    overrides = {
        "units_shipped": 777,
        "closing_stock": 1,
        "reorder_flag": ~F.col("reorder_flag"),
    }
    is_future = F.col("stock_date") > cutoff_date
    altered_columns = {
        name: F.when(is_future, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return {
        **source,
        "daily_inventory": source["daily_inventory"].withColumns(altered_columns),
    }


def make_weekly_reports(patterns: dict[str, list[int]], weeks: int = 12) -> list[dict]:
    days = [date(2026, 3, 3) - timedelta(days=offset) for offset in range(7 * weeks)]
    shipments = [
        (name, day, units[day.weekday()])
        for name, units in patterns.items()
        for day in days
    ]
    return [
        report(report_id, day, warehouse_id=name, units_shipped=units)
        for report_id, (name, day, units) in enumerate(shipments)
    ]


@pytest.mark.parametrize("name", models.__all__)
def test_empty_input_returns_no_rows(spark, empty_folder, name):
    assert getattr(models, name)(spark, empty_folder).collect() == []


def test_daily_forecast_outperforms_recent_mean_baseline(spark, sample_folder):
    forecasts = (
        models.forecast_daily_shipments(spark, sample_folder).toPandas().dropna()
    )
    errors = (
        forecasts[["forecast_units", "baseline_units"]]
        .sub(forecasts.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert len(forecasts) > 1000
    assert errors.forecast_units < 0.7 * errors.baseline_units


def test_daily_forecast_captures_weekly_seasonality(spark):
    pattern = [100, 100, 200, 100, 100, 0, 0]
    source = make_source(
        spark, daily_inventory=make_weekly_reports({"W1": pattern}, weeks=52)
    )
    for row in models.forecast_daily_shipments(spark, source).collect():
        assert row.forecast_units == pytest.approx(
            pattern[row.forecast_date.weekday()], abs=5
        )


def test_daily_forecast_handles_edge_cases_without_leakage(
    spark, as_if_large, odd_folder
):
    expected_sql = f"""
        {LATEST_REPORTS_CTE},
        recent AS (
            SELECT warehouse_id, product_id, avg(units_shipped) AS baseline FROM counting
            WHERE units_shipped IS NOT NULL AND DATE '2026-03-03' - stock_date BETWEEN 0 AND 27
            GROUP BY ALL
        ),
        ahead AS (
            SELECT *, DATE '2026-03-04' + unnest(range(28))::INTEGER AS stock_date FROM recent
        )
        SELECT warehouse_id, product_id, stock_date, baseline, units_shipped
        FROM ahead LEFT JOIN counting USING (warehouse_id, product_id, stock_date)
    """
    result = models.forecast_daily_shipments(spark, odd_folder)
    assert_same_rows(result.drop("forecast_units"), run_sql(expected_sql, odd_folder))
    assert {0 <= row.forecast_units < np.inf for row in result.collect()} == {True}
    altered_source = build_tables_with_altered_future(spark, odd_folder, "2026-03-03")
    altered_result = models.forecast_daily_shipments(spark, altered_source)
    assert_same_rows(result.drop("actual_units"), altered_result.drop("actual_units"))


def test_quarter_forecast_outperforms_naive_baseline_with_calibrated_interval(
    spark, large_sample_folder
):
    forecasts = models.forecast_quarter_energy(spark, large_sample_folder).toPandas()
    errors = (
        forecasts[["forecast_gwh", "previous_gwh"]]
        .sub(forecasts.actual_gwh, axis=0)
        .abs()
        .sum()
    )
    assert len(forecasts) > 100
    assert errors.forecast_gwh < errors.previous_gwh
    assert (
        0.7
        < forecasts.actual_gwh.between(forecasts.lower_gwh, forecasts.upper_gwh).mean()
        < 0.9
    )


def test_quarter_forecast_handles_edge_cases_without_leakage(
    spark, as_if_large, odd_folder
):
    expected_sql = f"""
        {LATEST_REPORTS_CTE},
        energy AS (
            SELECT family_id, date_trunc('quarter', stock_date) AS start,
                units_shipped::HUGEINT * capacity_kwh AS kwh
            FROM counting JOIN products USING (product_id) WHERE family_id IS NOT NULL
        )
        SELECT family_id, sum(kwh) FILTER (start = '2025-10-01') / 1e6 AS previous,
            coalesce(sum(kwh) FILTER (start = '2026-01-01'), 0) / 1e6
        FROM energy GROUP BY ALL HAVING previous IS NOT NULL
    """
    result = models.forecast_quarter_energy(spark, odd_folder)
    assert_same_rows(
        result.select(result.columns[:3]), run_sql(expected_sql, odd_folder)
    )
    assert all(
        0 <= r.lower_gwh <= r.forecast_gwh <= r.upper_gwh < np.inf
        for r in result.collect()
    )
    altered_source = build_tables_with_altered_future(spark, odd_folder, "2025-12-31")
    altered_result = models.forecast_quarter_energy(spark, altered_source)
    assert collect_sorted_rows(result.drop("actual_gwh")) == collect_sorted_rows(
        altered_result.drop("actual_gwh")
    )


def test_quarter_forecast_extrapolates_growth_without_cap(spark):
    shipped = {"2025-07-01": 1, "2025-09-30": 2, "2025-10-01": 400, "2025-12-31": 600}
    reports = [
        report(n, day, units_shipped=units)
        for n, (day, units) in enumerate(shipped.items())
    ]
    source = make_source(spark, daily_inventory=reports, products=[product("P1")])
    run_rate_gwh = (1000 + 3 / 2) / (92 + 92 / 2) * 90 / 1000
    forecast = models.forecast_quarter_energy(spark, source).first().forecast_gwh
    assert forecast == pytest.approx(run_rate_gwh * 1000 / 3)


def test_risk_features_distinguish_stock_levels(spark):
    levels = (1000, 1001, 10**9)
    reports = [
        report(n, "2025-01-01", warehouse_id=f"W{n}", closing_stock=n) for n in levels
    ]
    features = build_risk_features(
        make_source(spark, daily_inventory=reports)["daily_inventory"]
    )
    assert len({row.above_trigger for row in features.collect()}) == len(levels)


def test_risk_model_has_high_auc_and_is_calibrated(spark, sample_folder):
    predictions = models.reorder_risk_model(spark, sample_folder).toPandas()
    positives = predictions.alert_within_week.sum()
    negatives = (~predictions.alert_within_week).sum()
    u_statistic = (
        predictions.risk.rank()[predictions.alert_within_week].sum()
        - positives * (positives + 1) / 2
    )
    assert min(positives, negatives) > 100
    assert u_statistic / (positives * negatives) > 0.8
    assert predictions.risk.mean() == pytest.approx(
        predictions.alert_within_week.mean(), rel=0.5
    )


def test_risk_model_handles_edge_cases_without_leakage(spark, as_if_large, odd_folder):
    expected_sql = f"""
        {LATEST_REPORTS_CTE}
        SELECT warehouse_id, product_id, stock_date, EXISTS (
            FROM counting n
            WHERE n.warehouse_id = c.warehouse_id AND n.product_id = c.product_id
                AND n.reorder_flag AND n.stock_date - c.stock_date BETWEEN 1 AND 7
        )
        FROM counting c WHERE NOT reorder_flag AND stock_date BETWEEN '2026-01-01' AND '2026-03-24'
    """
    result = models.reorder_risk_model(spark, odd_folder)
    assert_same_rows(result.drop("risk"), run_sql(expected_sql, odd_folder))
    assert {0 <= row.risk <= 1 for row in result.collect()} == {True}
    altered_result = models.reorder_risk_model(
        spark, build_tables_with_altered_future(spark, odd_folder, "2026-01-01")
    )
    first_day_results = (
        df.where("stock_date = '2026-01-01'") for df in (result, altered_result)
    )
    assert_same_rows(*(df.drop("alert_within_week") for df in first_day_results))


def test_risk_defaults_to_one_half_without_history(spark):
    source = make_source(
        spark, daily_inventory=[report(1, "2026-02-01", closing_stock=None)]
    )
    assert [row.risk for row in models.reorder_risk_model(spark, source).collect()] == [
        0.5
    ]


def get_clusters_with_profiles(spark, folder) -> tuple[pd.DataFrame, pd.DataFrame]:
    clusters = models.demand_pattern_clusters(spark, folder).toPandas()
    pairs = clusters.merge(
        run_sql(WEEKDAY_PROFILES_SQL, folder).to_pandas(), on=PAIR_KEYS, how="outer"
    )
    assert len(pairs) == len(clusters) > 0
    return pairs, pd.DataFrame([means / means.sum() for means in pairs.means])


def test_clusters_explain_most_variance(spark, sample_folder):
    pairs, profiles = get_clusters_with_profiles(spark, sample_folder)
    assert set(pairs.cluster) == {0, 1, 2, 3}
    assert (pairs.distance**2).sum() < 0.15 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_handles_edge_cases(spark, as_if_large, odd_folder):
    pairs, profiles = get_clusters_with_profiles(spark, odd_folder)
    centroid_offsets = profiles - profiles.groupby(pairs.cluster).transform("mean")
    assert np.allclose(pairs.distance, np.linalg.norm(centroid_offsets, axis=1))
    assert np.allclose(pairs.weekend_share, profiles[5] + profiles[6])


def test_identical_weekday_profiles_share_cluster_regardless_of_volume(spark):
    patterns = {
        "small": [2] * 5 + [0] * 2,
        "large": [900] * 5 + [0] * 2,
        "even": [5] * 7,
    }
    source = make_source(spark, daily_inventory=make_weekly_reports(patterns))
    clusters = models.demand_pattern_clusters(spark, source)
    assignments = dict(collect_sorted_rows(clusters.select("warehouse_id", "cluster")))
    assert assignments["small"] == assignments["large"] != assignments["even"]
