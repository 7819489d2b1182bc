"""Tests comparing approximate aggregations with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from stockwatt import demand
from stockwatt.demand.estimates import REPORT_SAMPLE
from stockwatt.sources.store import Store
from stockwatt.sources.tables import snapshot
from tests.support import make_source, utc_timestamp, collect_sorted_rows, run_sql, site

QUARTER_LABEL_SQL = "'Q' || quarter(stock_date) || ' ' || year(stock_date)"


@pytest.fixture(params=["large_sample_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_within_rank_tolerance(spark, as_if_large, folder):
    exact_sql = f"""
        SELECT country, {QUARTER_LABEL_SQL}, list_sort(list(capacity_utilization_pct::DOUBLE))
        FROM daily_inventory JOIN warehouses USING (warehouse_id)
        WHERE capacity_utilization_pct IS NOT NULL GROUP BY ALL
    """
    actual_rows = collect_sorted_rows(
        demand.approx_utilization_percentiles(spark, folder)
    )
    for row, (*group_key, values) in zip(
        actual_rows, collect_sorted_rows(run_sql(exact_sql, folder)), strict=True
    ):
        assert row[:3] == (*group_key, len(values))
        for quantile, estimate in zip((0.10, 0.50, 0.95), row[3:]):
            min_rank = max(math.floor((quantile - 0.002) * len(values)), 1)
            max_rank = math.ceil((quantile + 0.002) * len(values))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_distinct_orders_is_exact_at_low_cardinality(spark, as_if_large, folder):
    exact_sql = """
        WITH shipped AS (
            SELECT *,
                unnest([strftime(make_timestamp(epoch_us(moved_at)), '%Y-%m'), 'ALL']) AS period
            FROM stock_movements JOIN warehouses USING (warehouse_id)
            WHERE order_id IS NOT NULL AND lower(trim(movement_type, ' ')) = 'shipped'
        )
        SELECT country, period, count(DISTINCT order_id) FROM shipped GROUP BY ALL
    """
    assert collect_sorted_rows(
        demand.approx_distinct_orders(spark, folder)
    ) == collect_sorted_rows(run_sql(exact_sql, folder))


def test_approx_distinct_orders_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    def estimate_order_counts(num_events: int, num_partitions: int):
        movements_df = spark.range(num_events, numPartitions=num_partitions).select(
            F.lit("W1").alias("warehouse_id"),
            F.lit("shipped").alias("movement_type"),
            (F.col("id") % 300_000).alias("order_id"),
            F.lit(utc_timestamp("2026-01-15")).alias("moved_at"),
        )
        source = {
            **make_source(spark, warehouses=[site("W1")]),
            "stock_movements": movements_df,
        }
        return [
            row[-1]
            for row in collect_sorted_rows(demand.approx_distinct_orders(spark, source))
        ]

    without_duplicates = estimate_order_counts(300_000, 2)
    assert without_duplicates == pytest.approx([300_000] * 2, rel=0.03)
    assert without_duplicates == estimate_order_counts(1_000_000, 7)


def test_sample_estimate_is_within_four_standard_errors(spark, folder, tmp_path):
    exact_sql = f"""
        WITH rated AS (
            SELECT stock_date, units_shipped::DOUBLE * capacity_kwh / 1e6 AS gwh
            FROM daily_inventory JOIN products USING (product_id) WHERE gwh IS NOT NULL
        )
        SELECT {QUARTER_LABEL_SQL}, count(*), sum(gwh), sum(gwh * gwh) FROM rated GROUP BY ALL
    """
    actual_rows = collect_sorted_rows(
        demand.sampled_quarter_energy(spark, folder, tmp_path)
    )
    for row, expected in zip(
        actual_rows, collect_sorted_rows(run_sql(exact_sql, folder)), strict=True
    ):
        (*label_and_count, sample_size, estimate), (
            label,
            num_reports,
            total_gwh,
            sum_of_squares,
        ) = (row, expected)
        assert label_and_count == [label, num_reports]
        assert abs(sample_size - 0.1 * num_reports) <= 4 * 0.3 * math.sqrt(num_reports)
        assert abs(estimate - total_gwh) <= 4 * 3 * math.sqrt(sum_of_squares)
    assert Store(spark, tmp_path).read(REPORT_SAMPLE).count() == sum(
        row[2] for row in actual_rows
    )


def test_sampling_is_independent_of_row_order(spark, odd_folder):
    source = snapshot(spark, odd_folder, ["daily_inventory", "products"])
    shuffled = {**source, "daily_inventory": source["daily_inventory"].repartition(5)}
    baseline_df, shuffled_df = (
        demand.sampled_quarter_energy(spark, tables) for tables in (source, shuffled)
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(shuffled_df)
