"""Test the shared operators against simple reference implementations on skewed data."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockwatt.operators import ordered
from stockwatt.operators.allocation import spread_over_days
from stockwatt.operators.components import find_connected_components
from stockwatt.operators.joins import (
    LOOKUP_JOIN_TYPES,
    join_lookup,
    join_lookups,
    with_group_aggregates,
)
from stockwatt.operators.latest import deduplicate_reports
from stockwatt.operators.rollforward import roll_forward_in_blocks
from stockwatt.operators.verification import VerificationError, require_equal_totals
from tests.support import make_source, report, collect_sorted_rows

ROWS = 3000


@pytest.fixture
def skewed(spark, as_if_large):
    rng = Random(3)
    keys = rng.choices(["a", "hot", "m", "z"], weights=[1, 16, 2, 1], k=ROWS)
    rows = [(key, step, rng.randint(-10, 9)) for step, key in enumerate(keys)]
    return spark.createDataFrame(
        rng.sample(rows, ROWS), "key string, step int, change bigint"
    )


def get_max_partition_size(df) -> int:
    return max(
        Counter(df.select(F.spark_partition_id(), "*").rdd.keys().collect()).values()
    )


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    df = skewed.replace("z", None)
    lookup = spark.createDataFrame(
        [("hot", 1), ("a", None), (None, 3)], "key string, size int"
    )
    assert collect_sorted_rows(
        join_lookup(df, lookup, "key", how)
    ) == collect_sorted_rows(df.join(lookup, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_two_large_lookups_match_sequential_joins(spark, skewed, how):
    key_lookup = spark.createDataFrame(
        [("hot", 1), ("a", None)], "key string, size int"
    )
    change_lookup = spark.createDataFrame(
        [(-1, "down"), (0, "flat")], "change bigint, word string"
    )
    expected = skewed.join(key_lookup, "key", how).join(change_lookup, "change", how)
    actual = join_lookups(skewed, {"key": key_lookup, "change": change_lookup}, how)
    assert collect_sorted_rows(actual.select(*expected.columns)) == collect_sorted_rows(
        expected
    )


def test_salted_lookup_distributes_hot_key_across_partitions(spark, skewed):
    lookup = spark.createDataFrame([("hot",)], "key string")
    assert get_max_partition_size(skewed.join(lookup, "key")) > 0.75 * ROWS
    assert get_max_partition_size(join_lookup(skewed, lookup, "key")) < 0.4 * ROWS


def test_aqe_splits_partitions_still_skewed_after_salting(
    spark, as_if_large, configure, capsys
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        }
    )
    duplicates = spark.range(100_000, numPartitions=8).select(
        F.least("id", F.lit(1)).alias("key")
    )
    totals = (
        join_lookup(duplicates, duplicates.groupBy("key").count(), "key")
        .groupBy("key")
        .sum("count")
    )
    assert sorted(totals.collect()) == [(0, 1), (1, 99_999**2)]
    totals.explain()
    assert "skew=true" in capsys.readouterr().out


def test_lookup_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        join_lookup(skewed, skewed, "key", "full")


def test_group_aggregates_match_window_without_partition_skew(skewed):
    actual = with_group_aggregates(skewed, ["key"], "step", net=F.sum("change"))
    expected = skewed.withColumn("net", F.sum("change").over(Window.partitionBy("key")))
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert get_max_partition_size(actual) < 0.3 * ROWS


def test_range_blocks_split_hot_key(skewed):
    sizes = (
        ordered.assign_range_blocks(skewed, ["key"], ["step"])
        .groupBy("key", ordered.BLOCK_COLUMN)
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < 0.3 * ROWS


def test_running_sums_and_maxima_carry_across_blocks(skewed):
    summed = ordered.with_running_sums(skewed, ["key"], ["step"], balance="change")
    balance, peak = Counter(), {}
    actual = collect_sorted_rows(
        ordered.with_running_maxima(summed, ["key"], ["step"], peak="balance")
    )
    assert len(actual) == ROWS
    for key, _, change, *running_values in actual:
        balance[key] += change
        peak[key] = max(balance[key], peak.get(key, balance[key]))
        assert running_values == [balance[key], peak[key]]


@pytest.mark.parametrize("descending", [False, True])
def test_tied_values_share_a_rank(skewed, descending):
    ranked = ordered.with_ranks(skewed, descending=descending, place="change").collect()
    counts = Counter(row.change for row in ranked)
    assert counts.total() == ROWS
    for row in ranked:
        other_values = (value for value in counts if value != row.change)
        assert row.place == 1 + sum(
            counts[v] for v in other_values if (v > row.change) == descending
        )


@pytest.mark.parametrize("drift", [0, 1])
def test_stock_floored_at_zero_carries_across_blocks(skewed, drift):
    df = skewed.withColumn("change", F.col("change") + F.col("step") % 2 * drift)
    stock = defaultdict(int)
    actual = collect_sorted_rows(
        roll_forward_in_blocks(df, ["key"], ["step"], "change")
    )
    assert len(actual) == ROWS
    for key, _, change, closing_stock, unmet_demand in actual:
        assert unmet_demand == max(0, -stock[key] - change)
        stock[key] = max(0, stock[key] + change)
        assert closing_stock == stock[key]


def test_connected_components_of_chain_star_and_ring_graphs(spark, as_if_large):
    nodes = Random(5).sample(range(10_000), 460)
    chain = nodes[:200]
    star = nodes[200:450]
    ring = nodes[450:459]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(ring + ring),
    ]
    edges.append((nodes[-1], nodes[-1]))
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    roots = find_connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_sorted_rows(roots) == sorted(expected)


def test_deduplication_keeps_latest_report_even_with_null_value(spark):
    reports = [report(2, "2025-01-01", closing_stock=None), report(1, "2025-01-01")]
    df = make_source(spark, daily_inventory=reports)["daily_inventory"]
    assert collect_sorted_rows(
        deduplicate_reports(df, "closing_stock").select("closing_stock")
    ) == [(None,)]


def test_daily_allocation_preserves_totals_and_assigns_remainder_to_first_day(spark):
    start = date(2025, 1, 1)
    amounts = [0, 1, 45, 46, 135, 10**17]
    totals = spark.createDataFrame(
        [(amount, 1, start) for amount in amounts],
        "amount long, family_id long, quarter_start date",
    )
    weight = {
        "family_id": 1,
        "plan_date": date(2025, 2, 1),
        "produced_weight": Decimal("-3"),
    }
    weights = make_source(spark, day_weights=[weight])["day_weights"]
    rows_by_amount = defaultdict(list)
    for row in (
        spread_over_days(totals, weights, ["amount"], "amount")
        .sort("plan_date")
        .collect()
    ):
        rows_by_amount[row.amount].append(row)
    for amount in amounts:
        assert sum(row.units_shipped for row in rows_by_amount[amount]) == amount
        assert (
            sum(row.units_produced for row in rows_by_amount[amount])
            == amount * 105 // 100
        )
        assert (
            sum(row.units_received for row in rows_by_amount[amount])
            == amount * 110 // 100
        )
    assert [row.units_shipped for row in rows_by_amount[45]] == [45] + [0] * 89
    assert [row.units_shipped for row in rows_by_amount[135]] == [-43] + [2] * 89


def test_verification_detects_misallocated_and_missing_units(spark):
    def make_totals(*rows):
        return spark.createDataFrame(rows, "key string, units int")

    expected = make_totals(("a", 3), (None, 2))
    require_equal_totals(
        make_totals(("a", 1), ("a", 2), (None, 2)), expected, ["key"], ["units"]
    )
    for mismatched in (make_totals(("a", 2), (None, 3)), make_totals(("a", 3))):
        with pytest.raises(VerificationError):
            require_equal_totals(mismatched, expected, ["key"], ["units"])
