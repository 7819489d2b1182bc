"""Allocation of integer quarterly totals to the days of the quarter, preserving each total."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions.arithmetic import (
    clamp_min,
    to_hundredths,
    null_to_zero,
    prorate_half_even,
    multiply_truncated,
)
from stockwatt.functions.periods import (
    list_quarter_dates,
    count_quarter_days,
    quarter_start,
)
from stockwatt.operators.joins import join_large_lookup
from stockwatt.operators.ordered import unbounded_frame
from stockwatt.operators.quarters import collect_daily_map
from stockwatt.sources.schemas import FLOWS

# Default and minimum day weights, in hundredths.
DEFAULT_WEIGHT = 100
MIN_WEIGHT = 10
# Sized so that a task's daily rows sort in memory and fill one CSV file.
TOTALS_PER_TASK = 10_000


def planned_units(shipped: Column | str, flow: str) -> Column:
    """Return the planned units of ``flow`` for ``shipped`` units, truncated to an integer."""
    return multiply_truncated(shipped, policy.FLOW_FACTORS[flow])


def allocation_window(keys: Sequence[str]) -> WindowSpec:
    """Return the window over the days of one allocated total; it needs no extra shuffle or sort."""
    return Window.partitionBy("quarter_start", *keys).orderBy("plan_date")


def estimate_allocation_partitions(totals: DataFrame) -> int:
    """Estimate the partitions to allocate materialized ``totals``, as a multiple of the core count."""
    num_cores = totals.sparkSession.sparkContext.defaultParallelism
    return num_cores * math.ceil(totals.count() / (num_cores * TOTALS_PER_TASK))


def spread_over_days(
    totals: DataFrame,
    day_weights: DataFrame,
    keys: Sequence[str],
    shipped: str,
    tasks: int | None = None,
) -> DataFrame:
    """Explode each total into one row per ``plan_date`` of its quarter, with the three flows.

    ``totals`` has one row per ``keys`` and ``quarter_start``, a ``family_id`` to join the weights
    on, and a non-negative ``shipped`` column. Each day gets its weighted share, rounded half to
    even, and the first day absorbs the rounding difference, even if that makes it negative. Totals
    are repartitioned before the explode, so the daily rows are never shuffled. Spark sizes that
    shuffle from the totals alone, unless ``tasks`` sets the partition count.
    """
    weights_df = _build_quarter_weights(day_weights)
    weighted_df = join_large_lookup(
        totals, weights_df, ["family_id", "quarter_start"], "left"
    )
    default_weight_sum = count_quarter_days() * DEFAULT_WEIGHT
    partition_keys = ("quarter_start", *keys)
    partitioned_df = (
        weighted_df.repartition(tasks, *partition_keys)
        if tasks
        else weighted_df.repartition(*partition_keys)
    )
    quarterly_df = partitioned_df.select(
        *totals.columns,
        "curve",
        *(planned_units(shipped, flow).alias(f"{flow}_total") for flow in FLOWS),
        *(
            (default_weight_sum + null_to_zero(f"{flow}_excess")).alias(f"{flow}_sum")
            for flow in FLOWS
        ),
    )
    # Sorting here makes Spark evaluate the sums above once per total instead of once per day, and
    # leaves the exploded rows already in window order.
    sorted_df = quarterly_df.sortWithinPartitions(*partition_keys)
    daily_df = sorted_df.withColumn(
        "plan_date", F.explode(list_quarter_dates())
    ).withColumn("weights", F.try_element_at("curve", "plan_date"))
    shares_df = daily_df.select(
        *totals.columns,
        "plan_date",
        *(f"{flow}_total" for flow in FLOWS),
        *(_rounded_share(flow).alias(flow) for flow in FLOWS),
    )
    quarter_window = unbounded_frame(allocation_window(keys))
    adjusted_units = (
        _adjust_for_rounding(flow, quarter_window).alias(f"units_{flow}")
        for flow in FLOWS
    )
    return shares_df.select(*totals.columns, "plan_date", *adjusted_units)


def _build_quarter_weights(day_weights: DataFrame) -> DataFrame:
    """Build a map of day weights per family and quarter, with their total excess over the default."""
    weights_df = day_weights.select(
        "family_id", "plan_date", *(_clamped_weight(flow).alias(flow) for flow in FLOWS)
    )
    return weights_df.groupBy("family_id", quarter_start("plan_date")).agg(
        collect_daily_map("plan_date", F.struct(*FLOWS)).alias("curve"),
        *(
            F.sum(F.col(flow) - DEFAULT_WEIGHT).alias(f"{flow}_excess")
            for flow in FLOWS
        ),
    )


def _clamped_weight(flow: str) -> Column:
    weight = F.coalesce(to_hundredths(f"{flow}_weight"), F.lit(DEFAULT_WEIGHT))
    return clamp_min(weight, MIN_WEIGHT)


def _rounded_share(flow: str) -> Column:
    weight = F.coalesce(F.col("weights")[flow], F.lit(DEFAULT_WEIGHT))
    return prorate_half_even(f"{flow}_total", weight, f"{flow}_sum")


def _adjust_for_rounding(flow: str, quarter: WindowSpec) -> Column:
    remainder = F.col(f"{flow}_total") - F.sum(flow).over(quarter)
    return F.col(flow) + F.when(
        F.col("plan_date") == F.col("quarter_start"), remainder
    ).otherwise(0)
