"""Published quarterly totals, and measures computed across the days or quarters of a series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import null_to_zero
from stockwatt.functions.periods import (
    QUARTER_NAMES,
    count_quarter_days,
    quarter_index,
    quarter_start,
)
from stockwatt.functions.stock_levels import stock_for_cover_days
from stockwatt.operators.ordered import unbounded_frame
from stockwatt.sources.schemas import PAIR_QUARTER_KEYS


def get_family_targets(deployments: DataFrame) -> DataFrame:
    """Return each family's ``total_gwh`` per quarter, excluding rows such as full-year totals."""
    quarter_number = F.array_position(F.lit(list(QUARTER_NAMES)), F.col("quarter_name"))
    first_month = F.when(quarter_number > 0, quarter_number * 3 - 2).cast("int")
    return deployments.filter(F.col("quarter_name").isin(*QUARTER_NAMES)).select(
        "family_id",
        F.make_date("cal_year", first_month, F.lit(1)).alias("quarter_start"),
        F.concat_ws(" ", "quarter_name", "cal_year").alias("quarter_label"),
        "total_gwh",
    )


def get_company_targets(deployments: DataFrame) -> DataFrame:
    """Sum ``total_gwh`` over all families, for each quarter with at least one non-null value."""
    return (
        get_family_targets(deployments)
        .filter(F.col("total_gwh").isNotNull())
        .groupBy("quarter_label", "quarter_start")
        .agg(F.sum("total_gwh").alias("total_gwh"))
    )


def quarter_lag_window(keys: Sequence[str], offset: int = 1) -> WindowSpec:
    """Return a window over the row exactly ``offset`` quarters earlier in a quarterly series.

    Unlike ``lag``, the frame is empty after a gap instead of holding an older quarter. A negative
    offset looks ahead.
    """
    return (
        Window.partitionBy(*keys)
        .orderBy(quarter_index())
        .rangeBetween(-offset, -offset)
    )


def collect_daily_map(date_column: str, value: Column | str) -> Column:
    """Collect one quarter of a daily series (at most 92 rows) into a map from date to value.

    The quarter can then be joined as one row and exploded afterwards, which avoids shuffling both
    the daily rows and the missing days between them.
    """
    return F.map_from_entries(F.collect_list(F.struct(date_column, value)))


def pair_quarter_window() -> WindowSpec:
    """Return the window over a pair's days in one quarter (at most 92), ordered by date."""
    return Window.partitionBy(*PAIR_QUARTER_KEYS).orderBy("stock_date")


def with_quarter_demand(daily_df: DataFrame) -> DataFrame:
    """Add ``quarter_start``, ``quarter_days`` and the pair's ``quarter_shipped`` to each daily row."""
    quarter_shipped = null_to_zero(
        F.sum("units_shipped").over(unbounded_frame(pair_quarter_window()))
    )
    return (
        daily_df.select("*", quarter_start("stock_date"))
        .withColumn("quarter_shipped", quarter_shipped)
        .withColumn("quarter_days", count_quarter_days())
    )


def quarter_cover(cover_days: int) -> Column:
    """Return the stock needed for ``cover_days`` at the demand from ``with_quarter_demand``."""
    return stock_for_cover_days("quarter_shipped", "quarter_days", cover_days)
