"""Stock roll-forward with a floor at zero, computed without iteration.

``stock = max(0, previous + change)`` looks sequential, but the cumulative adjustment from the floor
equals the largest shortfall of the unfloored balance so far. A running sum and its running minimum
therefore give every row's stock (Lindley's recursion in closed form).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import Operand, as_column, clamp_min, null_to_zero
from stockwatt.operators import ordered
from stockwatt.session import materialize


def with_running_balance(
    df: DataFrame, window: WindowSpec, change: Operand
) -> DataFrame:
    """Add the running ``balance`` of ``change`` and its minimum over preceding rows, ``earlier_low``.

    Neither depends on the opening stock, so one pass supports any number of opening stock rules.
    """
    balance = F.sum(as_column(change)).over(ordered.cumulative_frame(window))
    preceding_min = F.min("balance").over(ordered.preceding_frame(window))
    return df.withColumn("balance", balance).withColumn("earlier_low", preceding_min)


def cumulative_unmet_demand(opening_stock: Operand) -> Column:
    """Return the unmet demand through the current row; requires ``with_running_balance``."""
    return clamp_min(-F.least("balance", "earlier_low") - as_column(opening_stock), 0)


def current_unmet_demand(opening_stock: Operand) -> Column:
    """Return the unmet demand of the current row only; requires ``with_running_balance``."""
    return cumulative_unmet_demand(opening_stock) - clamp_min(
        -F.col("earlier_low") - as_column(opening_stock), 0
    )


def floored_stock(opening_stock: Operand) -> Column:
    """Return the stock after each row; requires ``with_running_balance`` and ``opening_stock >= 0``."""
    return (
        as_column(opening_stock)
        + F.col("balance")
        + cumulative_unmet_demand(opening_stock)
    )


def roll_forward_in_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], change: str
) -> DataFrame:
    """Roll stock forward from 0 over groups of any size, adding ``stock_after`` and ``unmet_units``.

    A block affects stock only through its net change and its minimum balance, so applying the same
    closed form to those two values gives each block's opening stock.
    """
    blocks_df = ordered.assign_range_blocks(df, keys, order_by)
    balances_df = materialize(
        with_running_balance(blocks_df, ordered.block_window(keys, order_by), change)
    )
    preceding_window = ordered.preceding_blocks_window(keys)
    summaries_df = (
        balances_df.groupBy(*keys, ordered.BLOCK_COLUMN)
        .agg(F.sum(change).alias("net"), F.min("balance").alias("low"))
        .withColumn("start", null_to_zero(F.sum("net").over(preceding_window)))
    )
    shortfall = clamp_min(
        -F.min(F.col("start") + F.col("low")).over(preceding_window), 0
    )
    with_opening_df = ordered.propagate_across_blocks(
        balances_df, summaries_df, keys, {"opening": F.col("start") + shortfall}
    )
    return with_opening_df.select(
        *df.columns,
        floored_stock(null_to_zero("opening")).alias("stock_after"),
        current_unmet_demand(null_to_zero("opening")).alias("unmet_units"),
    )
