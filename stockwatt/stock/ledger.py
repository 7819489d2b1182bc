"""Stock balances recomputed from flows, and gap-filled daily time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions.arithmetic import null_to_zero
from stockwatt.operators import rollforward
from stockwatt.operators.latest import deduplicate_reports, pair_window
from stockwatt.operators.movements import get_valid_movements
from stockwatt.operators.ordered import cumulative_frame
from stockwatt.operators.quarters import (
    pair_quarter_window,
    quarter_cover,
    with_quarter_demand,
)
from stockwatt.sources.schemas import FLOW_COLUMNS, PAIR_KEYS, PAIR_DAY_KEYS
from stockwatt.sources.tables import Source, read_table


def compute_quarter_balances(reports: DataFrame) -> DataFrame:
    """Return the net ``change`` and quarter-to-date balance for each pair and reported day."""
    daily_reports = with_quarter_demand(
        deduplicate_reports(reports, "units_produced", "units_shipped")
    )
    net_change = null_to_zero("units_produced").cast("bigint") - null_to_zero(
        "units_shipped"
    )
    changes = daily_reports.withColumn("change", net_change)
    return rollforward.with_running_balance(changes, pair_quarter_window(), "change")


def stock_rollforward_quarterly(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute stock and unmet demand from reported production and shipments.

    Stock resets each quarter to nine days of that quarter's average demand. On each reported day,
    opening stock plus production minus shipments plus ``unmet_units`` equals ``rolled_stock``.
    """
    balances = compute_quarter_balances(
        read_table(spark, source, "daily_inventory")
    ).withColumn("start", quarter_cover(policy.OPENING_COVER_DAYS))
    stock = rollforward.floored_stock("start")
    unmet = rollforward.current_unmet_demand("start")
    return balances.select(
        *PAIR_DAY_KEYS,
        (stock - unmet - F.col("change")).alias("opening_stock"),
        stock.alias("rolled_stock"),
        unmet.alias("unmet_units"),
        rollforward.cumulative_unmet_demand("start").alias("cumulative_unmet"),
    )


def stock_rollforward_continuous(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock after each scanner event, starting at 0, never reset and floored at zero.

    Events are ordered by event time, not arrival time. The number of events per pair is unbounded,
    so high-volume pairs are split across multiple tasks.
    """
    movements = read_table(spark, source, "stock_movements")
    units = F.col("units").cast("bigint")
    changes = get_valid_movements(movements, ("produced", "shipped")).select(
        "movement_id",
        *PAIR_KEYS,
        "moved_at",
        F.when(F.col("flow") == "produced", units)
        .otherwise(-units)
        .alias("stock_change"),
    )
    return rollforward.roll_forward_in_blocks(
        changes, PAIR_KEYS, ["moved_at", "movement_id"], "stock_change"
    )


def dense_daily_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per pair for every day from its first report to its last.

    Missing flows are filled with 0 to preserve totals, and closing stock is forward-filled. Each
    report is exploded into the days up to the next report, which avoids a calendar join.
    """
    reports = read_table(spark, source, "daily_inventory")
    filled_stock = F.last("closing_stock", ignorenulls=True).over(
        cumulative_frame(pair_window())
    )
    end_date = F.coalesce(
        F.date_sub(F.lead("stock_date").over(pair_window()), 1), "stock_date"
    )
    dense_reports = (
        deduplicate_reports(reports, *FLOW_COLUMNS, "closing_stock")
        .withColumns({"closing_stock": filled_stock, "until": end_date})
        .withColumn("day", F.explode(F.sequence("stock_date", "until")))
    )
    was_reported = F.col("day") == F.col("stock_date")
    return dense_reports.select(
        *PAIR_KEYS,
        F.col("day").alias("stock_date"),
        was_reported.alias("was_reported"),
        *(
            null_to_zero(F.when(was_reported, F.col(flow))).alias(flow)
            for flow in FLOW_COLUMNS
        ),
        "closing_stock",
    )
