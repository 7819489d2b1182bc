"""Matching of order lines to shipments, and priority-based supply allocation.

A shipment references an order and product but not a line, and may leave from any site. Lines with
the same order and product are therefore prioritized by promised date, then by id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import Operand, clamp_min, null_to_zero
from stockwatt.functions.periods import utc_date
from stockwatt.operators.movements import movement_rejection_reason
from stockwatt.operators.ordered import with_running_sums

ORDER_PRODUCT_KEYS = ("order_id", "product_id")
PRIORITY_COLUMNS = ("promised_date", "order_line_id")


def is_valid_order_line() -> Column:
    """Return whether an order line has a product and a positive quantity."""
    return F.isnotnull("product_id") & (F.col("ordered_units") > 0)


def is_order_shipment() -> Column:
    """Return whether a movement is a valid shipment or shipment reversal for an order."""
    return movement_rejection_reason(["shipped"]).isNull() & F.isnotnull("order_id")


def get_promised_lines(orders: DataFrame) -> DataFrame:
    """Return deduplicated valid order lines that have a promised date."""
    return orders.filter(
        is_valid_order_line() & F.isnotnull("promised_date")
    ).distinct()


def get_order_shipments(movements: DataFrame) -> DataFrame:
    """Return deduplicated order shipments with their ``units`` and UTC ship date (``day``)."""
    shipments = movements.filter(is_order_shipment())
    ship_date = utc_date("moved_at").alias("day")
    return shipments.select(
        "movement_id", *ORDER_PRODUCT_KEYS, "units", ship_date
    ).distinct()


def allocated_units(supply: Operand, units_col: str, cumulative_col: str) -> Column:
    """Return a line's allocation of ``supply``, given cumulative demand including that line."""
    return F.least(
        clamp_min(null_to_zero(supply) - F.col(cumulative_col) + F.col(units_col), 0),
        F.col(units_col),
    )


def allocate_by_priority(
    lines: DataFrame, supplies: DataFrame, keys: Sequence[str], units_col: str
) -> DataFrame:
    """Allocate ``supply`` to lines in priority order per ``keys``, adding a ``served`` column.

    Supply with a ``promised_date`` is available only to lines promised on or after that date.
    Running sums over the union of both inputs avoid a join and let a large group span many tasks.
    """
    combined = lines.unionByName(supplies, allowMissingColumns=True)
    running_totals = with_running_sums(
        combined, keys, PRIORITY_COLUMNS, supplied="supply", queued=units_col
    )
    served = allocated_units("supplied", units_col, "queued").alias("served")
    return running_totals.filter(F.isnotnull("order_line_id")).select(
        *lines.columns, served
    )
