"""Stock levels derived from demand and capacity according to company policy."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions.arithmetic import (
    Operand,
    as_column,
    clamp_min,
    divide_truncated,
    prorate_half_even,
)
from stockwatt.functions.energy import KWH_PER_GWH


def stock_for_cover_days(
    units_shipped: Operand, period_days: Operand, cover_days: int
) -> Column:
    """Return the units needed for ``cover_days`` of average daily demand, rounded down.

    Negative net shipments (returns exceeding shipments) count as zero demand.
    """
    return divide_truncated(clamp_min(units_shipped, 0) * cover_days, period_days)


def storage_capacity_units(site_capacity: Operand, unit_capacity: Operand) -> Column:
    """Return a site's storage capacity in units of a product: at least 1, or null if unknown.

    ``site_capacity`` (annual GWh) and ``unit_capacity`` (kWh) are both expressed in hundredths.
    """
    stored_kwh_per_gwh = int(policy.STORAGE_SHARE * KWH_PER_GWH)
    capacity_units = divide_truncated(
        as_column(site_capacity) * stored_kwh_per_gwh, unit_capacity
    )
    return F.when(capacity_units < 1, 1).otherwise(capacity_units)


def utilization_pct(stock: Operand, capacity: Operand) -> Column:
    """Return stock as a percentage of capacity, clamped to 0-100 and rounded half-even to 0.01."""
    clamped_stock = F.least(clamp_min(stock, 0), as_column(capacity))
    basis_points = prorate_half_even(10_000, clamped_stock, capacity).cast(
        "decimal(5,0)"
    )
    return (basis_points * F.lit(Decimal("0.01"))).cast("decimal(6,2)")
