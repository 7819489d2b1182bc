"""Conversions between unit counts, energy and monetary value.

Energy is summed and compared in kWh, as an exact decimal of scale 2.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions.arithmetic import Operand, as_column, total

KWH_PER_GWH = 1_000_000
MWH_PER_GWH = 1_000


def units_to_kwh(units: Operand) -> Column:
    """Convert a unit count to exact kWh using the row's ``capacity_kwh``."""
    return as_column(units) * F.col("capacity_kwh")


def total_kwh(name: str) -> Column:
    """Sum a kWh column, keeping its name and using a decimal type that later sums do not widen."""
    return total(name).cast("decimal(38,2)").alias(name)


def gwh_to_kwh(energy_gwh: Operand) -> Column:
    """Convert a decimal number of GWh to exact kWh."""
    return as_column(energy_gwh) * KWH_PER_GWH


def kwh_to_gwh(energy_kwh: Operand) -> Column:
    """Convert exact kWh to the nearest double in GWh."""
    # Reduce the precision first: at a sum's full 38 digits, Spark would reduce the product's scale.
    narrowed = as_column(energy_kwh).cast("decimal(30,2)")
    return (narrowed * F.lit(1 / Decimal(KWH_PER_GWH))).cast("double")


def kwh_to_usd(
    energy_kwh: Operand, usd_per_kwh: Decimal = policy.BLENDED_USD_PER_KWH
) -> Column:
    """Convert exact kWh to a USD value, as a double."""
    return (as_column(energy_kwh) * F.lit(usd_per_kwh)).cast("double")
