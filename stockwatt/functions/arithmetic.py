"""Division and rounding without floating-point error.

Spark's ``avg`` of integers returns a double, and its decimal division rounds the quotient.
Either can change the result at or near a rounding tie, so values that are rounded, floored or
compared use integer division. Doubles are used only in the final step of an unrounded result.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str | int | Decimal


def as_column(value: Operand) -> Column:
    """Convert to a Column, treating strings as column names and numbers as literals."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def null_to_zero(value: Operand) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(value), F.lit(0))


def clamp_min(value: Operand, lower_bound: Operand) -> Column:
    """Clamp ``value`` to at least ``lower_bound``; null also becomes ``lower_bound``."""
    return F.greatest(as_column(value), as_column(lower_bound))


def total(value: Operand) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return null_to_zero(F.sum(as_column(value)))


def divide_truncated(numerator: Operand, denominator: Operand) -> Column:
    """Divide integers or decimals exactly and truncate toward zero; null for a zero denominator."""
    divisor = as_column(denominator)
    return F.call_function("div", as_column(numerator), F.when(divisor != 0, divisor))


def multiply_truncated(value: Operand, factor: Decimal) -> Column:
    """Multiply exactly by ``factor`` and truncate toward zero."""
    return (as_column(value) * F.lit(factor)).cast("bigint")


def to_hundredths(value: Operand) -> Column:
    """Convert a decimal of scale 2 to integer hundredths, which are much faster to divide."""
    return multiply_truncated(value, Decimal(100))


def rounded_ratio(numerator: Operand, denominator: Operand, digits: int) -> Column:
    """Divide exactly and round once to ``digits`` decimal places, with ties away from zero.

    Half-up rounding depends only on the first dropped digit, so the quotient is truncated after it.
    """
    scale_factor = Decimal(10) ** (digits + 1)
    truncated = divide_truncated(
        as_column(numerator) * F.lit(scale_factor), denominator
    )
    return F.round(truncated * F.lit(1 / scale_factor), digits)


def rounded_percent(part: Operand, whole: Operand, digits: int = 1) -> Column:
    """Return ``100 * part / whole`` as a double, rounded once with ties away from zero."""
    return rounded_ratio(as_column(part) * F.lit(Decimal(100)), whole, digits).cast(
        "double"
    )


def prorate_half_even(amount: Operand, part: Operand, whole: Operand) -> Column:
    """Round ``amount * part / whole`` to an integer using half-even (banker's) rounding.

    All arguments must be non-negative integers, with ``part <= whole`` and ``whole`` positive.
    Multiples of ``whole`` are split off ``amount`` first, so a large amount does not overflow.
    """
    amount, part, whole = (
        as_column(value).cast("bigint") for value in (amount, part, whole)
    )
    scaled_remainder = amount % whole * part
    quotient = divide_truncated(amount, whole) * part + divide_truncated(
        scaled_remainder, whole
    )
    return quotient + (scaled_remainder % whole * 2 + quotient % 2 > whole).cast(
        "bigint"
    )


def safe_divide(numerator: Operand, denominator: Operand) -> Column:
    """Return the quotient as an unrounded double, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: Operand, whole: Operand) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``, or null if ``whole`` is zero."""
    return safe_divide(as_column(part).cast("double") * 100, whole)


def percent_change(current: Operand, base: Operand) -> Column:
    """Return the unrounded percentage change from ``base``, or null if ``base`` is zero."""
    return percent(as_column(current) - as_column(base), base)
