"""Calendar arithmetic that does not depend on the session's time zone or locale.

Jobs group by a period's start date and format its label afterwards: dates are cheaper to shuffle
than strings and sort chronologically, unlike labels such as ``Q3 2025``.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import as_column, divide_truncated

QUARTER_NAMES = ("Q1", "Q2", "Q3", "Q4")
ALL_TIME = "ALL"
DAYS_PER_WEEK = 7
SATURDAY = 5
MICROS_PER_DAY = 86_400_000_000


def quarter_start(date_col: Column | str) -> Column:
    """Return the first day of the calendar quarter, aliased as ``quarter_start``."""
    return F.trunc(date_col, "quarter").alias("quarter_start")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, aliased as ``month_start``."""
    return F.trunc(date_col, "month").alias("month_start")


def count_quarter_days(start: Column | str = "quarter_start") -> Column:
    """Count the calendar days in the quarter that begins on ``start``."""
    return F.datediff(F.add_months(start, 3), start)


def list_quarter_dates(start: Column | str = "quarter_start") -> Column:
    """Return an array of the dates in the quarter that begins on ``start``."""
    return F.sequence(start, F.date_sub(F.add_months(start, 3), 1))


def quarter_name(date_col: Column | str) -> Column:
    """Format a date's quarter like ``Q3``."""
    return F.concat(F.lit("Q"), F.quarter(date_col).cast("string"))


def quarter_label(date_col: Column | str = "quarter_start") -> Column:
    """Format a date's quarter like ``Q3 2025``, aliased as ``quarter_label``."""
    label = F.concat(
        quarter_name(date_col), F.lit(" "), F.year(date_col).cast("string")
    )
    return label.alias("quarter_label")


def quarter_sort_key(label_col: str) -> Column:
    """Build a (year, quarter) sort key, since labels like ``Q3 2025`` do not sort by date."""
    return F.struct(F.right(label_col, F.lit(4)), label_col)


def year_month(date_col: Column | str = "month_start") -> Column:
    """Format a date's month like ``2025-07``, aliased as ``year_month``."""
    return F.date_format(date_col, "yyyy-MM").alias("year_month")


def month_name(date_col: Column | str) -> Column:
    """Return the English month name, aliased as ``month_name``."""
    return F.date_format(date_col, "MMMM").alias("month_name")


def date_key(date_col: Column | str) -> Column:
    """Format a date like ``2025-07-31``, aliased as ``date_key``."""
    return as_column(date_col).cast("string").alias("date_key")


def quarter_index(date_col: Column | str = "quarter_start") -> Column:
    """Return an index that increases by 1 each quarter, including across year boundaries."""
    return F.year(date_col) * 4 + F.quarter(date_col)


def month_index(date_col: Column | str = "month_start") -> Column:
    """Return an index that increases by 1 each month, including across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)


def iso_year(date_col: Column | str) -> Column:
    """Return the ISO week-numbering year, aliased as ``iso_year``."""
    return F.extract(F.lit("YEAROFWEEK"), date_col).alias("iso_year")


def is_weekend(date_col: Column | str) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(date_col) >= SATURDAY


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp_col)
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(divide_truncated(midnight, MICROS_PER_DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return F.lit(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))


def parse_quarter(label: str) -> date:
    """Parse a label like ``Q3 2025`` into the quarter's start date."""
    quarter, _, year = label.partition(" ")
    if quarter not in QUARTER_NAMES or not year.isdecimal():
        raise ValueError(f"Expected a quarter like 'Q3 2025', got {label!r}.")
    return date(int(year), 3 * QUARTER_NAMES.index(quarter) + 1, 1)
