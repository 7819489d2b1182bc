"""Field widths and strict string parsers that return null for invalid input.

Spark's casts are lenient: they accept ``+5``, ``2026-4-1``, ``yes`` and padding of any kind.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def field_width(field: StructField) -> Column:
    """Count the code points in a string, or the digits in a number's integer part."""
    if isinstance(field.dataType, StringType):
        return F.length(field.name)
    return F.length(F.abs(F.col(field.name).cast("bigint")).cast("string"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(
        text.rlike(DATE_PATTERN) & ~text.startswith("0000"), text.try_cast("date")
    )


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional minus sign."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    return F.when(text.rlike(r"(?i)\A(true|false)\z"), text.try_cast("boolean"))


def parse_percentage(text: Column) -> Column:
    """Parse a plain decimal whose absolute value is below 10000 after rounding to two places."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(6,2)"))
