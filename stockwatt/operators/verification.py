"""Data quality checks that a job runs on its written output before publishing it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwatt.operators.totals import sum_by_keys

MAX_EXAMPLES = 5


class VerificationError(Exception):
    """Raised when a job's output fails verification and is therefore not published."""


def require_none(faults: DataFrame, problem: str) -> None:
    """Raise ``VerificationError`` with a few example rows if ``faults`` is not empty."""
    examples = faults.orderBy(*faults.columns).take(MAX_EXAMPLES)
    if examples:
        raise VerificationError(
            f"{problem}, for example: {[row.asDict() for row in examples]}"
        )


def require_equal_totals(
    actual: DataFrame, expected: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> None:
    """Raise ``VerificationError`` unless the sums of ``columns`` match on both sides for every key."""
    negated_df = expected.select(
        *keys, *((-F.col(name).cast("bigint")).alias(name) for name in columns)
    )
    differences_df = sum_by_keys(
        actual.select(*keys, *columns).unionByName(negated_df), keys, columns
    )
    has_mismatch = F.exists(F.array(*columns), lambda difference: difference != 0)
    require_none(
        differences_df.filter(has_mismatch),
        "Written totals differ from the expected ones",
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row, with their ``count``."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)
