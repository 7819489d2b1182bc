"""Deduplication of versioned rows to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockwatt.functions.periods import quarter_start
from stockwatt.operators.joins import can_broadcast, split_hot_keys
from stockwatt.session import estimate_sort_partitions
from stockwatt.sources.schemas import PAIR_KEYS, PAIR_DAY_KEYS

QUARTER_PAIR_KEYS = ("quarter_start", *PAIR_KEYS)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    This uses an aggregate rather than a window, so versions are combined before the shuffle. It also
    works on a stream, with one row of state per key.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("newest")
    )
    return latest_df.select(*keys, "newest.*").select(*df.columns)


def deduplicate_reports(
    reports: DataFrame, *columns: str, by_quarter: bool = False
) -> DataFrame:
    """Return one row per pair and day, with ``columns`` from its latest report (highest id).

    This bounds a pair's row count by the number of calendar days, however often it reported,
    which makes windows partitioned by pair safe from skew.

    Most days are reported once, so map-side aggregation would save nothing and hold a whole file
    split in memory. For large inputs, only hot keys are pre-aggregated; the remaining rows are
    shuffled into partitions sized by adaptive query execution and sorted there.

    ``by_quarter`` adds ``quarter_start`` and range-partitions by ``QUARTER_PAIR_KEYS`` instead. A
    window over a pair's quarter and a write partitioned by quarter then need no extra shuffle.
    """

    def add_quarter_if_needed(df: DataFrame) -> DataFrame:
        return df.select(quarter_start("stock_date"), "*") if by_quarter else df

    if can_broadcast(reports):
        return add_quarter_if_needed(deduplicate_reports_single_pass(reports, *columns))
    partition_keys = QUARTER_PAIR_KEYS if by_quarter else PAIR_DAY_KEYS
    value_columns = dict.fromkeys(("report_id", *columns))
    projected_df = add_quarter_if_needed(reports.select(*PAIR_DAY_KEYS, *value_columns))
    hot_df, remaining_df = split_hot_keys(
        projected_df, partition_keys, "report_id", cached=reports.is_cached
    )
    combined_df = remaining_df.unionByName(
        add_quarter_if_needed(deduplicate_reports_single_pass(hot_df, *value_columns))
    )
    if by_quarter:
        partitioned_df = combined_df.repartitionByRange(
            estimate_sort_partitions(reports), *partition_keys
        )
    else:
        partitioned_df = combined_df.repartition(*partition_keys)
    dedup_keys = dict.fromkeys((*partition_keys, "stock_date"))
    row_number = F.row_number().over(
        Window.partitionBy(*dedup_keys).orderBy(F.desc("report_id"))
    )
    latest_df = partitioned_df.withColumn("_place", row_number).filter(
        F.col("_place") == 1
    )
    value_exprs = (
        F.when(F.isnotnull("report_id"), F.col(name)).alias(name) for name in columns
    )
    return latest_df.select(*dedup_keys, *value_exprs)


def deduplicate_reports_single_pass(reports: DataFrame, *columns: str) -> DataFrame:
    """Compute ``deduplicate_reports`` in one pass, for input that is small or was just shuffled.

    One aggregate per column keeps the buffers fixed-width, so Spark hash-aggregates without sorting.
    """
    agg_exprs = [F.max_by(name, "report_id").alias(name) for name in columns]
    return reports.groupBy(*PAIR_DAY_KEYS).agg(*agg_exprs)


def pair_window(day: Column | str = "stock_date") -> WindowSpec:
    """Return the window over a pair's deduplicated reports; range frames need a numeric ``day``."""
    return Window.partitionBy(*PAIR_KEYS).orderBy(day)


def last_non_null(column: str, order_by: str) -> Column:
    """Aggregate to the last non-null value of ``column``, ordered by ``order_by``."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col(order_by)))


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery."""
    return df.select(aggregate).scalar()


def get_max_stock_date(reports: DataFrame) -> Column:
    """Eagerly compute the maximum ``stock_date`` as a literal, so that scans can skip files."""
    return F.lit(reports.select(F.max("stock_date")).first()[0]).cast("date")
