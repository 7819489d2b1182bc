"""Running totals and ranks over groups of any size.

A window sends a whole group to one task. Here rows are range-partitioned by sort order into
blocks, so that a large group spans many tasks. Each block is computed independently and then
combined with the aggregate of the group's preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockwatt.operators.joins import join_large_lookup
from stockwatt.session import materialize

BLOCK_COLUMN = "_block"
ROWS_PER_TASK = 20_000


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` and add a block id that increases with ``keys`` and ``order_by``.

    The range boundaries come from a sample, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )


def block_window(keys: Sequence[str], order_by: Sequence[Column | str]) -> WindowSpec:
    """Return the ordered window over one group's rows in one block."""
    return Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by)


def preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    """Return the window over the summaries of a group's preceding blocks."""
    return preceding_frame(Window.partitionBy(*keys).orderBy(BLOCK_COLUMN))


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from its first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from its first row through the previous row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window over its entire partition, so totals and running sums share a sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def propagate_across_blocks(
    df: DataFrame,
    summaries_df: DataFrame,
    keys: Sequence[str],
    carry_exprs: Mapping[str, Column],
) -> DataFrame:
    """Evaluate ``carry_exprs`` on the block summaries and join them to each group's later blocks.

    The values are null in a group's first block. Only one group can span each block boundary, so
    fewer rows are broadcast than there are shuffle partitions.
    """
    carry_df = (
        summaries_df.withColumns(
            {
                **carry_exprs,
                "_earlier": F.count("*").over(preceding_blocks_window(keys)),
            }
        )
        .filter(F.col("_earlier") > 0)
        .select(*keys, BLOCK_COLUMN, *carry_exprs)
    )
    return df.join(F.broadcast(carry_df), [*keys, BLOCK_COLUMN], "left").drop(
        BLOCK_COLUMN
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    split: bool = True,
    **values: Column | str,
) -> DataFrame:
    """Add the running sum of each of ``values``; ``order_by`` must have no ties.

    Callers can disable ``split`` if every group is known to have at most ``ROWS_PER_TASK`` rows.
    """
    return _with_running_aggregates(
        df, keys, order_by, values, split, F.sum, _null_safe_add
    )


def with_running_maxima(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    split: bool = True,
    **values: Column | str,
) -> DataFrame:
    """Add the running maximum of each of ``values``; see ``with_running_sums``."""
    return _with_running_aggregates(
        df, keys, order_by, values, split, F.max, F.greatest
    )


def with_ranks(
    df: DataFrame, *, descending: bool = False, **measures: str
) -> DataFrame:
    """Add a global rank for each column in ``measures``: 1 plus the number of rows strictly ahead.

    The columns must be non-null, and ``df`` is read more than once. Tied values are aggregated to
    a single count before sorting.
    """
    grouped = df.unpivot([], list(measures.values()), "measure", "value").groupBy(
        "measure", "value"
    )
    order_by = F.desc("value") if descending else F.asc("value")
    counts_df = with_running_sums(
        grouped.count(), ["measure"], [order_by], reached="count"
    )
    for rank_column, measure in measures.items():
        ranks_df = counts_df.filter(F.col("measure") == measure).select(
            F.col("value").cast(df.schema[measure].dataType).alias(measure),
            (F.col("reached") - F.col("count") + 1).alias(rank_column),
        )
        df = join_large_lookup(df, ranks_df, measure)
    return df


def _null_safe_add(own: Column, past: Column) -> Column:
    return F.coalesce(own + past, own, past)


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column | str],
    split: bool,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def build_running_exprs(window: WindowSpec) -> dict[str, Column]:
        return {
            name: aggregate(value).over(cumulative_frame(window))
            for name, value in values.items()
        }

    if not split:
        return df.withColumns(
            build_running_exprs(Window.partitionBy(*keys).orderBy(*order_by))
        )
    partial_df = materialize(
        assign_range_blocks(df, keys, order_by).withColumns(
            build_running_exprs(block_window(keys, order_by))
        )
    )
    summaries_df = partial_df.groupBy(*keys, BLOCK_COLUMN).agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    carry_exprs = {
        f"_{name}": aggregate(name).over(preceding_blocks_window(keys))
        for name in values
    }
    return (
        propagate_across_blocks(partial_df, summaries_df, keys, carry_exprs)
        .withColumns({name: combine(F.col(name), F.col(f"_{name}")) for name in values})
        .drop(*carry_exprs)
    )
