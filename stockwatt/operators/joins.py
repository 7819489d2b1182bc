"""Skew-tolerant joins of large DataFrames to lookup tables with one or a few rows per key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructType

from stockwatt.session import materialize

SALT_COLUMN = "_salt"
SALT_BUCKETS = 16
GROUP_SALT_BUCKETS = 1024
ROWS_PER_SALT = 50_000
MAX_SALT_BUCKETS = 4096
MAX_HOT_KEYS = 10_000
HOT_KEY_STRIDE = 64
LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def can_broadcast(df: DataFrame) -> bool:
    """Compare Spark's size estimate of ``rows`` with ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` without sending all rows of a hot key to one task.

    Site and product tables grow with the business, so ``lookup_df`` is broadcast only while it is
    small enough. Otherwise each key is salted across several shuffle partitions. Salting also gives
    the join its own shuffles, which adaptive query execution (AQE) needs to split partitions that
    are still skewed. The salt is a row hash, so it is deterministic across task retries; select
    the required columns of ``df`` first, because all of them are read.
    """
    keys = _normalize_join_keys(keys, how)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    salted_df = df.withColumn(
        SALT_COLUMN, F.pmod(_row_hash(df), SALT_BUCKETS).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def join_large_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_lookup``, for a ``lookup_df`` with about as many rows as ``df``.

    Only the hottest keys are salted, in proportion to their row counts, so nearly all lookup rows
    are shuffled once. The row count estimates affect only partitioning, never the result. Computing
    them scans ``df`` a second time, so it should be materialized or cheap to compute.
    """
    keys = _normalize_join_keys(keys, how)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    row_hash = _row_hash(df)
    required_buckets = F.least(
        F.ceil(F.count("*") * HOT_KEY_STRIDE / ROWS_PER_SALT), F.lit(MAX_SALT_BUCKETS)
    )
    hot_keys_df = F.broadcast(
        df.filter(F.pmod(row_hash, HOT_KEY_STRIDE) == 0)
        .groupBy(*keys)
        .agg(required_buckets.alias(SALT_COLUMN))
        .filter(F.col(SALT_COLUMN) > 1)
        .orderBy(F.desc(SALT_COLUMN), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = F.coalesce(SALT_COLUMN, F.lit(1))
    salted_df = df.join(hot_keys_df, keys, "left").withColumn(
        SALT_COLUMN, F.pmod(row_hash, num_buckets)
    )
    salt_values = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        SALT_COLUMN, salt_values
    )
    return salted_df.join(replicated_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], sample_by: str, *, cached: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of hot keys and the rest.

    Key counts are sampled by hashing ``sample_by``, a column that varies within a key. Each row is
    in exactly one output regardless of the estimate. ``df`` is rescanned, so materialize it first.
    Set ``cached`` for cached input to materialize the hot keys, or Spark recomputes them per output.
    """
    hot_keys_df = (
        df.filter(F.pmod(F.xxhash64(sample_by), HOT_KEY_STRIDE) == 0)
        .groupBy(*keys)
        .count()
        .filter(F.col("count") * HOT_KEY_STRIDE > ROWS_PER_SALT)
        .select(*keys)
        .orderBy(*keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys_df = F.broadcast(materialize(hot_keys_df) if cached else hot_keys_df)
    return tuple(
        df.join(hot_keys_df, list(keys), how) for how in ("left_semi", "left_anti")
    )


def join_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join several ``lookups``, each on its own join key, shuffling ``df`` at most once.

    If more than one is too large to broadcast, they are first joined to the distinct key
    combinations in ``df``. Reading the keys twice is far cheaper than shuffling full rows twice.
    """

    def join_all(result_df: DataFrame) -> DataFrame:
        for key, lookup_df in lookups.items():
            result_df = join_lookup(result_df, lookup_df, key, how)
        return result_df

    if sum(not can_broadcast(lookup_df) for lookup_df in lookups.values()) <= 1:
        return join_all(df)
    return join_lookup(df, join_all(df.select(*lookups).distinct()), list(lookups), how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group-level ``aggregates`` to every row, like a window distributed across many tasks.

    Rows are salted by hashing ``salt_by``, a column that varies within a group. A group's totals
    are replicated only to the salt buckets it uses, so small groups add no overhead. The keys must
    be non-null, and ``df`` is read twice.
    """
    salted_df = df.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(salt_by), GROUP_SALT_BUCKETS)
    )
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    totals_df = salted_df.groupBy(*keys).agg(
        *agg_exprs, F.collect_set(SALT_COLUMN).alias(SALT_COLUMN)
    )
    return salted_df.join(
        totals_df.withColumn(SALT_COLUMN, F.explode(SALT_COLUMN)), [*keys, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def prefilter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``stored_df`` to the keys in ``batch_df``, so a later join shuffles fewer rows.

    If the batch's keys are too large to broadcast, ``stored_df`` is returned unfiltered.
    """
    batch_keys_df = batch_df.select(*keys).distinct()
    if can_broadcast(batch_keys_df):
        return stored_df.join(F.broadcast(batch_keys_df), list(keys), "left_semi")
    return stored_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def _normalize_join_keys(keys: str | Sequence[str], how: str) -> list[str]:
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"A lookup is one of {LOOKUP_JOIN_TYPES}, not {how!r}.")
    return [keys] if isinstance(keys, str) else list(keys)


def _row_hash(df: DataFrame) -> Column:
    """Hash the columns that contain no arrays or maps."""
    return F.xxhash64(
        *(field.name for field in df.schema if _is_scalar(field.dataType))
    )


def _is_scalar(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_scalar(field.dataType) for field in kind)
    return isinstance(kind, AtomicType)
