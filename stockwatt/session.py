"""Spark session configuration and shared storage for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from operator import call
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
CONCURRENT_ACTIONS = 8

# These settings are for performance and housekeeping only; results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only a local session without the
    setting falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockwatt-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/stockwatt-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that the result survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Unlike a checkpoint, this allows column pruning and gives later joins accurate size statistics.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark)
    df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that.

    Useful before expensive per-row work. Hash partitioning keeps task retries deterministic.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *df.columns)


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate how many partitions of Spark's advisory size are needed to sort ``df``.

    Adaptive query execution uses compressed sizes, but a sort holds uncompressed rows. The row
    count comes from plan statistics when available (as for cached data), else from ``count()``.
    """
    spark = df.sparkSession
    stats_row_count = df._jdf.queryExecution().optimizedPlan().stats().rowCount()
    row_count = (
        int(stats_row_count.get()) if stats_row_count.isDefined() else df.count()
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    rows_per_task = (
        parse_bytes(spark.conf.get(PARTITION_BYTES_SETTING))
        / df._jdf.schema().defaultSize()
    )
    return max(1, math.ceil(row_count / rows_per_task))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        return list(pool.map(call, thread_targets))
