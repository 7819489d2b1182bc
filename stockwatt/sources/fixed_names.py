"""Publish tables at stable paths for consumers that do not use ``Store``.

    <location>/<table>/part-*.parquet
    <location>/<partitioned table>/<date column>=2025-07-31/part-*.parquet

Any Parquet reader can open these tables, and date filters benefit from partition pruning. All
tables are written to a staging folder first and then swapped in by renaming folders. Previous
versions are archived under ``_earlier``.
"""

import uuid
from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwatt.session import run_concurrently
from stockwatt.sources.folders import Folder
from stockwatt.sources.store import Table


def publish_by_name(
    spark: SparkSession, location: str, table_dfs: Mapping[Table, DataFrame]
) -> None:
    """Publish ``table_dfs`` to ``location``, rolling back to the previous tables on failure."""
    run_id = uuid.uuid4().hex
    folder = Folder(spark, str(location))

    def stage_table(table: Table, df: DataFrame) -> None:
        date_col = table.date_column
        staging_path = f"{location}/_staged/{run_id}/{table.name}"
        (df.hint("rebalance", date_col) if date_col else df).write.parquet(
            staging_path, partitionBy=date_col
        )
        if date_col and not Folder(spark, staging_path).last_name(f"{date_col}=*"):
            # An empty partitioned write creates no data file, but readers need one for the schema.
            df.limit(0).write.parquet(staging_path, mode="append")

    run_concurrently(spark, [partial(stage_table, *item) for item in table_dfs.items()])
    existing_names = folder.names()
    with ExitStack() as rollback:
        for name in (table.name for table in table_dfs):
            archive_moves = (
                [(name, f"_earlier/{run_id}/{name}")] if name in existing_names else []
            )
            for src, dst in (*archive_moves, (f"_staged/{run_id}/{name}", name)):
                folder.rename(src, dst)
                rollback.callback(folder.rename, dst, src)
        rollback.pop_all()
