"""A file-based table store with atomic multi-table commits.

Spark's overwrite mode deletes before it writes, so readers can see a partial table and a failed job
loses it entirely. Here every write goes to a new folder, and a commit adds a small manifest listing
the active folders. Nothing is deleted or modified in place. A store supports one writer at a time.

    <root>/_commits/0000000003.json
    <root>/<table>/<write id>/stored_period=2025-07-01/part-*.parquet
"""

import json
import logging
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from stockwatt.session import new_work_folder, run_concurrently
from stockwatt.sources import csv_files
from stockwatt.sources.folders import Folder

logger = logging.getLogger(__name__)

PARTITION_COLUMN = "stored_period"
UNPARTITIONED = "all"
# No week or month starts on this date, so it cannot collide with a real partition value.
NULL_DATE_PARTITION = "9999-12-31"
WRITE_ID = re.compile("[0-9a-f]{32}")


@dataclass(frozen=True)
class Table:
    """Name and layout of a stored table.

    A table with a ``date_column`` is partitioned into periods by ``grain`` (week, month, quarter or
    year). Each partition is named by its start date and can be read and replaced independently.
    """

    name: str
    date_column: str | None = None
    grain: str = "quarter"
    format: str = "parquet"

    def period(self) -> Column:
        """Return the start date of each row's period."""
        return F.trunc(self.date_column, self.grain)


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet registered in its table, with one folder per partition."""

    table: Table
    schema: StructType
    folders: Mapping[str, str]


class Store:
    """The tables as of the latest commit in ``root``, plus this instance's uncommitted writes.

    If ``root`` is omitted, the store uses a new folder under the session's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_work_folder(spark)
        self._commits = Folder(spark, f"{self.root}/_commits")
        latest_commit = self._commits.last_name("*.json")
        state = (
            json.loads(self._commits.read_text(latest_commit)) if latest_commit else {}
        )
        self.version: int = state.get("version", 0)
        self.progress: dict[str, Any] = state.get("progress", {})
        self._tables: dict[str, dict] = state.get("tables", {})

    def commit(self, **progress: Any) -> None:
        """Atomically commit all pending writes and record the job's progress."""
        self.progress.update(progress)
        state = {
            "version": self.version + 1,
            "progress": self.progress,
            "tables": self._tables,
        }
        self._commits.create_text(f"{state['version']:010d}.json", json.dumps(state))
        self.version += 1
        logger.info("Committed version %d of %s", self.version, self.root)

    def holds(self, table: Table) -> bool:
        """Return whether ``table`` exists, even if it is empty."""
        return table.name in self._tables

    def table_names(self) -> list[str]:
        """List the names of the stored tables."""
        return sorted(self._tables)

    def tables(self) -> list[Table]:
        """List the stored tables with their layouts."""
        return [
            Table(name, metadata["date_column"], metadata["grain"], metadata["format"])
            for name, metadata in sorted(self._tables.items())
        ]

    def periods(self, table: Table) -> list[str]:
        """List the periods in which ``table`` has rows, oldest first."""
        return sorted(self._folders(table))

    def locations(
        self, table: Table, periods: Collection[str] | None = None
    ) -> list[str]:
        """List the data paths of ``table`` for external tools, optionally only for ``periods``."""
        return [
            f"{self.root}/{folder}"
            for period, folders in sorted(self._folders(table).items())
            if periods is None or period in periods
            for folder in folders
        ]

    def unused_locations(self) -> list[str]:
        """List the folders of superseded and failed writes, safe to delete while no job is running.

        Two tables can share a write, as in ``load``, so it is in use while any table references it.
        """
        folders = (self._folders(Table(name)).values() for name in self.table_names())
        active_write_ids = {folder.split("/")[1] for folder in chain(*chain(*folders))}
        return [
            f"{self.root}/{name}/{write_id}"
            for name in self.table_names()
            for write_id in Folder(self.spark, f"{self.root}/{name}").names()
            if WRITE_ID.fullmatch(write_id) and write_id not in active_write_ids
        ]

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        """Read ``table`` with its stored schema, optionally limited to ``periods``."""
        if not self.holds(table):
            raise LookupError(f"{self.root} holds no table {table.name}.")
        return self._scan(table, self.locations(table, periods))

    def read_or_empty(
        self,
        table: Table,
        schema: StructType | str,
        periods: Collection[str] | None = None,
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with ``schema`` if the table is missing."""
        return self.read(table, periods) if self.holds(table) else self._empty(schema)

    def read_days(
        self, table: Table, batch: DataFrame, schema: StructType
    ) -> DataFrame:
        """Like ``read_or_empty``, but read only the dates present in ``batch``.

        The calendar bounds the number of distinct dates, so they are safe to collect. Files are
        sorted by date, so scans skip the other dates.
        """
        if not self.periods(table):
            return self.read_or_empty(table, schema)
        date_col = F.col(table.date_column)
        batch_dates = batch.select(
            date_col.cast("string"), table.period().cast("string")
        ).distinct()
        period_by_date = dict(batch_dates.collect())
        date_filter = date_col.isin(
            [F.lit(date_str).cast("date") for date_str in period_by_date]
        )
        return self.read(table, set(period_by_date.values())).filter(date_filter)

    def create_views(self) -> None:
        """Register each table as a Spark SQL temporary view with the same name."""
        for name in self.table_names():
            self.read(Table(name)).createOrReplaceTempView(name)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the written rows."""
        return self.replace_periods(table, df, self.periods(table))

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table and commit immediately."""
        written_df = self.replace(table, df)
        self.commit()
        return written_df

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.replace, *item) for item in table_dfs.items())
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to ``table`` and return the written rows."""
        return self.replace_periods(table, df, ())

    def append_and_extract(
        self, table: Table, df: DataFrame, flag_column: str
    ) -> DataFrame:
        """Append to a date-partitioned ``table`` and return the written rows that were flagged.

        The same pass copies rows where ``flag_column`` is true to a separate folder, so reading
        them skips all other rows. The flag is not stored. There is no shuffle, so each task's rows
        should span only a few periods.
        """
        period = table.period()
        sentinel = F.lit(NULL_DATE_PARTITION).cast("date")
        partitions = F.when(F.col(flag_column), F.array(period, sentinel)).otherwise(
            F.array(period)
        )
        exploded_df = df.withColumn(PARTITION_COLUMN, F.explode(partitions)).drop(
            flag_column
        )
        sorted_df = exploded_df.sortWithinPartitions(
            PARTITION_COLUMN, table.date_column
        )
        folders = self._write(table, sorted_df, in_place=True)
        extract_folder = folders.pop(NULL_DATE_PARTITION, None)
        schema = df.drop(flag_column).schema
        self.adopt(StagedWrite(table, schema, folders))
        if extract_folder is None:
            return self._empty(schema)
        return self.spark.read.load(
            f"{self.root}/{extract_folder}", table.format, schema
        )

    def replace_periods(
        self, table: Table, df: DataFrame, periods: Collection[str]
    ) -> DataFrame:
        """Drop the partitions for ``periods``, append ``df``, and return the written rows."""
        return self.adopt(self.draft(table, df), retiring=periods)

    def draft(self, table: Table, df: DataFrame) -> StagedWrite:
        """Stage ``df`` for ``table``. The rows are not visible until ``adopt`` registers them."""
        output_df = (
            df.withColumn(PARTITION_COLUMN, table.period()) if table.date_column else df
        )
        return StagedWrite(table, df.schema, self._write(table, output_df))

    def adopt(self, staged: StagedWrite, retiring: Collection[str] = ()) -> DataFrame:
        """Register a staged write, replacing the ``retiring`` partitions, and return its rows."""
        table = staged.table
        folders = {
            period: paths
            for period, paths in self._folders(table).items()
            if period not in retiring
        }
        layout = {
            "format": table.format,
            "date_column": table.date_column,
            "grain": table.grain,
        }
        if folders and not layout.items() <= self._tables[table.name].items():
            raise ValueError(
                f"{table.name} is stored in another layout; replace it whole first."
            )
        for period, folder in staged.folders.items():
            folders[period] = [*folders.get(period, ()), folder]
        schema = staged.schema.jsonValue()
        self._tables[table.name] = {**layout, "schema": schema, "folders": folders}
        return self._scan(
            table, [f"{self.root}/{folder}" for folder in staged.folders.values()]
        )

    def load(
        self,
        table: Table,
        quarantine: Table,
        validated_df: DataFrame,
        *,
        evidence: Collection[str] = (),
        append: bool = False,
        in_place: bool = False,
    ) -> None:
        """Write rows with a ``reason`` to ``quarantine`` and the rest to ``table`` in one pass.

        Only the quarantine table includes ``reason`` and the ``evidence`` columns. Input already
        clustered by period produces large files and can be written with ``in_place`` to skip the
        shuffle. Its row order is preserved, so a single-date scan reads the whole partition.
        """
        valid_partition = (
            table.period().cast("string") if table.date_column else F.lit(UNPARTITIONED)
        )
        partition = F.when(F.col("reason").isNull(), valid_partition).otherwise(
            quarantine.name
        )
        folders = self._write(
            table, validated_df.withColumn(PARTITION_COLUMN, partition), in_place
        )
        quarantine_folders = (
            {UNPARTITIONED: folders.pop(quarantine.name)}
            if quarantine.name in folders
            else {}
        )
        for staged in (
            StagedWrite(table, validated_df.drop("reason", *evidence).schema, folders),
            StagedWrite(quarantine, validated_df.schema, quarantine_folders),
        ):
            self.adopt(staged, retiring=() if append else self.periods(staged.table))

    def _folders(self, table: Table) -> dict[str, list[str]]:
        return self._tables.get(table.name, {}).get("folders", {})

    def _write(
        self, table: Table, df: DataFrame, in_place: bool = False
    ) -> dict[str, str]:
        """Write to a new folder and return each partition's path relative to the root."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        options = csv_files.WRITE_OPTIONS if table.format == "csv" else {}
        if table.date_column and not in_place:
            df = df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
                PARTITION_COLUMN, table.date_column
            )
        writer = df.write.format(table.format).options(**options)
        if PARTITION_COLUMN not in df.columns:
            writer.save(f"{self.root}/{folder}")
            return {UNPARTITIONED: folder}
        writer.partitionBy(PARTITION_COLUMN).save(f"{self.root}/{folder}")
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in Folder(self.spark, f"{self.root}/{folder}").names()
            if name.startswith(f"{PARTITION_COLUMN}=")
        }

    def _scan(self, table: Table, locations: list[str]) -> DataFrame:
        metadata = self._tables[table.name]
        schema = StructType.fromJson(metadata["schema"])
        if not locations:
            return self._empty(schema)
        if metadata["format"] == "csv":
            # Stored dates need no format validation, and parse faster without a pattern.
            return csv_files.read_csv(self.spark, locations, schema, preferDate="false")
        if not metadata["date_column"]:
            return self.spark.read.load(locations, metadata["format"], schema)
        partitioned_df = self.spark.read.load(
            locations,
            metadata["format"],
            StructType([*schema, StructField(PARTITION_COLUMN, DateType())]),
            basePath=f"{self.root}/{table.name}",
            ignoreInvalidPartitionPaths="true",
        )
        # Always true, but lets Spark infer a partition filter from a filter on a single date.
        partition_constraint = F.col(PARTITION_COLUMN).eqNullSafe(
            F.trunc(metadata["date_column"], metadata["grain"])
        )
        return partitioned_df.filter(partition_constraint).drop(PARTITION_COLUMN)

    def _empty(self, schema: StructType | str) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins to it.
        return self.spark.createDataFrame([], schema).limit(0)
