"""Batch and streaming readers for the input tables.

Every job takes a ``source``: either a folder containing ``<table>.parquet`` (a file or a folder of
files) for each required table, or a mapping from table names to caller-supplied DataFrames.
"""

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from stockwatt.sources.schemas import INPUT_SCHEMAS

Source = str | os.PathLike | Mapping[str, DataFrame]

BATCH_BYTES_SETTING = "spark.stockwatt.stream.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 256 * 1024**3
# By default a file stream silently skips files that are a week older than its newest one.
MAX_FILE_AGE = "36500d"


class SourceError(ValueError):
    """Raised when a source table is missing or not in the form that the job requires."""


def read_table(
    spark: SparkSession, source: Source, name: str, *columns: Column | str
) -> DataFrame:
    """Read an input table with its declared schema, optionally selecting only ``columns``."""
    if isinstance(source, Mapping):
        df = _get_source_dataframe(source, name)
    else:
        df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
    return df.select(*columns) if columns else df


def snapshot(
    spark: SparkSession, source: Source, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Resolve each table's file listing once, so that all steps of a job see the same rows."""
    return {name: read_table(spark, source, name) for name in names}


def read_stream(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in bounded micro-batches."""
    if isinstance(source, Mapping):
        if not _get_source_dataframe(source, name).isStreaming:
            raise SourceError(
                f"{name} has to be a Parquet folder or a streaming DataFrame."
            )
        return source[name]
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    # A file stream rejects a direct path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{source}/{{{name}.parquet}}")


def _get_source_dataframe(source: Mapping[str, DataFrame], name: str) -> DataFrame:
    if name not in source:
        raise SourceError(
            f"The job needs {name}, but the source has only {sorted(source)}."
        )
    return source[name]
