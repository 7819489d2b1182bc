"""Simulate an interruption, a retry and a refresh to verify on real data that loads handle them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.loading.dimensions import append_calendar_dates
from stockwatt.loading.publication import publish_stable_tables
from stockwatt.loading.quarters import load_quarters, resume_fact_load
from stockwatt.operators.history import split_by_arrival
from stockwatt.operators.joins import union_all
from stockwatt.sources.schemas import STAR_INPUTS
from stockwatt.sources.store import Store
from stockwatt.sources.tables import Source, read_table, snapshot


def rehearse_stopped_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    stop_in: date = date(2025, 1, 1),
) -> DataFrame:
    """Interrupt a load before it commits the quarters from ``stop_in`` onward, then resume it."""
    store = Store(spark, output)
    load_quarters(store, source, stop_in=stop_in)
    return resume_fact_load(spark, source, store.root)


def rehearse_repeated_append(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = date(2026, 1, 1),
) -> DataFrame:
    """Build a calendar from the reports that arrived before ``cutoff``, then append the rest twice.

    Late-arriving reports make the two batches overlap, and the second batch is replayed to simulate
    an upstream retry. Neither case produces duplicate dates.
    """
    first_batch, second_batch = split_by_arrival(
        read_table(spark, source, "daily_inventory"), cutoff
    )
    output_path = Store(spark, output).root
    for batch in (first_batch, second_batch, second_batch):
        calendar = append_calendar_dates(spark, {"daily_inventory": batch}, output_path)
    return calendar


def rehearse_republication(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = date(2026, 1, 1),
) -> DataFrame:
    """Publish the reports that arrived before ``cutoff``, then republish with all reports.

    Returns the counts read back after each publication.
    """
    inputs = snapshot(spark, source, STAR_INPUTS)
    initial_reports, _ = split_by_arrival(inputs["daily_inventory"], cutoff)
    output_path = Store(spark, output).root
    return union_all(
        publish_stable_tables(spark, tables, output_path).select(
            F.lit(n).alias("publication"), "*"
        )
        for n, tables in enumerate(
            [{**inputs, "daily_inventory": initial_reports}, inputs], start=1
        )
    )
