"""Deduplication state for incremental jobs: the reports and events already processed.

A duplicate or a re-sent report can arrive arbitrarily late, so no watermark can expire this state.
It is therefore kept in append-only tables rather than in executor state, and a batch reads only the
days that it touches.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwatt.functions.periods import utc_midnight
from stockwatt.operators.joins import prefilter_by_batch_keys
from stockwatt.operators.latest import (
    deduplicate_reports,
    deduplicate_reports_single_pass,
)
from stockwatt.sources.schemas import PAIR_DAY_KEYS
from stockwatt.sources.store import Store, Table


def split_by_arrival(reports: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split reports into those that arrived before 00:00 UTC on ``cutoff`` and the rest."""
    is_before_cutoff = F.col("reported_at") < utc_midnight(cutoff)
    return reports.filter(is_before_cutoff), reports.filter(~is_before_cutoff)


def upsert_report_history(
    store: Store, history: Table, reports: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Append the reports that are now the latest for their pair and day, and return the changelog.

    An inserted report has ``sign`` 1 and the one it supersedes has -1, so sums can be updated
    incrementally without reading the rest of the history. Previously seen reports are ignored.
    """
    incoming_df = deduplicate_reports(reports, "report_id", *columns)
    history_df = store.read_days(history, reports, incoming_df.schema)
    existing_df = prefilter_by_batch_keys(history_df, reports, PAIR_DAY_KEYS).alias(
        "known"
    )
    key_conditions = (
        F.col(f"known.{column}") == F.col(f"arrived.{column}")
        for column in PAIR_DAY_KEYS
    )
    stale_conditions = [
        *key_conditions,
        F.col("known.report_id") >= F.col("arrived.report_id"),
    ]
    updates_df = incoming_df.alias("arrived").join(
        existing_df, stale_conditions, "left_anti"
    )
    inserted_df = store.append(history, updates_df)
    outdated_df = existing_df.join(inserted_df, list(PAIR_DAY_KEYS), "left_semi")
    superseded_df = deduplicate_reports_single_pass(outdated_df, "report_id", *columns)
    return inserted_df.withColumn("sign", F.lit(1).cast("bigint")).unionByName(
        superseded_df.withColumn("sign", F.lit(-1))
    )


def insert_new_events(
    store: Store,
    history: Table,
    events: DataFrame,
    keys: Sequence[str] = ("movement_id",),
) -> DataFrame:
    """Append and return the ``events`` with unseen ``keys``; ``events`` must already be distinct."""
    existing_df = prefilter_by_batch_keys(
        store.read_days(history, events, events.schema), events, keys
    )
    return store.append(history, events.join(existing_df, list(keys), "left_anti"))
