"""Streaming log of raised and cleared reorder alerts, revised as late reports arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwatt.operators.joins import join_large_lookup
from stockwatt.operators.latest import (
    QUARTER_PAIR_KEYS,
    deduplicate_reports,
    deduplicate_reports_single_pass,
    get_latest_rows,
    pair_window,
)
from stockwatt.session import estimate_sort_partitions, materialize_as_table
from stockwatt.sources.journal import Journal
from stockwatt.sources.schemas import PAIR_KEYS, PAIR_DAY_KEYS
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, read_stream
from stockwatt.streaming.runner import with_batch_cache, run_stream


def _get_active_events(entries: DataFrame) -> DataFrame:
    """Return the latest revision per warehouse, product and day, excluding retracted events."""
    return get_latest_rows(entries, PAIR_DAY_KEYS, ["revision"]).filter(
        F.isnotnull("event")
    )


ALERT_LOG = Journal(Table("alert_log", "stock_date"), _get_active_events)
REPORTED_FLAGS = Table("reported_flags", "stock_date")

FLAG_COLUMNS = ("reorder_flag", "closing_stock")


def detect_alert_events(daily_flags: DataFrame) -> DataFrame:
    """Emit an event when a pair's flag differs from its last non-null value (initially false)."""
    flag = F.col("reorder_flag")
    days_since_raised = F.datediff(
        "stock_date", F.lag("stock_date").over(pair_window())
    )
    return (
        daily_flags.filter(flag.isNotNull())
        .withColumn("before", F.lag(flag, default=False).over(pair_window()))
        .filter(flag != F.col("before"))
        .select(
            *PAIR_DAY_KEYS,
            F.when(flag, "raised").otherwise("cleared").alias("event"),
            "closing_stock",
            F.when(~flag, days_since_raised).alias("days_open"),
        )
    )


def _store_initial_flags(store: Store, reports: DataFrame) -> DataFrame:
    """Store the first batch's flags and return the rows needed to detect its alert events.

    For a large batch, the result omits rows that repeat the pair's previous flag in the quarter.
    That path sorts twice per task, so it needs at least two tasks per core to avoid extra memory.
    """
    if (
        estimate_sort_partitions(reports)
        < 2 * store.spark.sparkContext.defaultParallelism
    ):
        return store.append(
            REPORTED_FLAGS, deduplicate_reports(reports, "report_id", *FLAG_COLUMNS)
        )
    daily_flags = deduplicate_reports(
        reports, "report_id", *FLAG_COLUMNS, by_quarter=True
    )
    flag = F.col("reorder_flag")
    previous_flag = F.lag(flag).over(
        Window.partitionBy(*QUARTER_PAIR_KEYS).orderBy("stock_date")
    )
    marked_flags = daily_flags.withColumn(
        "may_turn", ~flag.eqNullSafe(previous_flag)
    ).drop("quarter_start")
    return store.append_and_extract(REPORTED_FLAGS, marked_flags, "may_turn")


def update_alert_log(store: Store, reports: DataFrame) -> None:
    """Apply a batch of reports to the alert log, adding and retracting events.

    Only the warehouse-product pairs in the batch are replayed, each from its earliest date in the
    batch. The pair's last event before that date supplies the initial state, so older reports are
    not needed. Only the differences between the replay and the log are written.
    """
    revision = F.lit(store.version).alias("revision")
    if not store.holds(ALERT_LOG.table):
        candidate_flags = _store_initial_flags(store, reports)
        store.append(
            ALERT_LOG.table, detect_alert_events(candidate_flags).select("*", revision)
        )
        return
    new_flags = store.append(
        REPORTED_FLAGS, deduplicate_reports(reports, "report_id", *FLAG_COLUMNS)
    )
    replay_starts = materialize_as_table(
        new_flags.groupBy(*PAIR_KEYS).agg(F.min("stock_date").alias("redo_from"))
    )
    (min_replay_date,) = replay_starts.agg(F.min("redo_from")).first()
    is_before_replay = F.col("stock_date") < F.col("redo_from")
    logged_events = _get_active_events(
        join_large_lookup(store.read(ALERT_LOG.table), replay_starts, PAIR_KEYS)
    )
    initial_state = (
        logged_events.filter(is_before_replay)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max("stock_date").alias("stock_date"),
            F.max_by(F.col("event") == "raised", "stock_date").alias("reorder_flag"),
        )
    )
    flags = store.read(REPORTED_FLAGS).filter(F.col("stock_date") >= min_replay_date)
    replay_flags = deduplicate_reports_single_pass(
        join_large_lookup(flags, replay_starts, PAIR_KEYS).filter(~is_before_replay),
        *FLAG_COLUMNS,
    )
    replayed_events = detect_alert_events(
        replay_flags.unionByName(initial_state, allowMissingColumns=True)
    )

    def select_event_structs(events: DataFrame, alias: str) -> DataFrame:
        event_struct = F.struct("event", "closing_stock", "days_open")
        return events.filter(~is_before_replay).select(
            *PAIR_DAY_KEYS, event_struct.alias(alias)
        )

    changes = (
        select_event_structs(
            replayed_events.join(replay_starts, list(PAIR_KEYS)), "new"
        )
        .join(select_event_structs(logged_events, "old"), list(PAIR_DAY_KEYS), "full")
        .filter(~F.col("new").eqNullSafe(F.col("old")))
    )
    store.append(ALERT_LOG.table, changes.select(*PAIR_DAY_KEYS, "new.*", revision))


def stream_low_stock_alerts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Maintain and return the log of raised and cleared reorder alerts per warehouse and product.

    Late and re-sent reports revise history, so they can add events and retract earlier ones.
    On a cleared event, ``days_open`` is the number of days the alert was open.
    """
    reports = read_stream(spark, source, "daily_inventory")
    stream = reports.select("report_id", *PAIR_DAY_KEYS, *FLAG_COLUMNS)
    store = run_stream(
        "low_stock_alerts", stream, output, with_batch_cache(update_alert_log)
    )
    return ALERT_LOG.read(store).drop("revision")
