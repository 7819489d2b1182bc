"""Streaming jobs over stock movements. Each event counts once, on its UTC date, however late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions.energy import units_to_kwh, total_kwh
from stockwatt.operators.history import insert_new_events
from stockwatt.operators.movements import aggregate_daily_flows, get_valid_movements
from stockwatt.operators.totals import sum_by_keys, with_product
from stockwatt.sources.journal import Journal
from stockwatt.sources.schemas import FLOW_COLUMNS, PAIR_KEYS
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, read_stream
from stockwatt.streaming.runner import with_batch_cache, run_stream


def _aggregate_flows(rows: DataFrame) -> DataFrame:
    return sum_by_keys(
        rows, [*PAIR_KEYS, "flow_date"], [*FLOW_COLUMNS, "movement_count"]
    )


def _aggregate_demand(rows: DataFrame) -> DataFrame:
    return rows.groupBy("warehouse_id", "period_end").agg(
        F.sum("shipment_count").alias("shipment_count"), total_kwh("shipped_kwh")
    )


DAILY_FLOWS = Journal(Table("daily_flows", "flow_date", "month"), _aggregate_flows)
PROCESSED_MOVEMENTS = Table("counted_movements", "flow_date", "month")
TRAILING_DEMAND = Journal(
    Table("trailing_demand", "period_end", "month"), _aggregate_demand
)
PROCESSED_SHIPMENTS = Table("counted_shipment_events", "flow_date", "month")


def stream_daily_flows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Maintain and return daily received, produced and shipped units per warehouse and product."""

    def process_batch(store: Store, movements: DataFrame) -> None:
        new_movements = insert_new_events(
            store, PROCESSED_MOVEMENTS, get_valid_movements(movements)
        )
        DAILY_FLOWS.upsert(store, aggregate_daily_flows(new_movements))

    store = run_stream(
        "daily_flows",
        _read_movement_stream(spark, source),
        output,
        with_batch_cache(process_batch),
    )
    return DAILY_FLOWS.read(store)


def stream_trailing_demand(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Maintain and return each warehouse's shipped energy over sliding seven-day windows.

    Each window is keyed by its end date and gives the demand that a week of stock must cover.
    Events are pre-aggregated by warehouse and day, then each day is exploded into seven windows.
    """
    metric_columns = ["shipment_count", "shipped_kwh"]

    def process_batch(store: Store, movements: DataFrame) -> None:
        new_shipments = insert_new_events(
            store, PROCESSED_SHIPMENTS, get_valid_movements(movements, ["shipped"])
        )
        period_ends = F.sequence(
            "flow_date", F.date_add("flow_date", policy.SAFETY_COVER_DAYS - 1)
        )
        changes = (
            with_product(new_shipments, source, "capacity_kwh")
            .dropna(subset="capacity_kwh")
            .groupBy("warehouse_id", "flow_date")
            .agg(
                F.count("*").alias("shipment_count"),
                F.sum(units_to_kwh("units")).alias("shipped_kwh"),
            )
            .select(
                "warehouse_id",
                F.explode(period_ends).alias("period_end"),
                *metric_columns
            )
        )
        TRAILING_DEMAND.upsert(store, changes)

    store = run_stream(
        "trailing_demand",
        _read_movement_stream(spark, source),
        output,
        with_batch_cache(process_batch),
    )
    demand = TRAILING_DEMAND.read(store)
    return demand.withColumn("shipped_kwh", F.col("shipped_kwh").cast("double"))


def _read_movement_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Stream stock movements without their notes, which cannot be pruned inside a micro-batch."""
    movements = read_stream(spark, source, "stock_movements")
    return movements.select(
        "movement_id", *PAIR_KEYS, "movement_type", "units", "moved_at"
    )
