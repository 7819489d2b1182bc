"""Cleaning of scanner events and their aggregation to daily flows."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import total
from stockwatt.functions.periods import utc_date
from stockwatt.sources.schemas import FLOWS, PAIR_KEYS


def normalized_movement_type() -> Column:
    """Trim and lowercase the movement type, since case and padding vary between scanners."""
    raw_type = F.col("movement_type")
    normalized_type = F.translate(F.trim(raw_type), ascii_uppercase, ascii_lowercase)
    return F.when(raw_type.isin(*FLOWS), raw_type).otherwise(normalized_type)


def movement_rejection_reason(flows: Sequence[str] = FLOWS) -> Column:
    """Return the reason a movement is invalid for ``flows``, or null if it is valid."""
    return (
        F.when(F.col("product_id").isNull(), "no_product")
        .when(F.col("units").isNull(), "no_units")
        .when(
            F.col("movement_type").isNull() | ~normalized_movement_type().isin(*flows),
            "other_type",
        )
    )


def get_valid_movements(
    movements: DataFrame, flows: Sequence[str] = FLOWS
) -> DataFrame:
    """Return the deduplicated valid movements of ``flows``, with ``flow`` and UTC ``flow_date``.

    Rows that share a ``movement_id`` are exact duplicates, so they are combined before the shuffle.
    """
    return (
        movements.filter(movement_rejection_reason(flows).isNull())
        .select(
            "movement_id",
            *PAIR_KEYS,
            "moved_at",
            normalized_movement_type().alias("flow"),
            "units",
        )
        .distinct()
        .withColumn("flow_date", utc_date("moved_at"))
    )


def flow_total(flow: str) -> Column:
    """Sum the units of valid movements for one flow, as the column ``units_<flow>``."""
    return total(F.when(F.col("flow") == flow, F.col("units"))).alias(f"units_{flow}")


def aggregate_daily_flows(valid_movements: DataFrame) -> DataFrame:
    """Aggregate valid movements to one row per pair and ``flow_date``."""
    return valid_movements.groupBy(*PAIR_KEYS, "flow_date").agg(
        *map(flow_total, FLOWS), F.count("*").alias("movement_count")
    )
