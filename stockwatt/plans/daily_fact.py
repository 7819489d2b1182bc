"""Builders for the dense daily fact table: one row per site, product and calendar day.

Both builders apply the same business rules. Stock opens each quarter at nine days of the quarter's
average demand, changes by production minus shipments and is floored at zero. Received units are
components and are excluded from stock. The reorder flag is set when stock is below seven days of
demand, and utilization is measured against the site's storage capacity.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions.arithmetic import to_hundredths, null_to_zero
from stockwatt.functions.periods import (
    list_quarter_dates,
    count_quarter_days,
    quarter_label,
    quarter_start,
)
from stockwatt.functions.stock_levels import (
    stock_for_cover_days,
    storage_capacity_units,
    utilization_pct,
)
from stockwatt.operators.allocation import (
    allocation_window,
    planned_units,
    spread_over_days,
    estimate_allocation_partitions,
)
from stockwatt.operators.movements import (
    aggregate_daily_flows,
    movement_rejection_reason,
    get_valid_movements,
)
from stockwatt.operators.quarters import collect_daily_map, pair_quarter_window
from stockwatt.operators.rollforward import floored_stock, with_running_balance
from stockwatt.operators.totals import with_product, with_site
from stockwatt.operators.verification import require_equal_totals
from stockwatt.plans.targets import allocate_run_units
from stockwatt.session import materialize, run_concurrently
from stockwatt.sources.schemas import FLOW_COLUMNS, FLOWS, PAIR_KEYS, PAIR_QUARTER_KEYS
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, read_table

logger = logging.getLogger(__name__)

PLANNED_DAYS = Table("planned_daily_inventory", format="csv")
PLAN_SUMMARY = Table("planned_site_quarters")
SCANNED_DAYS = Table("scanned_daily_inventory", "stock_date")
REJECTED_MOVEMENTS = Table("unused_movements")

PAIR_LABEL_KEYS = (*PAIR_KEYS, "quarter_label")


def build_daily_inventory_from_totals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the daily fact table from quarterly energy totals, preserving the totals exactly.

    Totals are allocated to products and supply runs, then to days using the planners' day weights.
    Publishes the table as CSV, plus a summary per quarter and site, and returns it as read back.
    """
    store = Store(spark, output)
    write_planned_days(store, source)
    store.commit()
    return store.read(PLANNED_DAYS)


def write_planned_days(store: Store, source: Source) -> None:
    """Write the daily plan and its summary, and reconcile the output with the quarterly plan."""
    run_allocations = allocate_run_units(store.spark, source).drop(
        "product_units", "is_active"
    )
    runs = materialize(_with_stock_levels(run_allocations, source, "site_units"))
    weights = read_table(store.spark, source, "day_weights")
    days = spread_over_days(
        runs, weights, ["run_id"], "site_units", estimate_allocation_partitions(runs)
    )
    fact = _build_fact_rows(days, allocation_window(["run_id"]), F.col("plan_date"))
    written = materialize(
        aggregate_days(store.replace(PLANNED_DAYS, fact), *PAIR_LABEL_KEYS)
    )
    planned_columns = (
        planned_units("site_units", flow).alias(f"units_{flow}") for flow in FLOWS
    )
    expected = runs.select(*PAIR_KEYS, quarter_label(), *planned_columns)
    verify_totals = partial(
        require_equal_totals, written, expected, PAIR_LABEL_KEYS, FLOW_COLUMNS
    )
    run_concurrently(
        store.spark, [verify_totals, partial(_write_plan_summary, store, written)]
    )


def aggregate_days(days: DataFrame, *keys: str) -> DataFrame:
    """Return ``fact_rows``, ``first_date``, ``last_date`` and flow totals grouped by ``keys``."""
    return days.groupBy(*keys).agg(
        F.count("*").alias("fact_rows"),
        F.min("stock_date").alias("first_date"),
        F.max("stock_date").alias("last_date"),
        *(F.sum(flow).alias(flow) for flow in FLOW_COLUMNS),
    )


def build_daily_inventory_from_movements(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the daily fact table for every site, product and quarter that has scanner events.

    The table is published by quarter once its flow totals reconcile with the events. Events without
    a product, units or a known type are quarantined with a reason. Returns the table as read back.
    """
    movements = read_table(spark, source, "stock_movements")
    daily_flows = materialize(aggregate_daily_flows(get_valid_movements(movements)))
    quarters = daily_flows.groupBy(*PAIR_KEYS, quarter_start("flow_date")).agg(
        collect_daily_map("flow_date", F.struct(*FLOW_COLUMNS)).alias("by_day"),
        F.sum("units_shipped").alias("quarter_shipped"),
    )
    days = (
        _with_stock_levels(quarters, source, "quarter_shipped")
        .repartition(*PAIR_QUARTER_KEYS)
        .withColumn("stock_date", F.explode(list_quarter_dates()))
        .withColumn("flows", F.try_element_at("by_day", "stock_date"))
        .withColumns(
            {flow: null_to_zero(F.col("flows")[flow]) for flow in FLOW_COLUMNS}
        )
    )
    rejected = movements.withColumn("reason", movement_rejection_reason()).dropna(
        subset="reason"
    )
    store = Store(spark, output)
    store.replace_all(
        {
            SCANNED_DAYS: _build_fact_rows(
                days, pair_quarter_window(), F.col("stock_date")
            ),
            REJECTED_MOVEMENTS: rejected,
        }
    )
    expected = daily_flows.select(*PAIR_KEYS, quarter_label("flow_date"), *FLOW_COLUMNS)
    require_equal_totals(
        store.read(SCANNED_DAYS), expected, PAIR_LABEL_KEYS, FLOW_COLUMNS
    )
    store.commit()
    return store.read(SCANNED_DAYS)


def _with_stock_levels(quarters: DataFrame, source: Source, shipped: str) -> DataFrame:
    """Add opening stock, safety stock and storage capacity once per site, product and quarter."""
    with_site_capacity = with_site(
        quarters, source, to_hundredths("capacity_gwh").alias("site"), how="left"
    )
    with_capacities = with_product(
        with_site_capacity,
        source,
        to_hundredths("capacity_kwh").alias("unit"),
        how="left",
    )
    return with_capacities.select(
        *quarters.columns,
        quarter_label(),
        stock_for_cover_days(
            shipped, count_quarter_days(), policy.OPENING_COVER_DAYS
        ).alias("opening"),
        stock_for_cover_days(
            shipped, count_quarter_days(), policy.SAFETY_COVER_DAYS
        ).alias("safety"),
        storage_capacity_units("site", "unit").alias("room"),
    )


def _build_fact_rows(
    days: DataFrame, window: WindowSpec, stock_date: Column
) -> DataFrame:
    net_change = F.col("units_produced") - F.col("units_shipped")
    balances = with_running_balance(days, window, net_change).withColumn(
        "stock", floored_stock("opening")
    )
    return balances.select(
        stock_date.alias("stock_date"),
        "quarter_label",
        *PAIR_KEYS,
        *FLOW_COLUMNS,
        F.col("stock").alias("closing_stock"),
        (F.col("stock") < F.col("safety")).alias("reorder_flag"),
        utilization_pct("stock", "room").alias("capacity_utilization_pct"),
    )


def _write_plan_summary(store: Store, written: DataFrame) -> None:
    """Write row counts, date ranges and flows per quarter and site, and log the overall totals."""
    aggregates = (
        F.sum("fact_rows").alias("fact_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *(F.sum(flow).alias(flow) for flow in FLOW_COLUMNS),
    )
    by_site = written.groupBy("quarter_label", "warehouse_id").agg(*aggregates)
    summary = store.replace(PLAN_SUMMARY, by_site)
    overall = summary.agg(*aggregates, F.count_distinct("warehouse_id").alias("sites"))
    logger.info(
        "Planned daily inventory: %s",
        overall.select(F.to_json(F.struct("*"))).first()[0],
    )
