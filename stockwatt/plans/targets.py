"""Allocation of each family's quarterly energy total to whole units per product, site and day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import null_to_zero, divide_truncated
from stockwatt.functions.energy import MWH_PER_GWH, gwh_to_kwh, units_to_kwh
from stockwatt.functions.periods import quarter_label, quarter_start
from stockwatt.operators.allocation import planned_units, spread_over_days
from stockwatt.operators.joins import join_lookup, with_group_aggregates
from stockwatt.operators.quarters import get_family_targets
from stockwatt.operators.totals import aggregate_reports
from stockwatt.session import materialize
from stockwatt.sources.schemas import PAIR_KEYS
from stockwatt.sources.tables import Source, read_table

PLANNED_FLOWS = ("shipped", "produced", "received")
PRODUCT_QUARTER_KEYS = ("product_id", "quarter_start")


def compute_product_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's demand in GWh as its ``plan_share`` of the family's quarterly total.

    Shares are not normalized. Null or negative shares and totals are excluded.
    """
    columns = ("product_id", "family_id", "plan_share", "capacity_kwh")
    products = read_table(spark, source, "products", *columns).filter(
        F.col("plan_share") >= 0
    )
    targets = get_family_targets(read_table(spark, source, "quarterly_deployments"))
    product_targets = join_lookup(
        products, targets.filter(F.col("total_gwh") >= 0), "family_id"
    )
    return product_targets.withColumn(
        "target_gwh", F.col("total_gwh") * F.col("plan_share")
    )


def whole_units() -> Column:
    """Convert ``target_gwh`` to units, rounding down; null unless the unit capacity is positive."""
    return F.when(
        F.col("capacity_kwh") > 0,
        divide_truncated(gwh_to_kwh("target_gwh"), "capacity_kwh"),
    )


def compute_product_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return demand with ``product_units`` for products that have a positive unit capacity."""
    demand = compute_product_demand(spark, source).filter(F.col("capacity_kwh") > 0)
    return demand.withColumn("product_units", whole_units())


def is_active_run() -> Column:
    """Return whether a supply run has a positive weight and has started by the row's quarter."""
    return (null_to_zero("site_weight") > 0) & (
        F.col("from_year") <= F.year("quarter_start")
    )


def allocate_run_units(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each product's quarterly units to its supply runs as ``site_units``."""
    plans = compute_product_units(spark, source).select(
        *PRODUCT_QUARTER_KEYS, "family_id", "product_units"
    )
    runs = materialize(
        join_lookup(read_table(spark, source, "supply_runs"), plans, "product_id")
        .withColumn("weight", F.when(is_active_run(), F.col("site_weight")))
        .drop("site_weight", "from_year")
    )
    # Shares are read twice. Include only aggregates both reads use, so Spark computes them once.
    with_total_weight = with_group_aggregates(
        runs, PRODUCT_QUARTER_KEYS, "run_id", all_weights=F.sum("weight")
    )
    weighted_units = F.col("product_units").cast("decimal(20,0)") * F.col("weight")
    shares = with_total_weight.withColumn(
        "share", null_to_zero(divide_truncated(weighted_units, "all_weights"))
    )
    last_active_run = F.max(F.when(F.isnotnull("weight"), F.col("run_id")))
    shares_with_totals = with_group_aggregates(
        shares,
        PRODUCT_QUARTER_KEYS,
        "run_id",
        handed_out=F.sum("share"),
        last_run=last_active_run,
    )
    remainder = F.when(
        F.col("run_id") == F.col("last_run"),
        F.col("product_units") - F.col("handed_out"),
    )
    return shares_with_totals.select(
        "run_id",
        *PAIR_KEYS,
        "family_id",
        "quarter_start",
        "product_units",
        F.col("weight").isNotNull().alias("is_active"),
        (F.col("share") + null_to_zero(remainder)).alias("site_units"),
    )


def product_unit_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each product's share of its family's quarterly total to a target in whole units.

    ``leftover_kwh`` is the rounding remainder, which is always less than one unit's capacity.
    """
    return compute_product_units(spark, source).select(
        "product_id",
        "quarter_label",
        "family_id",
        F.col("target_gwh").cast("double"),
        F.col("product_units").alias("target_units"),
        (gwh_to_kwh("target_gwh") - units_to_kwh("product_units"))
        .cast("double")
        .alias("leftover_kwh"),
    )


def site_unit_split(spark: SparkSession, source: Source) -> DataFrame:
    """Split each product's quarterly units across its supply runs, preserving the total.

    Active runs get a weighted share, rounded down, and the one with the highest id gets the
    remainder. Runs without a weight, or before their start year, are retained with 0 units.
    """
    return allocate_run_units(spark, source).select(
        "run_id",
        quarter_label(),
        *PAIR_KEYS,
        "product_units",
        "is_active",
        "site_units",
    )


def allocate_totals_to_days(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each family's quarterly total to days in whole MWh, preserving the total.

    The rounding difference is applied to the first day; ``went_negative`` flags negative results.
    """
    totals = (
        get_family_targets(read_table(spark, source, "quarterly_deployments"))
        .filter(F.col("total_gwh") >= 0)
        .select(
            "family_id",
            "quarter_start",
            (F.col("total_gwh") * MWH_PER_GWH).cast("bigint").alias("total_mwh"),
        )
    )
    weights = read_table(spark, source, "day_weights")
    return spread_over_days(totals, weights, ["family_id"], "total_mwh").select(
        "family_id",
        "plan_date",
        *(F.col(f"units_{flow}").alias(f"{flow}_mwh") for flow in PLANNED_FLOWS),
        (F.least(*(f"units_{flow}" for flow in PLANNED_FLOWS)) < 0).alias(
            "went_negative"
        ),
    )


def plan_vs_actual_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Compare planned flows with reported actuals per product and quarter.

    A full outer join retains both plans without actuals and actuals without a plan.
    """
    reports = read_table(spark, source, "daily_inventory")
    actuals = aggregate_reports(reports, "product_id", quarter_start("stock_date"))
    plans = compute_product_units(spark, source).select(
        *PRODUCT_QUARTER_KEYS, "product_units"
    )
    return plans.join(actuals, list(PRODUCT_QUARTER_KEYS), "full").select(
        "product_id",
        quarter_label(),
        *(
            planned_units("product_units", flow).alias(f"planned_{flow}")
            for flow in PLANNED_FLOWS
        ),
        *(
            null_to_zero(f"units_{flow}").alias(f"actual_{flow}")
            for flow in PLANNED_FLOWS
        ),
        (null_to_zero("units_shipped") - F.col("product_units")).alias(
            "shipped_variance"
        ),
    )
