"""Supply plan validation: coverage of quarterly totals and planning assumptions versus actuals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.functions.arithmetic import (
    null_to_zero,
    percent,
    divide_truncated,
    rounded_ratio,
    total,
)
from stockwatt.functions.energy import kwh_to_gwh, gwh_to_kwh, units_to_kwh
from stockwatt.functions.periods import list_quarter_dates, quarter_label, quarter_start
from stockwatt.operators.joins import join_lookup
from stockwatt.operators.latest import deduplicate_reports
from stockwatt.operators.quarters import get_family_targets
from stockwatt.operators.totals import aggregate_reports, with_product
from stockwatt.plans.targets import PLANNED_FLOWS, compute_product_demand, whole_units
from stockwatt.sources.schemas import FAMILY_QUARTER_KEYS, FLOW_COLUMNS, PAIR_KEYS
from stockwatt.sources.tables import Source, read_table

# Means use fixed-point millionths of a unit so that their sums are exact and order-independent.
MEAN_SCALE = 1_000_000


def supply_plan_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each family's quarterly total into planned energy and unplanned energy by cause.

    The total equals ``planned_gwh`` plus energy not allocated to any product (negative if shares
    exceed 1), energy for products without a unit capacity, the remainder from rounding down to
    whole units, and energy for products that no site builds yet.
    """
    first_years = (
        read_table(spark, source, "supply_runs")
        .filter(F.col("site_weight") > 0)
        .groupBy("product_id")
        .agg(F.min("from_year").alias("built_from"))
    )
    whole_unit_kwh = units_to_kwh(whole_units())
    kwh_by_stage = {
        "shared": gwh_to_kwh("target_gwh"),
        "rated": F.when(F.col("capacity_kwh") > 0, gwh_to_kwh("target_gwh")),
        "in_units": whole_unit_kwh,
        "planned": F.when(
            F.col("built_from") <= F.year("quarter_start"), whole_unit_kwh
        ),
    }
    stage_totals = (
        join_lookup(
            compute_product_demand(spark, source), first_years, "product_id", "left"
        )
        .groupBy(*FAMILY_QUARTER_KEYS)
        .agg(*(F.sum(kwh).alias(stage) for stage, kwh in kwh_by_stage.items()))
    )
    targets = get_family_targets(read_table(spark, source, "quarterly_deployments"))
    return (
        targets.filter(F.col("total_gwh") >= 0)
        .join(stage_totals, list(FAMILY_QUARTER_KEYS), "left")
        .select(
            "family_id",
            "quarter_label",
            F.col("total_gwh").cast("double"),
            kwh_to_gwh(gwh_to_kwh("total_gwh") - null_to_zero("shared")).alias(
                "unshared_gwh"
            ),
            kwh_to_gwh(null_to_zero("shared") - null_to_zero("rated")).alias(
                "unrated_gwh"
            ),
            kwh_to_gwh(null_to_zero("rated") - null_to_zero("in_units")).alias(
                "leftover_gwh"
            ),
            kwh_to_gwh(null_to_zero("in_units") - null_to_zero("planned")).alias(
                "unbuilt_gwh"
            ),
            kwh_to_gwh(null_to_zero("planned")).alias("planned_gwh"),
        )
    )


def planning_assumption_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the plan's assumed ratios with reported actuals per quarter.

    Production, receipts, and utility and residential shipments are each expressed as a percentage
    of total shipped energy. All reports for known products are included.
    """
    product_type = F.lower(F.trim("product_type"))
    shipped_kwh = units_to_kwh("units_shipped")
    assumptions = {
        "production": (policy.FLOW_FACTORS["produced"], units_to_kwh("units_produced")),
        "receipts": (policy.FLOW_FACTORS["received"], units_to_kwh("units_received")),
        "utility": (
            policy.UTILITY_SHARE,
            F.when(product_type == "utility", shipped_kwh),
        ),
        "residential": (
            policy.RESIDENTIAL_SHARE,
            F.when(product_type == "residential", shipped_kwh),
        ),
    }
    comparisons = (
        F.struct(
            F.lit(name).alias("assumption"),
            F.lit(float(assumed_ratio * 100)).alias("assumed_pct"),
            percent(total(kwh), total(shipped_kwh)).alias("observed_pct"),
        )
        for name, (assumed_ratio, kwh) in assumptions.items()
    )
    reports = read_table(spark, source, "daily_inventory")
    by_product = aggregate_reports(reports, "product_id", quarter_start("stock_date"))
    return (
        with_product(by_product, source, "product_type", "capacity_kwh")
        .groupBy("quarter_start")
        .agg(F.array(*comparisons).alias("findings"))
        .select(quarter_label(), F.inline("findings"))
    )


def learn_day_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Derive planning day weights from each family's reported day-of-week seasonality.

    A family's energy on a weekday is the sum of its site-product means for that weekday, using the
    latest report per day and excluding negative values. The weight is that energy divided by its
    mean across the reported weekdays, so weights average 1 and never exceed 7. The result has the
    ``day_weights`` schema and covers every day of the family's published quarters. Weights without
    history are null, which is treated as an ordinary day.
    """

    def scaled_mean(flow: str) -> Column:
        units = F.when(F.col(f"units_{flow}") >= 0, F.col(f"units_{flow}"))
        return divide_truncated(
            F.sum(units).cast("decimal(20,0)") * MEAN_SCALE, F.count(units)
        ).alias(flow)

    pair_means = (
        deduplicate_reports(read_table(spark, source, "daily_inventory"), *FLOW_COLUMNS)
        .groupBy(*PAIR_KEYS, F.weekday("stock_date").alias("weekday"))
        .agg(*map(scaled_mean, PLANNED_FLOWS))
    )
    weekday_weights = (
        with_product(pair_means, source, "family_id", "capacity_kwh")
        .filter(F.isnotnull("family_id") & (F.col("capacity_kwh") > 0))
        .groupBy("family_id", "weekday")
        .agg(
            *(
                F.sum(units_to_kwh(flow)).cast("decimal(32,2)").alias(flow)
                for flow in PLANNED_FLOWS
            )
        )
        .select("family_id", "weekday", *map(_weekday_weight, PLANNED_FLOWS))
    )
    plan_dates = (
        get_family_targets(read_table(spark, source, "quarterly_deployments"))
        .select("family_id", F.explode(list_quarter_dates()).alias("plan_date"))
        .withColumn("weekday", F.weekday("plan_date"))
    )
    return join_lookup(
        plan_dates, weekday_weights, ["family_id", "weekday"], "left"
    ).drop("weekday")


def _weekday_weight(flow: str) -> Column:
    family_window = Window.partitionBy("family_id")
    weight = rounded_ratio(
        F.col(flow) * F.count(flow).over(family_window),
        F.sum(flow).over(family_window),
        2,
    )
    return weight.cast("decimal(4,2)").alias(f"{flow}_weight")
