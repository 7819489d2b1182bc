"""Cross-site planning: linked site groups, capacity-constrained allocation and stock transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt import policy
from stockwatt.operators import ordered
from stockwatt.operators.components import find_connected_components
from stockwatt.operators.joins import join_lookup, with_group_aggregates
from stockwatt.operators.latest import deduplicate_reports
from stockwatt.operators.quarters import quarter_cover, with_quarter_demand
from stockwatt.operators.totals import with_site
from stockwatt.plans.targets import (
    PRODUCT_QUARTER_KEYS,
    compute_product_demand,
    is_active_run,
)
from stockwatt.session import materialize
from stockwatt.sources.schemas import PAIR_KEYS
from stockwatt.sources.tables import Source, read_table

PRODUCT_DAY_KEYS = ("product_id", "stock_date")


def capacity_capped_site_split(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate energy demand to supply runs without exceeding any site's production capacity.

    A site's quarterly capacity is divided equally among its active runs. Weighted water-filling
    then assigns each run ``min(cap, level * weight)`` at the level that meets demand. With runs
    sorted by saturation level, each yields a candidate level that assumes exactly the preceding
    runs are at their caps; the maximum candidate is the solution.
    """
    runs = _allocate_run_capacity(spark, source)
    saturation_level = F.col("cap_gwh") / F.col("site_weight")
    running_totals = ordered.with_running_sums(
        runs,
        PRODUCT_QUARTER_KEYS,
        [saturation_level, "run_id"],
        caps="cap_gwh",
        weights="site_weight",
    )
    with_total_weight = with_group_aggregates(
        running_totals, PRODUCT_QUARTER_KEYS, "run_id", all_weights=F.sum("site_weight")
    )
    remaining_demand = F.col("demand_gwh") - (F.col("caps") - F.col("cap_gwh"))
    remaining_weight = F.col("all_weights") - (F.col("weights") - F.col("site_weight"))
    level = F.max(remaining_demand / remaining_weight)
    return with_group_aggregates(
        with_total_weight, PRODUCT_QUARTER_KEYS, "run_id", level=level
    ).select(
        "run_id",
        "quarter_label",
        *PAIR_KEYS,
        "cap_gwh",
        F.least("cap_gwh", F.col("level") * F.col("site_weight")).alias(
            "allocated_gwh"
        ),
    )


def linked_site_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of sites that share products and must be planned together.

    A group's id is its minimum site id. Each product links its sites only to the one with the
    lowest id, which connects them all without generating an edge for every pair.
    """
    runs = (
        read_table(spark, source, "supply_runs")
        .filter(F.col("site_weight") > 0)
        .select(*PAIR_KEYS)
    )
    min_site_id = F.min("warehouse_id")
    edges = materialize(
        with_group_aggregates(runs, ["product_id"], "warehouse_id", anchor=min_site_id)
    )
    components = find_connected_components(edges.select("warehouse_id", "anchor"))
    anchor_product_id = F.when(
        F.col("warehouse_id") == F.col("anchor"), F.col("product_id")
    )
    sites = edges.groupBy("warehouse_id").agg(
        F.count_distinct(anchor_product_id).alias("products")
    )
    members = sites.join(
        components, sites.warehouse_id == components.node, "left"
    ).select(
        "warehouse_id", "products", F.coalesce("root", "warehouse_id").alias("group_id")
    )
    size_aggregates = {"group_sites": F.count("*"), "group_products": F.sum("products")}
    return with_group_aggregates(
        members, ["group_id"], "warehouse_id", **size_aggregates
    ).select("warehouse_id", "group_id", "group_sites", "group_products")


def stock_transfer_proposals(spark: SparkSession, source: Source) -> DataFrame:
    """Propose daily transfers from sites with a surplus of a product to sites with a shortfall.

    Per product and day, the largest shortfall is filled first, from the largest surplus first.
    Running sums turn both sides into consecutive intervals of units. A transfer begins at each
    interval start and ends with the current shortfall or surplus, whichever ends first. This merges
    the two sides as sorted lists and avoids a cross join.
    """
    imbalances = materialize(_compute_stock_imbalances(spark, source))
    is_skewed = F.col("sites") > ordered.ROWS_PER_TASK
    has_both_sides = F.col("givers").between(1, F.col("sites") - 1)
    candidate_keys = materialize(
        imbalances.groupBy(*PRODUCT_DAY_KEYS)
        .agg(F.count("*").alias("sites"), F.count_if("gives").alias("givers"))
        .filter(has_both_sides | is_skewed)
    )

    def match_unskewed(df: DataFrame) -> DataFrame:
        matchable = df.join(candidate_keys, list(PRODUCT_DAY_KEYS), "left_semi")
        return _match_offers(matchable, split=False)

    skewed_keys = candidate_keys.filter(is_skewed)
    if skewed_keys.isEmpty():
        return match_unskewed(imbalances)
    skewed, unskewed = (
        join_lookup(imbalances, skewed_keys, PRODUCT_DAY_KEYS, how)
        for how in ("left_semi", "left_anti")
    )
    return match_unskewed(unskewed).unionByName(_match_offers(skewed, split=True))


def _match_offers(imbalances: DataFrame, split: bool) -> DataFrame:
    intervals = ordered.with_running_sums(
        imbalances,
        [*PRODUCT_DAY_KEYS, "gives"],
        [F.desc("amount"), "warehouse_id"],
        split=split,
        end="amount",
    ).withColumn("start", F.col("end") - F.col("amount"))
    site_interval = F.struct("end", "warehouse_id")
    merged = ordered.with_running_maxima(
        intervals.drop("amount"),
        PRODUCT_DAY_KEYS,
        ["start", "gives"],
        split=split,
        giver=F.when(F.col("gives"), site_interval),
        taker=F.when(~F.col("gives"), site_interval),
    )
    return (
        merged.dropna(subset=["giver", "taker"])
        .select(
            F.col("stock_date").alias("plan_date"),
            "product_id",
            F.col("giver.warehouse_id").alias("from_warehouse_id"),
            F.col("taker.warehouse_id").alias("to_warehouse_id"),
            (F.least("giver.end", "taker.end") - F.col("start")).alias("units"),
        )
        .filter(F.col("units") > 0)
    )


def _allocate_run_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each active run's share of site capacity, per quarter with demand for its product."""
    weighted_runs = read_table(spark, source, "supply_runs").filter(
        F.col("site_weight") > 0
    )
    # Pre-aggregate by start year to keep the collected array small however many runs a site has.
    run_counts = (
        weighted_runs.groupBy("warehouse_id", "from_year")
        .count()
        .groupBy("warehouse_id")
        .agg(F.collect_list(F.struct("from_year", "count")).alias("starts"))
    )
    sites = with_site(run_counts, source, "capacity_gwh").filter(
        F.col("capacity_gwh") > 0
    )
    demand = (
        compute_product_demand(spark, source)
        .filter(F.col("target_gwh") > 0)
        .select(*PRODUCT_QUARTER_KEYS, "quarter_label", "target_gwh")
    )
    started_counts = F.filter(
        "starts", lambda x: x["from_year"] <= F.year("quarter_start")
    )
    active_run_count = F.aggregate(
        started_counts, F.lit(0.0), lambda acc, x: acc + x["count"]
    )
    return (
        join_lookup(
            join_lookup(weighted_runs, sites, "warehouse_id"), demand, "product_id"
        )
        .filter(is_active_run())
        .select(
            "run_id",
            *PAIR_KEYS,
            "site_weight",
            "quarter_start",
            "quarter_label",
            F.col("target_gwh").cast("double").alias("demand_gwh"),
            (F.col("capacity_gwh") / (4 * active_run_count)).alias("cap_gwh"),
        )
    )


def _compute_stock_imbalances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each site's daily shortfall below safety stock or surplus above opening stock."""
    reports = read_table(spark, source, "daily_inventory")
    stock = F.col("closing_stock")
    shortfall = quarter_cover(policy.SAFETY_COVER_DAYS) - stock
    surplus = stock - quarter_cover(policy.OPENING_COVER_DAYS)
    imbalances = (
        with_quarter_demand(
            deduplicate_reports(reports, "units_shipped", "closing_stock")
        )
        .filter(stock >= 0)
        .select(
            *PRODUCT_DAY_KEYS,
            "warehouse_id",
            (surplus > 0).alias("gives"),
            F.greatest(shortfall, surplus).alias("amount"),
        )
        .filter(F.col("amount") > 0)
    )
    return with_site(imbalances, source)
