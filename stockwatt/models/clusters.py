"""Cluster site-product pairs by their weekly shipment pattern."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.demand.patterns import get_daily_shipments
from stockwatt.functions.arithmetic import safe_divide
from stockwatt.operators.joins import join_lookup
from stockwatt.session import materialize, run_concurrently
from stockwatt.sources.schemas import PAIR_KEYS
from stockwatt.sources.tables import Source

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
MIN_SHIPPING_DAYS = 28
NUM_INITIALIZATIONS = 3


def build_weekly_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each weekday's share of average weekly shipments per site-product pair.

    Only pairs with a report for every weekday and at least ``MIN_SHIPPING_DAYS`` shipping days
    are included.
    """
    units = F.col("units_shipped")
    weekday_means = (
        F.avg(F.when(F.col("weekday") == index, units)).alias(name)
        for index, name in enumerate(WEEKDAYS)
    )
    return (
        get_daily_shipments(spark, source)
        .filter(units >= 0)
        .withColumn("weekday", F.weekday("stock_date"))
        .groupBy(*PAIR_KEYS)
        .agg(*weekday_means, F.count_if(units > 0).alias("shipping_days"))
        .withColumn("week", sum(map(F.col, WEEKDAYS)))
        .filter(F.isnotnull("week") & (F.col("shipping_days") >= MIN_SHIPPING_DAYS))
        .select(
            *PAIR_KEYS, *(safe_divide(name, "week").alias(name) for name in WEEKDAYS)
        )
    )


def demand_pattern_clusters(
    spark: SparkSession, source: Source, *, clusters: int = 4
) -> DataFrame:
    """Cluster pairs by weekly profile, regardless of volume, to inform the weights used in plans.

    Runs k-means with several initializations and keeps the lowest-cost model. ``distance`` is the
    Euclidean distance from a pair's profile to its cluster centroid.
    """
    assignments = _assign_clusters(
        materialize(build_weekly_profiles(spark, source)), clusters
    )
    centroids = assignments.groupBy("cluster").agg(
        F.struct(*(F.avg(name).alias(name) for name in WEEKDAYS)).alias("centre")
    )
    squared_diffs = ((F.col(name) - F.col("centre")[name]) ** 2 for name in WEEKDAYS)
    return join_lookup(assignments, centroids, "cluster").select(
        *PAIR_KEYS,
        (F.col("saturday") + F.col("sunday")).alias("weekend_share"),
        "cluster",
        F.sqrt(sum(squared_diffs)).alias("distance"),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    training_data = profiles.withColumn("features", array_to_vector(F.array(*WEEKDAYS)))
    # The default block solver fails when there are fewer distinct profiles than clusters.
    make_estimator = partial(
        KMeans, k=num_clusters, solver="row", predictionCol="cluster"
    )
    fit_tasks = [
        partial(make_estimator(seed=seed).fit, training_data)
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(training_data.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).drop("features")
