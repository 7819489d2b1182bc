"""Shipment forecasts, fitted using only aggregations so that each series can have its own model."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwatt.demand.patterns import get_daily_shipments
from stockwatt.functions.arithmetic import clamp_min, null_to_zero, safe_divide
from stockwatt.functions.energy import kwh_to_gwh, units_to_kwh
from stockwatt.functions.periods import (
    parse_quarter,
    count_quarter_days,
    quarter_index,
    quarter_start,
)
from stockwatt.operators.latest import global_aggregate
from stockwatt.operators.ordered import with_running_sums, cumulative_frame
from stockwatt.operators.quarters import quarter_lag_window
from stockwatt.operators.totals import with_product
from stockwatt.session import materialize
from stockwatt.sources.schemas import PAIR_KEYS
from stockwatt.sources.tables import Source

RECENT_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 14
# Each weekday factor is shrunk toward 1 by this many pseudo-observations of an average day.
PRIOR_WEEKS = 2
# Additional digits would only reflect floating-point summation order.
FORECAST_DIGITS = 6

# Weight of each quarter relative to the next when smoothing a pair's daily shipment rate.
QUARTER_DECAY = 0.5
# A pair with no reports for this many days before quarter end is treated as inactive.
INACTIVITY_DAYS = 14


def forecast_daily_shipments(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2026, 3, 3),
    horizon: int = 28
) -> DataFrame:
    """Forecast each active pair's shipments for the ``horizon`` days after ``cutoff``.

    The forecast is a level multiplied by a weekday factor. Factors are estimated from all days
    through the cutoff; the level is a deseasonalized, exponentially weighted mean. The result also
    includes a four-week average baseline and the actual shipments for comparison.
    """
    units, age = F.col("units_shipped"), F.col("age")
    is_historical = age >= 0
    is_recent = age.between(0, RECENT_DAYS - 1)
    weight = F.when(is_historical, F.pow(0.5, age / LEVEL_HALF_LIFE_DAYS))
    holdout_actual = F.when(~is_historical, F.struct("stock_date", "units_shipped"))
    weekday_stats = (
        get_daily_shipments(spark, source)
        .filter(F.col("stock_date") <= F.date_add(F.lit(cutoff), horizon))
        .withColumn("age", F.datediff(F.lit(cutoff), "stock_date"))
        .repartition(*PAIR_KEYS)
        .groupBy(*PAIR_KEYS, F.weekday("stock_date").alias("weekday"))
        .agg(
            F.count_if(is_historical).alias("days"),
            F.avg(F.when(is_historical, clamp_min(units, 0))).alias("mean"),
            F.sum(weight).alias("weight"),
            F.sum(weight * clamp_min(units, 0)).alias("weighted_units"),
            F.count_if(is_recent).alias("recent_days"),
            F.sum(F.when(is_recent, units)).alias("recent_units"),
            F.collect_list(holdout_actual).alias("actuals"),
        )
    )
    raw_factor = F.coalesce(
        safe_divide("mean", F.avg("mean").over(Window.partitionBy(*PAIR_KEYS))),
        F.lit(1.0),
    )
    smoothed_factor = (F.col("days") * raw_factor + PRIOR_WEEKS) / (
        F.col("days") + PRIOR_WEEKS
    )
    models = (
        weekday_stats.withColumn("factor", smoothed_factor)
        .groupBy(*PAIR_KEYS)
        .agg(
            safe_divide(
                F.sum("weighted_units"), F.sum(F.col("weight") * F.col("factor"))
            ).alias("level"),
            F.map_from_entries(F.collect_list(F.struct("weekday", "factor"))).alias(
                "factors"
            ),
            safe_divide(F.sum("recent_units"), F.sum("recent_days")).alias(
                "baseline_units"
            ),
            F.map_from_entries(F.flatten(F.collect_list("actuals"))).alias("actuals"),
        )
        .filter(F.isnotnull("baseline_units"))
    )
    forecast_dates = F.sequence(
        F.date_add(F.lit(cutoff), 1), F.date_add(F.lit(cutoff), horizon)
    )
    day_factor = F.coalesce(
        F.try_element_at("factors", F.weekday("forecast_date")), F.lit(1.0)
    )
    return models.withColumn("forecast_date", F.explode(forecast_dates)).select(
        *PAIR_KEYS,
        "forecast_date",
        F.round(F.col("level") * day_factor, FORECAST_DIGITS).alias("forecast_units"),
        "baseline_units",
        F.try_element_at("actuals", "forecast_date").alias("actual_units"),
    )


def forecast_quarter_energy(
    spark: SparkSession,
    source: Source,
    *,
    last_quarter: str = "Q4 2025",
    coverage: float = 0.8
) -> DataFrame:
    """Forecast each family's shipped energy for the quarter after ``last_quarter``.

    The baseline is the run rate: what active pairs would ship at their daily rate, smoothed across
    quarters because strong and weak ones tend to alternate. It is scaled by the ratios of actuals
    to run rate, pooled over all earlier quarters and families. The median ratio gives the point
    forecast, and the central ``coverage`` share of the ratios gives the prediction interval.
    """
    origin = parse_quarter(last_quarter)
    next_quarter_kwh = F.max("shipped_kwh").over(quarter_lag_window(["family_id"], -1))
    run_rates = materialize(
        _compute_family_run_rates(spark, source, origin)
        .withColumn("next_kwh", null_to_zero(next_quarter_kwh))
        .filter(F.col("quarter_start") <= origin)
    )
    history = run_rates.filter(
        (F.col("quarter_start") < origin) & (F.col("run_rate_kwh") > 0)
    )
    ratio_counts = history.groupBy(
        safe_divide("next_kwh", "run_rate_kwh").alias("outcome")
    ).count()
    ratio_cdf = with_running_sums(
        ratio_counts, [], ["outcome"], reached="count"
    ).withColumn(
        "share", safe_divide("reached", global_aggregate(history, F.count("*")))
    )
    tail_prob = (1 - coverage) / 2
    quantiles = (
        F.min(F.when(F.col("share") >= q, F.col("outcome")))
        for q in (0.5, tail_prob, 1 - tail_prob)
    )
    multipliers = global_aggregate(ratio_cdf, F.array(*quantiles))

    def estimate_gwh(index: int) -> Column:
        return clamp_min(
            kwh_to_gwh("run_rate_kwh")
            * F.coalesce(F.get("multiples", index), F.lit(1.0)),
            0,
        )

    return (
        run_rates.filter(F.col("quarter_start") == origin)
        .withColumn("multiples", multipliers)
        .select(
            "family_id",
            kwh_to_gwh("shipped_kwh").alias("previous_gwh"),
            kwh_to_gwh("next_kwh").alias("actual_gwh"),
            estimate_gwh(0).alias("forecast_gwh"),
            estimate_gwh(1).alias("lower_gwh"),
            estimate_gwh(2).alias("upper_gwh"),
        )
    )


def _compute_family_run_rates(
    spark: SparkSession, source: Source, origin: date
) -> DataFrame:
    """Compute each family's shipped energy per quarter and its run-rate projection for the next."""
    next_quarter_start = F.add_months("quarter_start", 3)
    weight = F.pow(QUARTER_DECAY, quarter_index(F.lit(origin)) - quarter_index())
    window = cumulative_frame(Window.partitionBy(*PAIR_KEYS).orderBy("quarter_start"))
    days = F.datediff(next_quarter_start, "first_day")
    daily_rate = safe_divide(
        F.sum(weight * F.col("units")).over(window), F.sum(weight * days).over(window)
    )
    is_active = F.datediff(next_quarter_start, "last_day") <= INACTIVITY_DAYS
    pair_rates = (
        get_daily_shipments(spark, source)
        .filter(F.col("stock_date") < F.add_months(F.lit(origin), 6))
        .groupBy(*PAIR_KEYS, quarter_start("stock_date"))
        .agg(
            F.sum("units_shipped").alias("units"),
            F.min("stock_date").alias("first_day"),
            F.max("stock_date").alias("last_day"),
        )
        .withColumn("pace", null_to_zero(F.when(is_active, daily_rate)))
    )
    # Cast to decimal so that the sum of the run rates does not depend on row order.
    projected_kwh = clamp_min(
        units_to_kwh("pace") * count_quarter_days(next_quarter_start), 0
    ).cast("decimal(28,2)")
    return (
        with_product(pair_rates, source, "family_id", "capacity_kwh")
        .dropna()
        .groupBy("family_id", "quarter_start")
        .agg(
            F.sum(units_to_kwh("units")).alias("shipped_kwh"),
            F.sum(projected_kwh).alias("run_rate_kwh"),
        )
    )
