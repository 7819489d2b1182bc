"""Early warning of reorder alerts, using logistic regression on each site-product pair's history."""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import clamp_min, null_to_zero
from stockwatt.functions.periods import DAYS_PER_WEEK
from stockwatt.operators.latest import deduplicate_reports, pair_window
from stockwatt.operators.ordered import cumulative_frame
from stockwatt.session import materialize
from stockwatt.sources.schemas import PAIR_DAY_KEYS, MEASURE_COLUMNS
from stockwatt.sources.tables import Source, read_table

LABEL_COLUMN = "alert_within_week"
FEATURE_COLUMNS = (
    "above_trigger",
    "above_low",
    "alert_recency",
    "alert_habit",
    "net_flow",
    "is_idle",
)

RECENT_DAYS = 28
# Prior for the reorder point, in days of cover, until a pair has flag transitions of its own.
DEFAULT_REORDER_POINT_DAYS = 5.0
REGULARIZATION = 1e-4
# Round the fitted weights so that risk scores do not depend on how the data is partitioned.
WEIGHT_DIGITS = 4


def reorder_risk_model(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 3, 24),
    training_cases: int = 10_000_000,
) -> DataFrame:
    """Predict the one-week alert risk of each unflagged report from ``first_day`` to ``last_day``.

    To avoid leakage, the model trains on days whose label window ended before ``first_day``, and a
    day's features use no later data. If there are more than ``training_cases`` such rows, it trains
    on a uniform sample of about that size. Every day is scored, and the actual label is returned
    with the predicted risk.
    """
    features_df = build_risk_features(read_table(spark, source, "daily_inventory"))
    unflagged_df = materialize(
        features_df.filter(~F.col("reorder_flag") & (F.col("stock_date") <= last_day))
    )
    train_df = unflagged_df.filter(
        F.col("stock_date") < first_day - timedelta(days=DAYS_PER_WEEK)
    )
    return unflagged_df.filter(F.col("stock_date") >= first_day).select(
        *PAIR_DAY_KEYS,
        LABEL_COLUMN,
        fit_risk_model(train_df, training_cases).alias("risk"),
    )


def build_risk_features(reports: DataFrame) -> DataFrame:
    """Build historical features per pair and day, labelled by whether an alert followed in a week.

    Sites set their own reorder points and do not report them. Each pair's reorder point is estimated
    as the geometric mean of the days of cover at its flag transitions so far, which is robust to a
    single idle period. Distances are normalized by the typical daily stock change, so that large
    and small pairs can share one model.
    """
    day_window = pair_window("day")
    cumulative_window = cumulative_frame(day_window)
    recent_window = day_window.rangeBetween(1 - RECENT_DAYS, Window.currentRow)
    past_week_window = day_window.rangeBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    next_week_window = day_window.rangeBetween(1, DAYS_PER_WEEK)
    flag = F.col("reorder_flag")
    closing_stock = F.col("closing_stock")
    net_units = F.col("units_produced").cast("double") - F.col("units_shipped")
    daily_df = deduplicate_reports(reports, *MEASURE_COLUMNS).withColumn(
        "day", F.unix_date("stock_date")
    )
    stats_df = daily_df.withColumns(
        {
            LABEL_COLUMN: F.count_if(flag).over(next_week_window) > 0,
            "stock": clamp_min(
                F.last(closing_stock, ignorenulls=True).over(cumulative_window), 0
            ),
            "low": null_to_zero(
                F.min(F.when(~flag & (closing_stock >= 0), closing_stock)).over(
                    recent_window
                )
            ),
            "demand": clamp_min(F.avg("units_shipped").over(recent_window), 0),
            "swing": null_to_zero(F.avg(F.abs(net_units)).over(recent_window)),
            "week_net": null_to_zero(F.avg(net_units).over(past_week_window)),
            "last_alert": F.max(F.when(flag, F.col("stock_date"))).over(
                cumulative_window
            ),
            "alert_share": null_to_zero(
                F.avg(flag.cast("int")).over(cumulative_window)
            ),
            "turned": flag != F.lag(flag).over(day_window),
        }
    )
    stock, demand = F.col("stock"), F.col("demand")
    transition_log_cover = F.when(F.col("turned"), F.log1p(stock / (demand + 0.1)))
    log_cover_sum = null_to_zero(
        F.sum(transition_log_cover).over(cumulative_window)
    ) + math.log1p(DEFAULT_REORDER_POINT_DAYS)
    reorder_point_days = F.expm1(
        log_cover_sum / (F.count(transition_log_cover).over(cumulative_window) + 1)
    )
    weekly_volatility = (F.col("swing") + 0.5) * DAYS_PER_WEEK**0.5
    features = {
        "above_trigger": F.asinh(
            (stock - reorder_point_days * demand) / weekly_volatility
        ),
        "above_low": F.asinh((stock - F.col("low")) / weekly_volatility),
        "alert_recency": null_to_zero(
            F.pow(F.datediff("stock_date", "last_alert"), -0.5)
        ),
        "alert_habit": F.sqrt("alert_share"),
        "net_flow": F.tanh(F.col("week_net") / (2 * demand + 1)),
        "is_idle": (demand == 0).cast("double"),
    }
    feature_exprs = (features[name].alias(name) for name in FEATURE_COLUMNS)
    return stats_df.select(*PAIR_DAY_KEYS, "reorder_flag", LABEL_COLUMN, *feature_exprs)


def fit_risk_model(train_df: DataFrame, training_cases: int) -> Column:
    """Fit the model on up to about ``training_cases`` rows and return its scoring expression."""
    row_count, alert_count = train_df.agg(
        F.count("*"), F.count_if(LABEL_COLUMN)
    ).first()
    if alert_count in (0, row_count):
        return F.lit(alert_count / row_count if row_count else 0.5)
    sample_df = train_df.filter(
        F.pmod(F.xxhash64(*PAIR_DAY_KEYS), row_count) < training_cases
    ).select(
        F.col(LABEL_COLUMN).cast("int").alias("label"),
        array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features"),
    )
    model = LogisticRegression(regParam=REGULARIZATION).fit(sample_df)
    intercept, *weights = (
        round(float(weight), WEIGHT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    )
    terms = (F.col(name) * weight for name, weight in zip(FEATURE_COLUMNS, weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
