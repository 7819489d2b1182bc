"""Test exact arithmetic and calendar functions against the Python standard library."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from stockwatt.functions import periods
from stockwatt.functions.arithmetic import (
    divide_truncated,
    rounded_ratio,
    prorate_half_even,
)
from stockwatt.functions.energy import kwh_to_gwh
from stockwatt.functions.stock_levels import storage_capacity_units, utilization_pct
from stockwatt.loading.dimensions import build_date_dimension
from tests.support import utc_timestamp


@pytest.mark.parametrize("digits", [0, 1, 2])
def test_rounded_ratio_rounds_half_up_without_double_rounding(spark, digits):
    just_below_half = (5 * 10**17 - 1, 10 ** (18 - digits) * 10**digits)
    cases = [(n, d) for n in range(-45, 46) for d in (-8, -2, 3, 20, 200)]
    cases += [(201, 200), just_below_half]
    df = spark.createDataFrame(cases, "n bigint, d bigint")
    for n, d, actual in df.select("*", rounded_ratio("n", "d", digits)).collect():
        with localcontext(prec=60):
            assert actual == (Decimal(n) / d).quantize(
                Decimal(10) ** -digits, ROUND_HALF_UP
            )


def test_proration_rounds_half_to_even_without_overflow(spark):
    rng = Random(1)
    cases = [(amount, part, 4) for amount in range(12) for part in range(5)]
    cases += [(rng.randrange(2**63), rng.randrange(10**4), 919_908) for _ in range(200)]
    df = spark.createDataFrame(cases, "amount bigint, part bigint, whole bigint")
    for amount, part, whole, actual in df.select(
        "*", prorate_half_even(*df.columns)
    ).collect():
        assert actual == round(Fraction(amount * part, whole))


def test_division_by_zero_returns_null(spark):
    assert tuple(
        spark.range(1)
        .select(divide_truncated(1, "id"), rounded_ratio(1, "id", 1))
        .first()
    ) == (
        None,
        None,
    )


def test_kwh_to_gwh_preserves_smallest_value(spark):
    summed_kwh = F.lit(Decimal("0.01")).cast("decimal(38,2)")
    assert spark.range(1).select(kwh_to_gwh(summed_kwh)).first()[0] == 1e-8


def test_storage_capacity_and_utilization(spark):
    cases = {
        (4000, 390000, 205): (410, Decimal("50.00")),
        (600, 1350, 20000): (17777, Decimal("100.00")),
        (0, 1350, -5): (1, Decimal("0.00")),
        (50, 100, 1): (20000, Decimal("0.00")),
        (50, 100, 3): (20000, Decimal("0.02")),
        (None, 100, 3): (None, None),
        (50, 0, 3): (None, None),
    }
    df = spark.createDataFrame(list(cases), "site bigint, unit bigint, stock int")
    capacity = storage_capacity_units("site", "unit")
    actual = df.select("*", capacity, utilization_pct("stock", capacity)).collect()
    assert {row[:3]: row[3:] for row in actual} == cases


def test_date_dimension_matches_standard_library(spark, as_if_large):
    days = [(date(2020, 12, 20) + timedelta(days=offset),) for offset in range(1500)]
    calendar = build_date_dimension(
        spark.createDataFrame(days * 2, "stock_date date")
    ).collect()
    assert len(calendar) == len(days)
    for row in calendar:
        day = row.full_date
        assert row.date_key == day.isoformat()
        assert (
            row.iso_year,
            row.week_of_year,
            row.day_of_week + 1,
        ) == day.isocalendar()
        assert row.quarter_label == f"Q{(day.month + 2) // 3} {day.year}"
        assert row.is_month_end == ((day + timedelta(days=1)).day == 1)


def test_utc_date_ignores_session_time_zone(spark, as_if_large):
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2025-12-31 23:59:59.999999",
        "2026-01-01 00:00:00",
    ]
    df = spark.createDataFrame(
        [(text, utc_timestamp(text)) for text in timestamps], ["text", "at"]
    )
    for text, actual in df.select("text", periods.utc_date("at")).collect():
        assert actual.isoformat() == text[:10]


@pytest.mark.parametrize("label", ["Q5 2025", "q1 2025", "Q1", "2025-Q1", "Q1  2025"])
def test_parse_quarter_rejects_malformed_label(label):
    with pytest.raises(ValueError, match="Q3 2025"):
        periods.parse_quarter(label)
