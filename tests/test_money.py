"""Tests for money expressions, checked against exact rational arithmetic."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import Window

from tests.support import make_df, collect_tuples
from tillroll.functions.money import (
    to_cents,
    checked_subtract,
    cents_to_money,
    divide_money,
    percent,
)
from tillroll.operators.ordered import RANGE_ID, running_totals_across_ranges
from tillroll.operators.series import growth_percent
from tillroll.reports.top_sellers import top_tracks


@pytest.fixture(scope="module")
def lenient(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


def round_half_away_from_zero(value: Fraction) -> Decimal:
    hundredths = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value >= 0 else -hundredths).scaleb(-2)


def test_prices_of_all_magnitudes_round_trip_through_cents(spark):
    rng = random.Random(0)
    cents = [rng.randrange(1 - 10**n, 10**n) for n in range(1, 13) for _ in range(2000)]
    cents += [10**12 - 1, 1 - 10**12, 0]
    prices = pa.array(
        [Decimal(value).scaleb(-2) for value in cents], pa.decimal128(12, 2)
    )
    df = spark.createDataFrame(pa.table({"price": prices}))
    converted = collect_tuples(
        df.select(
            to_cents("price").alias("a"), cents_to_money(to_cents("price")).alias("b")
        )
    )
    assert converted == list(zip(cents, prices.to_pylist()))


def test_division_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(0)
    pairs = [
        (a, b) for a in range(-201, 202, 3) for b in (-800, -8, -2, 1, 2, 3, 8, 800)
    ]
    pairs += [
        (rng.randrange(-(2**62), 2**62), rng.randrange(10**4, 2**62))
        for _ in range(500)
    ]
    just_below_midpoint = (10**14, 20_000 * 10**14 + 1)
    pairs.append(just_below_midpoint)
    df = make_df(spark, pairs, "a", "b")
    assert collect_tuples(
        df.select(percent("a", "b").alias("x"), divide_money("a", "b").alias("y"))
    ) == [
        (
            round_half_away_from_zero(Fraction(100 * a, b)),
            round_half_away_from_zero(Fraction(a, 100 * b)),
        )
        for a, b in pairs
    ]


def test_zero_or_null_divisor_returns_null(spark):
    df = spark.sql("VALUES (1L, 0L), (1L, NULL), (NULL, 1L) AS pairs(a, b)")
    quotients_df = df.select(
        percent("a", "b").alias("x"), divide_money("a", "b").alias("y")
    )
    assert collect_tuples(quotients_df) == [(None, None)] * 3


@pytest.mark.parametrize("quantities", [[10_000_000], [5_000_000, 5_000_000]])
def test_amount_overflow_raises_without_ansi_mode(lenient, store_of, quantities):
    lines = [
        (i, 1, 1, "9999999999.99", quantity) for i, quantity in enumerate(quantities)
    ]
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        top_tracks(lenient, store_of(tracks=[(1,)], invoice_lines=lines)).collect()


def test_subtraction_overflow_raises_without_ansi_mode(lenient):
    pairs_df = make_df(lenient, [(5, 7), (None, 1), (1, None)], "a", "b")
    assert collect_tuples(
        pairs_df.select(checked_subtract("a", "b").alias("change"))
    ) == [(-2,), (None,), (None,)]

    monthly_df = make_df(lenient, [(1, -(2**62)), (2, 2**62)], "month", "cents")
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        monthly_df.select(growth_percent("cents", Window.orderBy("month"))).collect()


def test_intermediate_running_total_overflow_raises_without_ansi_mode(lenient):
    df = make_df(
        lenient,
        [(0, 1, 2**62), (1, 2, 2**62), (1, 3, -(2**62))],
        RANGE_ID,
        "place",
        "cents",
    )
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        running_totals_across_ranges(df, ["place"], {"cents": df["cents"]}).collect()
