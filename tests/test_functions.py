"""Tests for the shared column expressions at boundary values and against exact arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierpay.functions.decimals import AMOUNT_TYPE, safe_ratio, scale_amount
from tierpay.functions.months import (
    Month,
    in_months,
    month_number,
    month_from_number,
    collect_distinct_months,
    up_to_month,
)
from tierpay.functions.tiers import band, next_tier, role_rate, tier_value
from tierpay.scheme import DEFAULT_SCHEME

EPSILON = Decimal("0.000001")


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over decimal columns named a and b."""

    def evaluate_column(column, *operands):
        schema = ", ".join(f"{name} {AMOUNT_TYPE}" for name in "ab"[: len(operands)])
        rows = [
            [None if x is None else Decimal(x) for x in row] for row in zip(*operands)
        ]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(column).collect()
        ]

    return evaluate_column


def boundary_values(*thresholds):
    return [
        Decimal(threshold) + offset
        for threshold in thresholds
        for offset in (-EPSILON, 0, EPSILON)
    ]


def expected_tier_values(*values):
    """Return the expected results for the ``boundary_values`` of ascending tier thresholds."""
    tier_values = [0, *map(Decimal, values)]
    return [
        value
        for previous, current in pairwise(tier_values)
        for value in (previous, current, current)
    ]


@pytest.mark.parametrize(
    ("ladders", "role", "rates"),
    [
        (DEFAULT_SCHEME.group_rates, "AE", ("0.0015", "0.0035", "0.0060")),
        (DEFAULT_SCHEME.group_rates, "AAM", ("0.0010", "0.0020", "0.0030")),
        (DEFAULT_SCHEME.group_rates, "RBM", ("0.0004", "0.0008", "0.0012")),
        (DEFAULT_SCHEME.total_rates, "AE", ("0.0007", "0.0015", "0.0030")),
        (DEFAULT_SCHEME.total_rates, "AAM", ("0.0005", "0.0010", "0.0015")),
        (DEFAULT_SCHEME.total_rates, "RBM", ("0.0002", "0.0004", "0.0006")),
    ],
)
def test_commission_rates_change_exactly_at_tier_thresholds(
    spark, ladders, role, rates
):
    rows = [(role, attainment) for attainment in boundary_values("0.8", "0.9", "1")]
    attainment_df = spark.createDataFrame(
        rows, f"role string, attainment {AMOUNT_TYPE}"
    )
    actual = attainment_df.select(role_rate(ladders, F.col("attainment"))).collect()
    assert [row[0] for row in actual] == expected_tier_values(*rates)


def test_multiplier_changes_exactly_at_tier_thresholds(evaluate):
    tiers = DEFAULT_SCHEME.multipliers
    ratios = boundary_values("0.8", "0.9", "0.95")
    assert evaluate(tier_value(tiers, F.col("a")), ratios) == expected_tier_values(
        "0.8", "0.9", "1"
    )
    assert evaluate(next_tier(tiers, F.col("a")), [0, "0.8", "0.95"]) == [
        Decimal("0.8"),
        Decimal("0.9"),
        None,
    ]


@pytest.mark.parametrize(
    ("bonus", "edges"),
    [
        (DEFAULT_SCHEME.active_outlets, (500_000, 10_000_000, 50_000_000)),
        (DEFAULT_SCHEME.new_outlets, (1_000_000, 6_000_000, 10_000_000)),
    ],
)
def test_middle_band_bounds_are_inclusive(evaluate, bonus, edges):
    expected = [None, *3 * ["low"], *4 * ["middle"], "high", None]
    assert evaluate(band(bonus, "a"), [*boundary_values(*edges), None]) == expected


def test_safe_ratio_rounds_once_and_is_zero_unless_both_operands_are_positive(evaluate):
    cases = [
        (7_999_995, 10**7, "0.8"),
        (7_999_994, 10**7, "0.799999"),
        (79_999_949_999_999_999, 10**17, "0.799999"),
        (3, 2, "1.5"),
        *(
            (a, b, 0)
            for a, b in [(0, 1), (1, 0), (-1, -1), (1, -1), (None, 1), (1, None)]
        ),
    ]
    numerators, denominators, expected = zip(*cases)
    assert evaluate(
        safe_ratio(F.col("a"), F.col("b")), numerators, denominators
    ) == list(map(Decimal, expected))


def test_ratios_and_products_match_exact_arithmetic(evaluate):
    rng = random.Random(1)
    amounts = [
        rng.randrange(1, 10 ** rng.randint(1, 18)) * EPSILON for _ in range(2000)
    ]
    signed_amounts = [amount * rng.choice((-1, 1)) for amount in amounts]
    factors = [
        rng.choice((500_000, 1500, rng.randrange(10**6))) * EPSILON for _ in amounts
    ]
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        quotients = [(a / b).quantize(EPSILON) for a, b in zip(amounts, amounts[::-1])]
        products = [(a * b).quantize(EPSILON) for a, b in zip(signed_amounts, factors)]
    assert (
        evaluate(safe_ratio(F.col("a"), F.col("b")), amounts, amounts[::-1])
        == quotients
    )
    assert (
        evaluate(scale_amount(F.col("a"), F.col("b")), signed_amounts, factors)
        == products
    )


def test_month_filters_select_requested_months_and_exclude_invalid_months(spark):
    valid = [Month(year, month) for year in (2024, 2025) for month in (1, 12)]
    invalid = [(2024, 13), (2025, 0), (None, 1), (2025, None), (0, 1), (2**31 - 1, 12)]
    df = spark.createDataFrame([*valid, *invalid], "year int, month int")
    assert collect_distinct_months(df) == valid
    assert df.filter(in_months(valid[1:3])).collect() == valid[1:3]
    assert df.filter(in_months([])).isEmpty()
    assert df.filter(up_to_month(Month(2025, 1))).collect() == valid[:3]
    month_numbers_df = df.select(month_number().alias("number")).dropna()
    round_trip_df = month_numbers_df.withColumns(month_from_number("number"))
    assert round_trip_df.collect() == [(month.number, *month) for month in valid]


@given(st.integers(100, 9000), st.integers(1, 12), st.integers(-500, 500))
def test_month_arithmetic_is_reversible_and_months_are_contiguous(year, month, offset):
    start = Month(year, month)
    assert start.plus(offset).checked().plus(-offset) == start
    assert (start.plus(1).first_day - start.last_day).days == 1
