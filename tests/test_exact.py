"""Validate rounding against exact rational arithmetic."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from workgauge.functions.exact import (
    exact_difference,
    exact_mean,
    round_half_up,
    rounded_difference,
    rounded_mean,
)
from workgauge.functions.indicators import percent_change, real_wage_growth, tightness


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return float(Fraction(units if value >= 0 else -units, 10**places))


def printed(figure: float) -> Fraction:
    return Fraction(repr(figure))


def evaluate(spark, expression, *pairs):
    return [
        row[0]
        for row in create_df(spark, "a double, b double", list(pairs))
        .select(expression)
        .collect()
    ]


def test_ratio_rounding_matches_exact_fractions(spark):
    rng = random.Random(1)
    divisors = [2.4, 28.0, 60.0, -36.0, 0.8, 1.6, 3.2, -99.9, -99.999, 1234.5678]
    pairs = [
        (
            rng.randrange(-20_000, 20_000) / rng.choice([10, 100, 10**6]),
            rng.choice(divisors),
        )
        for _ in range(20_000)
    ]
    a, b = F.col("a"), F.col("b")
    metrics = F.array(
        real_wage_growth(a, b),
        tightness(a, b),
        percent_change(a, b, 2),
        rounded_difference(a, b, 1),
    )
    tie_count = 0
    for (left, right), actual in zip(
        pairs, evaluate(spark, metrics, *pairs), strict=True
    ):
        exact_a, exact_b = printed(left), printed(right)
        growth = ((1 + exact_a / 100) / (1 + exact_b / 100) - 1) * 100
        assert actual == [
            round_half_away_from_zero(growth, 4),
            round_half_away_from_zero(100 * exact_a / exact_b, 2),
            round_half_away_from_zero((exact_a / exact_b - 1) * 100, 2),
            round_half_away_from_zero(exact_a - exact_b, 1),
        ]
        tie_count += (growth * 10**4).denominator == 2
    assert tie_count > 500


def test_known_values(spark):
    assert evaluate(
        spark, real_wage_growth("a", "b"), (5, 3), (4.6, 2.9), (4.3, 2.4)
    ) == [1.9417, 1.6521, 1.8555]
    assert evaluate(spark, real_wage_growth("a", "b", places=None), (5, 3)) == [
        pytest.approx(1.9417475728)
    ]
    assert evaluate(spark, percent_change("a", "b"), (108, 100)) == [pytest.approx(8)]
    assert evaluate(spark, round_half_up("a", 2), (1.005, 0), (-2.675, 0)) == [
        1.01,
        -2.68,
    ]
    assert evaluate(spark, exact_difference("a", "b"), (4.3, 4.1)) == [0.2]


def test_sums_are_exact_for_large_and_small_values(spark):
    assert evaluate(
        spark, rounded_mean("a", 1), (987654321.1, 0), (123456789.2, 0)
    ) == [555555555.2]
    assert evaluate(spark, rounded_mean("a", 1), (-36500000.3, 0), (-0.4, 0)) == [
        -18250000.4
    ]
    assert evaluate(spark, exact_mean("a"), (0.1, 0), (0.2, 0), (-0.3, 0)) == [0.0]
    assert evaluate(spark, exact_mean("a"), (0.000000001, 0), (0.000000003, 0)) == [
        0.000000002
    ]


def test_no_precision_loss_before_rounding(spark):
    assert evaluate(spark, rounded_mean("a", 2), (4.0049999999, 0)) == [4.0]
    assert evaluate(
        spark, rounded_mean("a", 2), (4.004999999999999, 0), (4.005000000000001, 0)
    ) == [4.01]
    assert [
        evaluate(spark, exact_mean("a"), (value, 0)) for value in (4e-10, 3e-40)
    ] == [[4e-10], [3e-40]]
    assert evaluate(spark, rounded_difference("a", "b", 2), (4.00499999999, 0)) == [4.0]
    assert evaluate(spark, exact_difference("a", "b"), (4e-11, 0)) == [4e-11]


def test_undefined_ratios_are_null(spark):
    assert (
        evaluate(
            spark,
            real_wage_growth("a", "b"),
            (1, -100),
            (1, -120),
            (None, 1),
            (1, None),
        )
        == [None] * 4
    )
    assert evaluate(spark, tightness("a", "b"), (1, 0), (0, 0), (1, -0.0)) == [None] * 3
    assert evaluate(spark, percent_change(F.col("a"), F.col("b")), (1, 0)) == [None]


def test_rounding_does_not_return_negative_zero(spark):
    assert [
        repr(value)
        for value in evaluate(spark, tightness("a", "b"), (-0.001, 1000), (0, -1))
    ] == ["0.0", "0.0"]


def test_extreme_values_do_not_fail_the_job(spark):
    assert evaluate(
        spark, tightness("a", "b"), (1e200, 4), (1, 1e-200)
    ) == pytest.approx([2.5e201, 1e202])
    assert evaluate(spark, rounded_mean("a", 2), (1e200, 0), (1, 0)) == [
        pytest.approx(5e199)
    ]
    assert evaluate(spark, exact_mean("a"), (1e200, 0), (1, 0)) == [
        pytest.approx(5e199)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_means_are_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(2)
    groups = {
        group: [rng.randrange(-300, 300) / 10 for _ in range(rng.choice([4, 12]))]
        for group in range(500)
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [(-1, None)]
    df = create_df(spark, "g bigint, x double", rows).repartition(partitions)
    expected = {
        group: round_half_away_from_zero(sum(map(printed, values)) / len(values), 2)
        for group, values in groups.items()
    }
    assert dict(df.groupBy("g").agg(rounded_mean("x", 2)).collect()) == {
        **expected,
        -1: None,
    }
