"""Tests for annual summaries and simple metrics, using synthetic rows with hand-calculated results."""

import math
from datetime import date

import pytest

from tests.builders import (
    PREVIOUS_NOON,
    NOON,
    write_input_tables,
    month,
    quarter_end,
    staged,
)
from tests.support import to_sorted_rows
from workgauge.datasets import CPI, UNEMPLOYMENT, VACANCIES, WAGES
from workgauge.queries import estimates, quality, summaries


def test_unemployment_summary_counts_all_rows_and_rounds_half_away_from_zero(
    spark, tmp_path
):
    input_dir = write_input_tables(
        tmp_path,
        staged(UNEMPLOYMENT, "2024-01-01", 999.0, 9.9, at=PREVIOUS_NOON),
        *[staged(UNEMPLOYMENT, "2025-01-01", 400.0, 4.0)] * 2,
        staged(UNEMPLOYMENT, "2025-02-01", 400.1, 4.01),
        staged(UNEMPLOYMENT, "2025-02-15", None, None),
        staged(UNEMPLOYMENT, "2026-01-01", None, None),
        staged(UNEMPLOYMENT, "2025-01-01", -0.25, -4.005, market=2, at=PREVIOUS_NOON),
    )
    assert to_sorted_rows(summaries.unemployment_annual_summary(spark, input_dir)) == [
        (1, 2025, 3, 400.1, 4.01, 4.0, 4.01),
        (1, 2026, 1, None, None, None, None),
        (2, 2025, 1, -0.3, -4.01, -4.005, -4.005),
    ]


def test_wage_summary_averages_published_growth_and_counts_nulls(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        staged(WAGES, "2020-01-01", 100.0, None),
        staged(WAGES, "2020-03-01", 100.1, None),
        staged(WAGES, "2021-01-01", 102.0, 2.0),
        staged(WAGES, "2021-02-01", None, 2.01, status="provisional"),
        staged(WAGES, "2021-03-01", 103.0, None),
    )
    assert to_sorted_rows(summaries.wage_annual_summary(spark, input_dir)) == [
        (1, 2020, 2, 100.1, None, 2, False),
        (1, 2021, 3, 102.5, 2.01, 1, True),
    ]


def test_cpi_summary_rounds_min_and_max(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        staged(CPI, "2025-01-01", 100.0, -0.005),
        staged(CPI, "2025-02-01", 100.01, 2.675, status="provisional"),
        staged(CPI, "2025-03-01", None, None),
        staged(CPI, "2026-01-01", None, None),
    )
    assert to_sorted_rows(summaries.cpi_annual_summary(spark, input_dir)) == [
        (1, 2025, 3, 100.01, 1.34, -0.01, 2.68, True),
        (1, 2026, 1, None, None, None, None, False),
    ]


def test_labour_market_summary_includes_only_months_with_unemployment_rows(
    spark, tmp_path
):
    input_dir = write_input_tables(
        tmp_path,
        staged(UNEMPLOYMENT, "2025-01-01", 400.0, 4.0),
        staged(UNEMPLOYMENT, "2025-02-01", 401.0, 4.1),
        staged(UNEMPLOYMENT, "2025-03-01", None, 4.1),
        staged(UNEMPLOYMENT, "2025-03-15", 900.0, 9.0),
        staged(UNEMPLOYMENT, "2026-01-01", 390.0, 3.9),
        staged(WAGES, "2025-01-01", 100.0, 5.0),
        staged(WAGES, "2025-02-01", 100.0, 3.0),
        staged(WAGES, "2025-04-01", 100.0, 50.0, status="provisional"),
        staged(CPI, "2025-01-01", 100.0, 0.0),
        staged(CPI, "2025-02-01", 100.0, -100.0),
        staged(CPI, "2026-01-01", 100.0, 2.0, status="provisional"),
    )
    assert to_sorted_rows(summaries.labour_market_annual_summary(spark, input_dir)) == [
        (1, 2025, 3, 400.5, 4.07, -50.0, 4.0, 5.0, False),
        (1, 2026, 1, 390.0, 3.9, 2.0, None, None, True),
    ]


def test_annual_tightness_is_mean_of_ratios(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        staged(VACANCIES, "2025-03-31", 100.0),
        staged(VACANCIES, "2025-06-30", 100.0),
        staged(VACANCIES, "2025-09-30", 50.0),
        staged(VACANCIES, "2025-12-31", 50.2, status="provisional"),
        staged(UNEMPLOYMENT, "2025-03-01", 100.0, 2.0),
        staged(UNEMPLOYMENT, "2025-06-01", 400.0, 8.0),
        staged(UNEMPLOYMENT, "2025-09-01", 0.0, 0.0),
        staged(UNEMPLOYMENT, "2025-11-01", 100.0, 50.0),
    )
    assert to_sorted_rows(
        summaries.vacancy_tightness_annual_summary(spark, input_dir)
    ) == [(1, 2025, 4, 75.1, 3.33, 62.5, True)]


def test_latest_observation_keeps_nulls_and_computes_lag_per_dataset(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        staged(UNEMPLOYMENT, "2026-08-01", 400.0, 4.0, at=PREVIOUS_NOON),
        staged(UNEMPLOYMENT, "2025-12-01", 400.0, 4.0),
        *[staged(UNEMPLOYMENT, "2026-02-15", None, None)] * 2,
        staged(UNEMPLOYMENT, "2025-11-30", 10.0, 5.0, market=2, at=PREVIOUS_NOON),
        staged(VACANCIES, "2025-12-31", 380.0, status="provisional"),
        staged(WAGES, "2026-01-01", 120.0, 4.3),
        staged(CPI, "2024-01-01", 90.0, 3.2, market=2),
    )
    assert to_sorted_rows(summaries.latest_observation(spark, input_dir)) == [
        ("cpi", 2, date(2024, 1, 1), 3.2, "final", NOON, 0),
        ("unemployment", 1, date(2026, 2, 15), None, None, NOON, 0),
        ("unemployment", 2, date(2025, 11, 30), 5.0, None, PREVIOUS_NOON, 3),
        ("vacancies", 1, date(2025, 12, 31), 380.0, "provisional", NOON, 0),
        ("wages", 1, date(2026, 1, 1), 4.3, "final", NOON, 0),
    ]


def test_vacancy_rate_is_null_exactly_when_counts_are_flagged(spark, tmp_path):
    counts = [
        (25.0, 75.0),
        (0.0, 10.0),
        (10.0, 0.0),
        (None, -1.0),
        (-1.0, 1.0),
        (0.0, 0.0),
    ]
    quarter_ends = [quarter_end(2024, quarter) for quarter in range(1, 7)]
    input_dir = write_input_tables(
        tmp_path,
        *[
            staged(VACANCIES, period, vacancies)
            for period, (vacancies, _) in zip(quarter_ends, counts)
        ],
        staged(VACANCIES, "2024-03-30", 5.0),
        filled_jobs_quarterly=[
            (1, period, None, filled_jobs, None, NOON)
            for period, (_, filled_jobs) in zip(quarter_ends, counts)
        ]
        * 2,
    )
    assert to_sorted_rows(
        summaries.vacancy_rate(spark, input_dir),
        "quarter_end",
        "vacancy_rate_pct",
        "violation",
    ) == [
        (date(2024, 3, 31), 25.0, None),
        (date(2024, 6, 30), 0.0, None),
        (date(2024, 9, 30), 100.0, None),
        (date(2024, 12, 31), None, "missing_count"),
        (date(2025, 3, 31), None, "negative_count"),
        (date(2025, 6, 30), None, "zero_total"),
    ]


def test_check_equal_lengths_compares_only_wage_and_cpi_series_lengths(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        *[staged(WAGES, "2025-01-01", 100.0, 1.0)] * 2,
        staged(CPI, "2020-06-01", 100.0, 1.0),
        staged(WAGES, "2025-01-01", 100.0, 1.0, market=2),
        staged(WAGES, "2025-01-15", None, None, market=2),
        staged(CPI, "2025-01-01", 100.0, 1.0, market=2),
        staged(CPI, "2025-02-01", 100.0, 1.0, market=2, at=PREVIOUS_NOON),
        staged(CPI, "2025-01-01", 100.0, 1.0, market=3),
    )
    assert to_sorted_rows(quality.check_equal_lengths(spark, input_dir)) == [
        (2, 2, 1),
        (3, 0, 1),
    ]


def test_beveridge_fit_requires_eight_positive_pairs_and_nonconstant_unemployment(
    spark, tmp_path
):
    powers_of_two = [2.0**exponent for exponent in range(8)]
    pairs_by_market = {
        1: [(unemployed, 256 / unemployed) for unemployed in powers_of_two]
        + [(0.0, 5.0), (5.0, None)],
        2: [(unemployed, 7.0) for unemployed in powers_of_two],
        3: [(7.0, vacancies) for vacancies in powers_of_two],
        4: [(unemployed, unemployed - 1) for unemployed in powers_of_two],
    }
    rows = []
    for market, pairs in pairs_by_market.items():
        for quarter, (unemployed, vacancies) in enumerate(pairs, 1):
            rows.append(
                staged(
                    UNEMPLOYMENT,
                    month(2020, 3 * quarter),
                    unemployed,
                    4.0,
                    market=market,
                )
            )
            rows.append(
                staged(VACANCIES, quarter_end(2020, quarter), vacancies, market=market)
            )
    assert to_sorted_rows(
        estimates.beveridge_curve_fit(spark, write_input_tables(tmp_path, *rows))
    ) == [
        pytest.approx((1, 8, math.log(256), -1.0, 1.0)),
        pytest.approx((2, 8, math.log(7), 0.0, None)),
    ]
