"""Tests for report values, using synthetic rows and hand-calculated expected results."""

from datetime import date

import pytest

from tests.builders import write_input_tables, month, staged
from tests.support import to_sorted_rows
from workgauge.datasets import CPI, UNEMPLOYMENT, VACANCIES, WAGES
from workgauge.queries import reports

(
    EVERYTHING,
    NEGATIVE_2025,
    ALL_OF_2024,
    MISSPELT,
    NULL_YEAR,
    UNKNOWN_MARKET,
    NON_NEGATIVE_2025,
) = range(7)


@pytest.fixture(scope="module")
def report_folder(tmp_path_factory) -> str:
    """Write four months (real wage growth: null, 5, 0, -2) and three quarters (the first predates the calendar)."""
    return write_input_tables(
        tmp_path_factory.mktemp("report"),
        staged(UNEMPLOYMENT, "2024-12-01", 400.0, 4.0),
        staged(UNEMPLOYMENT, "2025-01-01", 600.0, 5.0),
        staged(UNEMPLOYMENT, "2025-02-01", None, None),
        staged(UNEMPLOYMENT, "2025-03-01", 200.0, 3.0),
        *[
            staged(WAGES, month(2025, month_num), 100.0, rate)
            for month_num, rate in enumerate([5.0, 2.5, -2.0], 1)
        ],
        *[
            staged(CPI, month(2024, month_num), 100.0, rate)
            for month_num, rate in enumerate([5.5, 0.0, 2.5, 0.0], 12)
        ],
        staged(VACANCIES, "2024-09-30", 20.0),
        staged(VACANCIES, "2024-12-31", 100.0),
        staged(VACANCIES, "2025-03-31", 150.0),
        report_selections=[
            (EVERYTHING, 1, None, None),
            (NEGATIVE_2025, 1, [2025, 2025, None], "Negative"),
            (ALL_OF_2024, 1, [2024], None),
            (MISSPELT, 1, [], "negative"),
            (NULL_YEAR, 1, [None], None),
            (UNKNOWN_MARKET, 9, None, None),
            (NON_NEGATIVE_2025, 1, [2025], "Non-negative"),
        ],
    )


def test_year_filters_both_charts_direction_filters_monthly_and_headline_is_unfiltered(
    spark, report_folder
):
    months_by_section = {"headline": {}, "monthly": {}, "quarterly": {}}
    for selection_id, section, period, *_ in to_sorted_rows(
        reports.slice_report(spark, report_folder)
    ):
        months_by_section[section].setdefault(selection_id, []).append(period.month)
    assert months_by_section["monthly"] == {
        EVERYTHING: [12, 1, 2, 3],
        NEGATIVE_2025: [3],
        ALL_OF_2024: [12],
        NON_NEGATIVE_2025: [1, 2],
    }
    assert months_by_section["quarterly"] == {
        EVERYTHING: [9, 12, 3],
        NEGATIVE_2025: [3],
        ALL_OF_2024: [12],
        MISSPELT: [9, 12, 3],
        NON_NEGATIVE_2025: [3],
    }
    assert months_by_section["headline"] == {
        selection_id: [3] for selection_id in range(7) if selection_id != UNKNOWN_MARKET
    }


def test_monthly_means_ignore_nulls_per_measure_and_are_null_when_empty(
    spark, report_folder
):
    empty_measures = (None, None, None, None, None, 0)
    assert to_sorted_rows(reports.monthly_measures(spark, report_folder)) == [
        pytest.approx((EVERYTHING, 1, 0.04, 400.0, 0.055 / 3, 0.02, 0.01, 3)),
        pytest.approx((NEGATIVE_2025, 1, 0.03, 200.0, -0.02, 0.0, -0.02, 1)),
        pytest.approx((ALL_OF_2024, 1, 0.04, 400.0, None, 0.055, None, 0)),
        (MISSPELT, 1, *empty_measures),
        (NULL_YEAR, 1, *empty_measures),
        (UNKNOWN_MARKET, 9, *empty_measures),
        pytest.approx((NON_NEGATIVE_2025, 1, 0.05, 600.0, 0.0375, 0.0125, 0.025, 2)),
    ]


def test_quarterly_means_ignore_direction_and_use_changes_from_unfiltered_series(
    spark, report_folder
):
    assert to_sorted_rows(reports.quarterly_measures(spark, report_folder)) == [
        (EVERYTHING, 1, 3, 50.0, 90.0, 50.0),
        (NEGATIVE_2025, 1, 1, 75.0, 150.0, 50.0),
        (ALL_OF_2024, 1, 1, 25.0, 100.0, None),
        (MISSPELT, 1, 3, 50.0, 90.0, 50.0),
        (NULL_YEAR, 1, 0, None, None, None),
        (UNKNOWN_MARKET, 9, 0, None, None, None),
        (NON_NEGATIVE_2025, 1, 1, 75.0, 150.0, 50.0),
    ]


def test_zero_growth_is_non_negative_and_null_growth_is_unclassified(
    spark, report_folder
):
    assert to_sorted_rows(reports.real_wage_outcomes(spark, report_folder)) == [
        (selection_id, *outcome)
        for selection_id in (EVERYTHING, NEGATIVE_2025, MISSPELT, NON_NEGATIVE_2025)
        for outcome in [("Negative", 1, 1, 3, 1 / 3), ("Non-negative", 1, 2, 3, 2 / 3)]
    ]


def test_selection_filters_apply_to_coverage_but_not_start_dates(spark, report_folder):
    start_dates = (date(2024, 12, 1), date(2025, 1, 1), date(2025, 1, 1))
    assert to_sorted_rows(reports.coverage_notes(spark, report_folder)) == [
        (EVERYTHING, 1, "some", "full", *start_dates),
        (NEGATIVE_2025, 1, "some", "full", *start_dates),
        (ALL_OF_2024, 1, "none", "cpi_only", *start_dates),
        (MISSPELT, 1, "none", "none", *start_dates),
        (NULL_YEAR, 1, "none", "none", *start_dates),
        (UNKNOWN_MARKET, 9, "none", "none", None, None, None),
        (NON_NEGATIVE_2025, 1, "some", "full", *start_dates),
    ]


def test_quarter_series_is_densely_ranked_and_averaged_per_quarter(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        staged(VACANCIES, "2024-12-30", 100.0),
        staged(VACANCIES, "2024-12-31", 101.0),
        staged(VACANCIES, "2025-06-30", 100.0),
        staged(VACANCIES, "2025-09-30", 1.0),
        staged(UNEMPLOYMENT, "2024-12-01", 400.0, 4.0),
        staged(UNEMPLOYMENT, "2025-06-01", 0.0, 0.0),
        staged(UNEMPLOYMENT, "2025-09-01", 800.0, 8.0),
    )
    assert to_sorted_rows(reports.labelled_quarter_series(spark, input_dir)) == [
        (1, "2024 Q4", 1, 25.125),
        (1, "2025 Q2", 2, None),
        (1, "2025 Q3", 3, 0.13),
    ]


def test_findings_ignore_nulls_and_break_peak_ties_by_earliest_date(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        *[
            staged(UNEMPLOYMENT, month(2025, 3 * quarter), 100.0, rate)
            for quarter, rate in enumerate([None, 5.0, 3.0, None], 1)
        ],
        staged(VACANCIES, "2025-03-31", 80.0),
        staged(VACANCIES, "2025-06-30", 80.0),
        staged(VACANCIES, "2025-09-30", 60.0),
        staged(VACANCIES, "2025-12-31", None),
        *[
            staged(WAGES, month(2025, month_num), 100.0, 2.0)
            for month_num in range(1, 6)
        ],
        *[
            staged(CPI, month(2025, month_num), 100.0, rate)
            for month_num, rate in enumerate([1.0, 2.0, 3.0, -100.0, None], 1)
        ],
        staged(UNEMPLOYMENT, "2025-01-01", 10.0, 7.0, market=2),
        staged(UNEMPLOYMENT, "2025-01-01", 10.0, None, market=3),
    )
    assert to_sorted_rows(reports.briefing_findings(spark, input_dir)) == [
        (1, 5.0, 3.0, 80.0, date(2025, 3, 31), 60.0, 2, 1),
        (2, 7.0, 7.0, None, None, None, 0, 0),
    ]
