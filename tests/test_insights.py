"""Test comparisons across sectors, areas and time using synthetic rows with hand-computed results."""

from datetime import date
from itertools import accumulate

import pytest

from tests.builders import write_input_tables, month, staged
from tests.support import to_sorted_rows
from workgauge.datasets import CPI, UNEMPLOYMENT, VACANCIES, WAGES
from workgauge.queries import insights

END_OF_MARCH = date(2025, 3, 31)
END_OF_JUNE = date(2025, 6, 30)


def real_growth(rates: dict[int, float | None], market: int = 1) -> list[dict]:
    """Build wage and zero-inflation CPI rows that yield the given real wage growth rates (month 1 is January 2025)."""
    wage_rows = [
        staged(WAGES, month(2025, month_num), 100.0, rate, market=market)
        for month_num, rate in rates.items()
    ]
    return wage_rows + [
        staged(CPI, month(2025, month_num), 100.0, 0.0, market=market)
        for month_num in rates
    ]


def quarter(
    counts: dict[int, tuple[float, float]],
    quarter_end: date = END_OF_MARCH,
    **overrides
) -> list[dict]:
    """Build staging rows for one quarter from each market's (vacancies, unemployed) counts."""
    rows = []
    for market, (vacancies, unemployed) in counts.items():
        rows.append(
            staged(VACANCIES, quarter_end, vacancies, market=market, **overrides)
        )
        rows.append(
            staged(
                UNEMPLOYMENT, quarter_end.replace(day=1), unemployed, 4.0, market=market
            )
        )
    return rows


def test_sector_ranking_weights_by_employees_and_ranks_ties_equally(spark, tmp_path):
    market_specs = [
        (1, "SALL  ", 9.0),
        (2, "S01   ", 1.0),
        (3, "S01   ", 2.0),
        (4, "S02   ", 5.0),
        (5, "S02   ", 0.0),
    ]
    folder = write_input_tables(
        tmp_path,
        *real_growth({1: 1.1}),
        *real_growth({1: 1.0, 2: 1.0, 3: None}, market=2),
        *real_growth({1: 3.0}, market=3),
        *real_growth({1: 1.995, 13: -1.0}, market=4),
        *real_growth({1: 50.0}, market=5),
        *real_growth({1: 50.0}, market=6),
        markets=[
            (market, None, sector, None, employees, None)
            for market, sector, employees in market_specs
        ],
    )
    assert to_sorted_rows(insights.sector_real_wage_ranking(spark, folder)) == [
        ("S01   ", 2025, 2, 2.0, 0.9, 1),
        ("S02   ", 2025, 1, 2.0, 0.9, 1),
        ("S02   ", 2026, 1, -1.0, None, 1),
        ("SALL  ", 2025, 1, 1.1, 0.0, 3),
    ]


def test_tightness_ranking_breaks_ties_by_market_id(spark, tmp_path):
    counts = {
        market: (vacancies, 100.0)
        for market, vacancies in enumerate([50.0, 70.0, 50.001, 50.004, 99.0, 1.0], 1)
    }
    area_by_market = {1: 10, 2: 10, 3: 10, 4: 10, 5: None, 6: 11, 7: 10}
    folder = write_input_tables(
        tmp_path,
        *quarter({**counts, 7: (5.0, 0.0)}),
        markets=[
            {"market_id": market, "area_id": area}
            for market, area in area_by_market.items()
        ],
    )
    assert to_sorted_rows(insights.tightest_markets_by_area(spark, folder)) == [
        (10, END_OF_MARCH, 1, 2, 70.0, 4),
        (10, END_OF_MARCH, 2, 1, 50.0, 4),
        (10, END_OF_MARCH, 3, 3, 50.0, 4),
        (11, END_OF_MARCH, 1, 6, 1.0, 1),
    ]


def test_regimes_include_subtotals_and_label_missing_growth(spark, tmp_path):
    folder = write_input_tables(
        tmp_path,
        *quarter(dict.fromkeys([1, 2, 3, 4], (50.0, 100.0))),
        *quarter(dict.fromkeys([1, 2, 3], (60.0, 100.0)), END_OF_JUNE),
        *quarter({4: (40.0, 100.0)}, END_OF_JUNE, status="provisional"),
        *real_growth({6: 0.0}),
        *real_growth({6: 2.0}, market=2),
        *real_growth({5: 2.0}, market=3),
        *real_growth({6: -1.0}, market=4),
    )
    assert [
        row[1:]
        for row in to_sorted_rows(insights.labour_market_regimes(spark, folder))
        if row[0] == END_OF_JUNE
    ] == [
        ("all", "Negative", 1, 1, 0.25),
        ("all", "Non-negative", 2, 0, 0.5),
        ("all", "all", 4, 1, 1.0),
        ("all", "not_available", 1, 0, 0.25),
        ("looser", "Negative", 1, 1, 0.25),
        ("looser", "all", 1, 1, 0.25),
        ("tighter", "Non-negative", 2, 0, 0.5),
        ("tighter", "all", 3, 0, 0.75),
        ("tighter", "not_available", 1, 0, 0.25),
    ]


def test_wage_squeeze_ends_on_zero_null_or_missing_month(spark, tmp_path):
    rates = {
        1: -1.0,
        2: -2.0,
        3: -2.0,
        4: 0.0,
        5: -1.0,
        6: None,
        7: -3.0,
        9: 1.0,
        12: -1.0,
        13: -4.0,
    }
    assert to_sorted_rows(
        insights.real_wage_squeezes(
            spark, write_input_tables(tmp_path, *real_growth(rates))
        )
    ) == [
        (1, month(2025, 1), month(2025, 3), 3, -2.0, month(2025, 2), True),
        (1, month(2025, 5), month(2025, 5), 1, -1.0, month(2025, 5), False),
        (1, month(2025, 7), month(2025, 7), 1, -3.0, month(2025, 7), False),
        (1, month(2025, 12), month(2026, 1), 2, -4.0, month(2026, 1), False),
    ]


def test_purchasing_power_is_rebased_to_first_valid_month_and_tracks_running_max(
    spark, tmp_path
):
    indexes = {
        1: (100.0, 0.0),
        2: (100.0, 50.0),
        3: (125.0, 50.0),
        4: (None, 50.0),
        6: (120.0, 80.0),
    }
    folder = write_input_tables(
        tmp_path,
        *[
            staged(WAGES, month(2025, month_num), wage_index, None)
            for month_num, (wage_index, _) in indexes.items()
        ],
        *[
            staged(CPI, month(2025, month_num), price_index, None)
            for month_num, (_, price_index) in indexes.items()
        ],
    )
    base_month = month(2025, 2)
    assert to_sorted_rows(insights.purchasing_power_index(spark, folder)) == [
        (1, base_month, base_month, 100.0, 100.0, 100.0),
        (1, month(2025, 3), base_month, 125.0, 125.0, 100.0),
        (1, month(2025, 6), base_month, 75.0, 125.0, 60.0),
    ]


def test_missing_month_drops_lagged_pairs_without_shifting_others(spark, tmp_path):
    inflation = dict(
        enumerate([3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0, 8.0, 9.0], 1)
    )
    cpi_rows = [
        staged(CPI, month(2024, month_num), 100.0, rate, market=market)
        for market in (1, 2)
        for month_num, rate in inflation.items()
        if month_num != 5
    ]
    folder = write_input_tables(
        tmp_path,
        *cpi_rows,
        staged(CPI, month(2024, 5), 100.0, -100.0, market=2),
        *[
            staged(WAGES, month(2024, month_num + 2), 100.0, 2 * rate)
            for month_num, rate in inflation.items()
        ],
        *[
            staged(WAGES, month(2024, month_num + 2), 100.0, 0.1, market=2)
            for month_num in inflation
        ],
    )
    assert to_sorted_rows(insights.wage_inflation_lag(spark, folder)) == [
        (1, 2, 12, pytest.approx(1.0)),
        (2, 2, 12, None),
    ]


def test_outliers_must_exceed_threshold_and_require_twelve_monthly_changes(
    spark, tmp_path
):
    rates_in_tenths = list(accumulate([39, 0, 0, 5, 0, 0, 0, -6, 0, 0, 0, 0, 0]))
    rows = [
        staged(UNEMPLOYMENT, month(2024, month_num), 400.0, rate / 10, market=market)
        for market, history in {1: rates_in_tenths, 2: rates_in_tenths[:-1]}.items()
        for month_num, rate in [*enumerate(history, 1), (20, 300)]
    ]
    assert to_sorted_rows(
        insights.unemployment_outliers(spark, write_input_tables(tmp_path, *rows))
    ) == [(1, month(2024, 8), 3.8, -0.6, 0.0, 0.0)]


def test_rollup_counts_market_once_per_ancestor_area_even_with_cycles(spark, tmp_path):
    market_specs = [
        (1, 3, "S01   "),
        (2, 2, None),
        (3, 3, "SALL  "),
        (4, 3, "S01   "),
        (5, 4, "S01   "),
    ]
    parent_by_area = {1: 99, 2: 1, 3: 2, 4: 5, 5: 4}
    folder = write_input_tables(
        tmp_path,
        *quarter(
            {
                1: (10.0, 100.0),
                2: (90.0, 300.0),
                3: (7.0, 7.0),
                4: (-1.0, 7.0),
                5: (5.0, 0.0),
                6: (7.0, 7.0),
            }
        ),
        markets=[
            (market, area, sector, None, None, None)
            for market, area, sector in market_specs
        ],
        areas=[
            (area, parent, "district", None, None)
            for area, parent in parent_by_area.items()
        ],
    )
    assert to_sorted_rows(insights.area_tightness_rollup(spark, folder)) == [
        (1, END_OF_MARCH, "district", 2, 100.0, 400.0, 25.0),
        (2, END_OF_MARCH, "district", 2, 100.0, 400.0, 25.0),
        (3, END_OF_MARCH, "district", 1, 10.0, 100.0, 10.0),
        (4, END_OF_MARCH, "district", 1, 5.0, 0.0, None),
        (5, END_OF_MARCH, "district", 1, 5.0, 0.0, None),
    ]
