"""Test the mart models against hand-computed results."""

from datetime import date, timedelta

from tests.builders import NOON, write_input_tables, staged
from tests.support import to_sorted_rows
from workgauge.datasets import (
    CPI,
    REAL_WAGE_GROWTH,
    TIGHTNESS,
    UNEMPLOYMENT,
    VACANCIES,
    WAGES,
)
from workgauge.operators import report, series
from workgauge.plans.catalog import Catalog


def catalog(spark, folder, *rows) -> Catalog:
    return Catalog.of_deliveries(spark, write_input_tables(folder, *rows))


def test_real_wage_growth_uses_only_the_latest_delivery(spark, tmp_path):
    tables = catalog(
        spark,
        tmp_path,
        staged(WAGES, "2025-10-01", 126.0, 9.9, at=NOON - timedelta(days=1)),
        staged(WAGES, "2025-11-01", 126.5, None),
        *[staged(WAGES, "2025-12-01", 126.7, 4.6)] * 2,
        staged(WAGES, "2026-01-01", 128.7, 4.3, status="provisional"),
        staged(WAGES, "2026-02-01", 129.0, 2.4),
        *[
            staged(CPI, f"2025-{month_num}-01", 100.73, 2.9)
            for month_num in (10, 11, 12)
        ],
        *[staged(CPI, f"2026-0{month_num}-01", 99.99, 2.4) for month_num in (1, 2, 3)],
    )
    assert to_sorted_rows(
        tables["fct_wages_prices"],
        "period",
        REAL_WAGE_GROWTH,
        "nominal_minus_inflation_pp",
        "is_provisional",
    ) == [
        (date(2025, 12, 1), 1.6521, 1.7, False),
        (date(2026, 1, 1), 1.8555, 1.9, True),
        (date(2026, 2, 1), 0.0, 0.0, False),
    ]
    assert to_sorted_rows(tables["agg_wages_prices_annual"]) == [
        (1, 2025, 1, 4.6, 2.9, 1.65, 1, False),
        (1, 2026, 2, 3.35, 2.4, 0.93, 1, True),
    ]


def test_tightness_change_uses_previous_row_across_gaps(spark, tmp_path):
    quarters = {
        "2020-03-31": (50.0, 200.0),
        "2020-06-30": (50.0, 200.01),
        "2021-03-31": (60.0, 200.0),
        "2021-06-30": (0.0, 200.0),
        "2021-09-30": (10.0, 0.0),
        "2021-12-31": (10.0, 100.0),
    }
    rows = [
        staged(VACANCIES, quarter_end, vacancies)
        for quarter_end, (vacancies, _) in quarters.items()
    ]
    rows += [
        staged(UNEMPLOYMENT, f"{quarter_end[:7]}-01", unemployed, 4.0)
        for quarter_end, (_, unemployed) in quarters.items()
    ]
    qoq_columns = [
        "vacancy_growth_qoq_pct",
        "tightness_change_qoq",
        "tightness_direction_qoq",
    ]
    actual = to_sorted_rows(
        catalog(spark, tmp_path, *rows)["fct_vacancies"],
        "quarter_end",
        TIGHTNESS,
        *qoq_columns,
    )
    assert [row[1:] for row in actual] == [
        (25.0, None, None, "not_available"),
        (25.0, 0.0, 0.0, "unchanged"),
        (30.0, 20.0, 5.0, "tighter"),
        (0.0, -100.0, -30.0, "looser"),
        (None, None, None, "unchanged"),
        (10.0, 0.0, None, "not_available"),
    ]


def test_dim_month_spans_first_unemployment_month_to_latest_month_of_any_source(
    spark, tmp_path
):
    tables = catalog(
        spark,
        tmp_path,
        staged(WAGES, "2023-12-01", 100.0, 1.0),
        staged(WAGES, "2024-01-01", 100.0, 2.0),
        staged(UNEMPLOYMENT, "2024-01-16", 10.0, 4.0),
        staged(UNEMPLOYMENT, "2024-03-01", None, None),
        staged(VACANCIES, "2024-04-30", 5.0),
        staged(CPI, "2024-01-01", 100.0, 1.0, market=2),
    )
    months = [(1, f"2024-0{month_num}") for month_num in (1, 2, 3, 4)]
    assert to_sorted_rows(tables["dim_month"], "market_id", "year_month") == months
    flags = to_sorted_rows(
        tables["dashboard_monthly_trends"],
        "market_id",
        "year_month",
        "has_unemployment",
        "has_wage_growth",
    )
    assert flags == [
        (*months[0], False, True),
        (*months[1], False, False),
        (*months[2], True, False),
        (*months[3], False, False),
    ]
    assert tables["dashboard_kpis"].isEmpty()


def test_each_kpi_keeps_its_own_period_and_status(spark, tmp_path):
    tables = catalog(
        spark,
        tmp_path,
        staged(UNEMPLOYMENT, "2026-06-01", 400.0, 3.9),
        staged(UNEMPLOYMENT, "2026-07-01", 404.0, 4.0),
        staged(VACANCIES, "2026-06-30", 374.8, status="provisional"),
        staged(WAGES, "2026-09-01", 130.9, 4.0, status="provisional"),
        staged(CPI, "2026-09-01", 104.36, 4.0),
    )
    assert to_sorted_rows(
        report.build_headline_labels(tables["dashboard_kpis"]), "report_status_note"
    ) == [
        (
            "Unemployment Jul 2026 | Vacancies: provisional · Jun 2026 | Wages: provisional · CPI: final · Sep 2026",
        )
    ]
    cards_df = report.headline_cards(tables["dashboard_kpis"])
    assert to_sorted_rows(cards_df) == [
        (1, 0.04, 404.0, 93.7, 374.8, 0.04, 0.04, 0.0, True, True, True)
    ]


def test_year_over_year_matches_on_same_month_and_day(spark, tmp_path):
    levels = {
        "2023-01-01": 100.0,
        "2023-02-28": 50.0,
        "2023-03-01": 0.0,
        "2024-01-01": 108.0,
        "2024-02-29": 60.0,
        "2024-03-01": 5.0,
    }
    tables = catalog(
        spark,
        tmp_path,
        *[staged(CPI, period, level, 1.0) for period, level in levels.items()],
    )
    actual = to_sorted_rows(
        series.compute_year_over_year(tables[CPI.table], CPI),
        "period",
        "prior_figure",
        "zero_base",
    )
    assert [row[1:] for row in actual[3:]] == [
        (100.0, False),
        (None, False),
        (0.0, True),
    ]
