"""Annual summaries per market.

Averages are unweighted means of the published period values. They ignore nulls, are null when there
are no values and are never recomputed from the indexes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import (
    INFLATION,
    MARKET_ID,
    OPEN_VACANCIES,
    PRICE_INDEX,
    REAL_WAGE_GROWTH,
    TIGHTNESS,
    UNEMPLOYED,
    UNEMPLOYMENT_RATE,
    WAGE_GROWTH,
    WAGE_INDEX,
)
from workgauge.functions.exact import round_half_up, rounded_mean
from workgauge.functions.periods import MONTH, QUARTER, Grain, calendar_year


def unemployment_by_year(unemployment: DataFrame) -> DataFrame:
    """Return the average number of unemployed and the average, minimum and maximum unemployment rate per year."""
    return _aggregate_by_year(
        unemployment,
        MONTH,
        avg_unemployed_thousands=rounded_mean(UNEMPLOYED, 1),
        avg_unemployment_rate_pct=rounded_mean(UNEMPLOYMENT_RATE, 2),
        min_unemployment_rate_pct=F.min(UNEMPLOYMENT_RATE),
        max_unemployment_rate_pct=F.max(UNEMPLOYMENT_RATE),
    )


def vacancies_by_year(vacancies: DataFrame) -> DataFrame:
    """Return the average, minimum and maximum stock of unfilled vacancies per year."""
    return _aggregate_by_year(
        vacancies,
        QUARTER,
        avg_unfilled_vacancies_thousands=rounded_mean(OPEN_VACANCIES, 1),
        min_unfilled_vacancies_thousands=F.min(OPEN_VACANCIES),
        max_unfilled_vacancies_thousands=F.max(OPEN_VACANCIES),
    )


def wages_by_year(wages: DataFrame) -> DataFrame:
    """Return the average wage index, average wage growth and number of months without published growth per year."""
    return _aggregate_by_year(
        wages,
        MONTH,
        avg_wage_index_2020=rounded_mean(WAGE_INDEX, 1),
        avg_wage_growth_yoy_pct=rounded_mean(WAGE_GROWTH, 2),
        months_missing_yoy_growth=F.count_if(F.isnull(WAGE_GROWTH)),
    )


def prices_by_year(cpi: DataFrame) -> DataFrame:
    """Return the average price index and the average, minimum and maximum inflation per year."""
    return _aggregate_by_year(
        cpi,
        MONTH,
        avg_cpi_index_2025=rounded_mean(PRICE_INDEX, 2),
        avg_inflation_yoy_pct=rounded_mean(INFLATION, 2),
        min_inflation_yoy_pct=round_half_up(F.min(INFLATION), 2),
        max_inflation_yoy_pct=round_half_up(F.max(INFLATION), 2),
    )


def labour_market_by_year(labour_market: DataFrame) -> DataFrame:
    """Average the monthly unemployment, inflation and wage growth in `fct_labour_market_periodic` per year."""
    return _aggregate_by_year(
        labour_market,
        MONTH,
        avg_unemployed_thousands=rounded_mean(UNEMPLOYED, 1),
        avg_unemployment_rate_pct=rounded_mean(UNEMPLOYMENT_RATE, 2),
        avg_inflation_yoy_pct=rounded_mean(INFLATION, 2),
        avg_nominal_wage_growth_pct=rounded_mean(WAGE_GROWTH, 2),
        avg_real_wage_growth_pct=rounded_mean(REAL_WAGE_GROWTH, 2),
    )


def tightness_by_year(vacancy_facts: DataFrame) -> DataFrame:
    """Average the vacancies, quarter-end unemployment and quarterly tightness ratios in `fct_vacancies` per year."""
    return _aggregate_by_year(
        vacancy_facts,
        QUARTER,
        avg_unfilled_vacancies_thousands=rounded_mean(OPEN_VACANCIES, 1),
        avg_unemployment_rate_pct=rounded_mean(UNEMPLOYMENT_RATE, 2),
        avg_vacancies_per_100_unemployed=rounded_mean(TIGHTNESS, 2),
    )


def _aggregate_by_year(
    series: DataFrame, grain: Grain, **measures: Column
) -> DataFrame:
    aggregations = {f"{grain.name}s_observed": F.count("*"), **measures}
    if "is_provisional" in series.columns:
        aggregations["includes_provisional_data"] = F.bool_or("is_provisional")
    by_market_year = series.groupBy(MARKET_ID, calendar_year(grain.date_column))
    return by_market_year.agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
