"""Audits that explain gaps in the models or reconcile a stored model against the current staging tables."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import (
    INFLATION,
    MARKET_ID,
    OPEN_VACANCIES,
    REAL_WAGE_GROWTH,
    TIGHTNESS,
    UNEMPLOYED,
    WAGE_GROWTH,
)
from workgauge.functions.columns import first_matching_rule
from workgauge.functions.indicators import real_growth_terms, tightness_terms
from workgauge.functions.periods import MONTH
from workgauge.operators import checks, marts
from workgauge.operators.frames import join_series


def real_growth_deviates(stored_col: str = REAL_WAGE_GROWTH) -> Column:
    """Check whether stored and recomputed real growth differ by more than one unit in the last decimal place."""
    return checks.exceeds_tolerance(
        stored_col,
        real_growth_terms,
        WAGE_GROWTH,
        INFLATION,
        tolerance=Decimal("0.0001"),
    )


def tightness_deviates(stored_col: str = TIGHTNESS) -> Column:
    """Check whether stored and recomputed tightness differ by more than one unit in the last decimal place."""
    return checks.exceeds_tolerance(
        stored_col,
        tightness_terms,
        OPEN_VACANCIES,
        UNEMPLOYED,
        tolerance=Decimal("0.01"),
    )


def find_stale_real_growth(
    stored: DataFrame, wages: DataFrame, cpi: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Return stored `fct_wages_prices` rows whose real growth differs from the value recomputed from staging."""
    stored_values = stored.select(
        MARKET_ID, "period", F.col(REAL_WAGE_GROWTH).alias("stored_pct")
    )
    recomputed = marts.fct_wages_prices(wages, cpi, partitions)
    stale = join_series(stored_values, recomputed, partitions=partitions).filter(
        real_growth_deviates("stored_pct")
    )
    return stale.select(
        MARKET_ID,
        "period",
        "stored_pct",
        F.col(REAL_WAGE_GROWTH).alias("recomputed_pct"),
    )


def find_stale_tightness(
    stored: DataFrame,
    vacancies: DataFrame,
    unemployment: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Return stored `fct_vacancies` rows whose tightness differs from the value recomputed from staging."""
    stored_values = stored.select(
        MARKET_ID, "quarter_end", F.col(TIGHTNESS).alias("stored_tightness")
    )
    quarters = join_series(
        stored_values, vacancies, "quarter_end", partitions=partitions
    )
    recomputed = marts.join_vacancies_with_unemployment(
        quarters, unemployment, partitions
    )
    stale = recomputed.filter(tightness_deviates("stored_tightness"))
    return stale.select(
        MARKET_ID,
        "quarter_end",
        "stored_tightness",
        F.col(TIGHTNESS).alias("recomputed_tightness"),
    )


def find_missing_months(
    wages: DataFrame, cpi: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Return the months missing within each market's `fct_wages_prices` series, with a `reason` for each."""
    missing = checks.missing_periods(
        marts.fct_wages_prices(wages, cpi, partitions), MONTH
    )
    wage_periods = wages.select(
        MARKET_ID, "period", F.isnotnull(WAGE_GROWTH).alias("has_growth")
    )
    reason = first_matching_rule(
        {
            "no_wage_row": F.isnull("has_growth"),
            "no_wage_growth": ~F.col("has_growth"),
            "no_cpi_row": F.lit(True),
        }
    )
    return join_series(missing, wage_periods, how="left", partitions=partitions).select(
        MARKET_ID, "period", reason.alias("reason")
    )


def find_markets_without_headline(
    kpis: DataFrame,
    markets: DataFrame,
    unemployment: DataFrame,
    vacancies: DataFrame,
    wages_prices: DataFrame,
) -> DataFrame:
    """Return markets without exactly one `dashboard_kpis` row, flagging which of its three sources contain them."""
    sources = {
        "has_unemployment": unemployment.filter(MONTH.on_boundary("period")),
        "has_vacancies": vacancies,
        "has_wages_prices": wages_prices,
    }
    counts = checks.count_rows_by_market(
        {"row_count": kpis, "listed": markets, **sources}
    ).filter(F.col("row_count") != 1)
    return counts.select(
        MARKET_ID, "row_count", *[(F.col(name) > 0).alias(name) for name in sources]
    )
