"""Build the report's default, unfiltered view: KPI cards, captions, chart labels and briefing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workgauge.datasets import (
    INFLATION,
    MARKET_ID,
    OPEN_VACANCIES,
    REAL_WAGE_GROWTH,
    TIGHTNESS,
    UNEMPLOYED,
    UNEMPLOYMENT_RATE,
    WAGE_GROWTH,
)
from workgauge.functions.exact import exact_mean
from workgauge.functions.periods import calendar_quarter, calendar_year


def headline_cards(kpis: DataFrame) -> DataFrame:
    """Return the seven KPI card values, with rates as fractions, and three flags for conditional formatting."""
    return kpis.select(
        MARKET_ID,
        (F.col(UNEMPLOYMENT_RATE) / 100).alias("latest_unemployment_rate"),
        *[
            F.col(name).alias(f"latest_{name}")
            for name in (UNEMPLOYED, TIGHTNESS, OPEN_VACANCIES)
        ],
        (F.col(WAGE_GROWTH) / 100).alias("latest_nominal_wage_growth"),
        (F.col(INFLATION) / 100).alias("latest_cpi_inflation"),
        (F.col(REAL_WAGE_GROWTH) / 100).alias("latest_real_wage_growth"),
        (F.col(REAL_WAGE_GROWTH) >= 0).alias("real_growth_non_negative"),
        "vacancy_is_provisional",
        "wage_price_is_provisional",
    )


def build_headline_labels(kpis: DataFrame) -> DataFrame:
    """Build captions showing the reporting period and status of each headline KPI."""

    def fill_missing(column: str) -> Column:
        return F.coalesce(column, F.lit("not available"))

    unemployment_period, vacancy_period, wage_period = (
        F.date_format(f"{source}_period", "MMM yyyy")
        for source in ("unemployment", "vacancy", "wage_price")
    )
    vacancy_status = F.format_string(
        "Vacancies: %s · %s", fill_missing("vacancy_status"), vacancy_period
    )
    wage_status = F.format_string(
        "Wages: %s · CPI: %s · %s",
        fill_missing("wage_status"),
        fill_missing("cpi_status"),
        wage_period,
    )
    return kpis.select(
        MARKET_ID,
        unemployment_period.alias("unemployment_period_label"),
        vacancy_period.alias("vacancy_period_label"),
        wage_period.alias("wage_price_period_label"),
        vacancy_status.alias("vacancy_status_label"),
        wage_status.alias("wage_price_status_label"),
        fill_missing("tightness_direction_qoq").alias("latest_tightness_direction"),
        F.format_string(
            "Unemployment %s | %s | %s",
            unemployment_period,
            vacancy_status,
            wage_status,
        ).alias("report_status_note"),
    )


def label_quarters(tightness: DataFrame) -> DataFrame:
    """Return mean tightness per calendar quarter, with a label like `2024 Q3` and its sort order on the chart axis."""
    quarters = tightness.groupBy(
        MARKET_ID, calendar_year("quarter_end"), calendar_quarter("quarter_end")
    ).agg(exact_mean(TIGHTNESS).alias(TIGHTNESS))
    chronological_window = Window.partitionBy(MARKET_ID).orderBy(
        "calendar_year", "calendar_quarter"
    )
    return quarters.select(
        MARKET_ID,
        F.concat_ws(" Q", "calendar_year", "calendar_quarter").alias("quarter_label"),
        F.row_number().over(chronological_window).cast("long").alias("sort_position"),
        TIGHTNESS,
    )


def briefing_findings(
    unemployment: DataFrame, tightness: DataFrame, wages_prices: DataFrame
) -> DataFrame:
    """Compute each market's briefing metrics.

    These are the first and latest unemployment rates, peak and latest tightness, and the number of months
    with non-negative and negative real wage growth.
    """
    rates = (
        unemployment.filter(F.isnotnull(UNEMPLOYMENT_RATE))
        .groupBy(MARKET_ID)
        .agg(
            F.min_by(UNEMPLOYMENT_RATE, "period").alias("first_rate_pct"),
            F.max_by(UNEMPLOYMENT_RATE, "period").alias("latest_rate_pct"),
        )
    )
    has_tightness = F.isnotnull(TIGHTNESS)
    peaks = tightness.groupBy(MARKET_ID).agg(
        F.max(TIGHTNESS).alias("peak_tightness"),
        F.min_by(
            "quarter_end",
            F.when(has_tightness, F.struct(-F.col(TIGHTNESS), "quarter_end")),
        ).alias("peak_quarter_end"),
        F.max_by(TIGHTNESS, F.when(has_tightness, F.col("quarter_end"))).alias(
            "latest_tightness"
        ),
    )
    month_counts = wages_prices.groupBy(MARKET_ID).agg(
        F.count_if(F.col(REAL_WAGE_GROWTH) >= 0).alias("months_non_negative"),
        F.count_if(F.col(REAL_WAGE_GROWTH) < 0).alias("months_negative"),
    )
    findings = rates.join(peaks.hint("merge"), MARKET_ID, "left").join(
        month_counts.hint("merge"), MARKET_ID, "left"
    )
    return findings.fillna(0, ["months_non_negative", "months_negative"])
