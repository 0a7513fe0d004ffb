"""Evaluate the report for all saved user selections in one batch.

A selection's year filter applies to both charts, its real wage direction filter applies only to the
monthly chart, and the headline is never filtered. Selections are skewed towards a few markets, so chart
data is pre-aggregated by market and year, and hot markets are salted to spread their selections over tasks.
For large inputs, set `partitions` to the number of partitions used to join selections to market data.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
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
from workgauge.functions.columns import is_true
from workgauge.functions.exact import exact_sum
from workgauge.functions.indicators import NEGATIVE, NON_NEGATIVE, real_wage_direction
from workgauge.functions.periods import month_start
from workgauge.operators.frames import union_with_label
from workgauge.operators.skew import find_hot_keys, salted_join

SELECTION_KEYS = ["selection_id", MARKET_ID]
SELECTIONS_PER_SALT_BUCKET = 10_000


def get_selectable_quarters(quarterly: DataFrame, unemployment: DataFrame) -> DataFrame:
    """Prepare the quarterly chart data for filtering by selected year.

    The year filter uses the monthly calendar, which starts at the first unemployment month and covers
    every later quarter. Quarters outside that calendar get a null `calendar_year`.
    """
    start_months = unemployment.groupBy(MARKET_ID).agg(
        month_start(F.min("period")).alias("opening")
    )
    year = F.when(
        F.col("quarter_month_start") >= F.col("opening"), F.col("calendar_year")
    )
    return (
        quarterly.join(start_months.hint("merge"), MARKET_ID, "left")
        .withColumn("calendar_year", year)
        .drop("opening")
    )


def slice_report(
    selections: DataFrame,
    monthly: DataFrame,
    quarterly: DataFrame,
    kpis: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Return the monthly rows, `get_selectable_quarters` rows and headline row that match each selection."""
    report_rows = union_with_label(
        {
            "monthly": _with_direction(monthly).select(
                MARKET_ID,
                "period",
                "calendar_year",
                "real_wage_direction",
                UNEMPLOYMENT_RATE,
                REAL_WAGE_GROWTH,
            ),
            "quarterly": quarterly.select(
                MARKET_ID,
                F.col("quarter_end").alias("period"),
                "calendar_year",
                UNEMPLOYMENT_RATE,
                TIGHTNESS,
            ),
            "headline": kpis.select(
                MARKET_ID,
                F.col("unemployment_period").alias("period"),
                UNEMPLOYMENT_RATE,
                REAL_WAGE_GROWTH,
                TIGHTNESS,
            ),
        },
        "report_part",
    )
    part = F.col("report_part")
    matches_selection = (part == "headline") | (
        _matches_year_filter() & ((part == "quarterly") | _matches_direction_filter())
    )
    return (
        _join_selections(selections, report_rows, "inner", partitions)
        .filter(matches_selection)
        .select(
            "selection_id",
            "report_part",
            "period",
            MARKET_ID,
            UNEMPLOYMENT_RATE,
            REAL_WAGE_GROWTH,
            TIGHTNESS,
        )
    )


def monthly_measures(
    selections: DataFrame, monthly: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Average the measures over each selection's months, returning rates as fractions."""
    measure_columns = {
        "unemployment_rate": UNEMPLOYMENT_RATE,
        UNEMPLOYED: UNEMPLOYED,
        "nominal_wage_growth": WAGE_GROWTH,
        "cpi_inflation": INFLATION,
        "real_wage_growth": REAL_WAGE_GROWTH,
    }
    totals = _group_monthly_rows(monthly).agg(
        *[_sum_and_count(column) for column in measure_columns.values()]
    )
    return _evaluate_selections(
        selections,
        totals,
        _matches_year_filter() & _matches_direction_filter(),
        {
            **{
                name: _selected_mean(column) / (1 if column == UNEMPLOYED else 100)
                for name, column in measure_columns.items()
            },
            "months_with_real_wage_data": _selected_count(f"{REAL_WAGE_GROWTH}.count"),
        },
        partitions,
    )


def quarterly_measures(
    selections: DataFrame, quarterly: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Average each selection's `get_selectable_quarters` rows. Tightness is a mean of ratios, not a ratio of sums."""
    columns = [TIGHTNESS, OPEN_VACANCIES, "tightness_change_qoq"]
    by_market_year = quarterly.groupBy(MARKET_ID, "calendar_year")
    totals = by_market_year.agg(
        F.count("*").alias("quarters"), *map(_sum_and_count, columns)
    )
    measures = {
        "quarters_selected": _selected_count("quarters"),
        **{column: _selected_mean(column) for column in columns},
    }
    return _evaluate_selections(
        selections, totals, _matches_year_filter(), measures, partitions
    )


def real_wage_outcomes(
    selections: DataFrame, monthly: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Return the count and share of each selection's months by sign of real wage growth.

    Users choose the direction on this chart, so the selection's direction filter is not applied.
    """
    count_columns = {NON_NEGATIVE: "kept_up", NEGATIVE: "fell_behind"}
    by_market_year = _with_direction(monthly).groupBy(MARKET_ID, "calendar_year")
    direction = F.col("real_wage_direction")
    totals = by_market_year.agg(
        *[
            F.count_if(direction == label).alias(name)
            for label, name in count_columns.items()
        ]
    )
    measures = {label: _selected_count(name) for label, name in count_columns.items()}
    month_counts = _evaluate_selections(
        selections, totals, _matches_year_filter(), measures, partitions
    )
    return (
        month_counts.withColumn(
            "months_with_data", F.col(NON_NEGATIVE) + F.col(NEGATIVE)
        )
        .unpivot(
            [*SELECTION_KEYS, "months_with_data"],
            list(count_columns),
            "real_wage_direction",
            "month_count",
        )
        .filter(F.col("month_count") > 0)
        .select(
            "selection_id",
            "real_wage_direction",
            MARKET_ID,
            "month_count",
            "months_with_data",
            (F.col("month_count") / F.col("months_with_data")).alias("month_share"),
        )
    )


def coverage_notes(
    selections: DataFrame, monthly: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Return each selection's wage and price coverage, and the unfiltered start period of each series in its market."""
    series = {
        "cpi": INFLATION,
        "wage_growth": WAGE_GROWTH,
        "real_growth": REAL_WAGE_GROWTH,
    }
    start_periods = _group_monthly_rows(monthly).agg(
        *[
            F.min(F.when(F.isnotnull(column), F.col("period"))).alias(name)
            for name, column in series.items()
        ]
    )
    has_cpi, has_wages, has_real_growth = (
        F.count_if(F.col("selected") & F.isnotnull(name)) > 0 for name in series
    )
    return _evaluate_selections(
        selections,
        start_periods,
        _matches_year_filter() & _matches_direction_filter(),
        {
            "real_wage_coverage": F.when(has_real_growth, "some").otherwise("none"),
            "wage_inflation_coverage": F.when(has_wages | has_real_growth, "full")
            .when(has_cpi, "cpi_only")
            .otherwise("none"),
            **{f"{name}_from": F.min(name) for name in series},
        },
        partitions,
    )


def _evaluate_selections(
    selections: DataFrame,
    totals: DataFrame,
    predicate: Column,
    measures: Mapping[str, Column],
    partitions: int | None,
) -> DataFrame:
    """Aggregate market totals to one row per selection, after flagging those that match `predicate` as `selected`."""
    flagged = _join_selections(selections, totals, "left", partitions).withColumn(
        "selected", is_true(predicate)
    )
    return flagged.groupBy(*SELECTION_KEYS).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )


def _join_selections(
    selections: DataFrame, market_data: DataFrame, how: str, partitions: int | None
) -> DataFrame:
    hot_keys = find_hot_keys(selections, [MARKET_ID], SELECTIONS_PER_SALT_BUCKET)
    return salted_join(
        selections,
        market_data,
        [MARKET_ID],
        how,
        hot=hot_keys,
        spread_by="selection_id",
        partitions=partitions,
    )


def _with_direction(monthly: DataFrame) -> DataFrame:
    return monthly.withColumn(
        "real_wage_direction", real_wage_direction(F.col(REAL_WAGE_GROWTH))
    )


def _group_monthly_rows(monthly: DataFrame) -> GroupedData:
    return _with_direction(monthly).groupBy(
        MARKET_ID, "calendar_year", "real_wage_direction"
    )


def _matches_year_filter() -> Column:
    no_year_filter = ~is_true(F.array_size("selected_years") > 0)
    return no_year_filter | F.array_contains(
        "selected_years", F.col("calendar_year").cast("int")
    )


def _matches_direction_filter() -> Column:
    return F.isnull("direction") | (F.col("direction") == F.col("real_wage_direction"))


def _sum_and_count(column: str) -> Column:
    return F.struct(
        exact_sum(column).alias("sum"), F.count(column).alias("count")
    ).alias(column)


def _selected_count(column: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("selected"), F.col(column))), F.lit(0))


def _selected_mean(column: str) -> Column:
    return F.try_divide(
        exact_sum(F.when(F.col("selected"), F.col(f"{column}.sum"))),
        _selected_count(f"{column}.count"),
    )
