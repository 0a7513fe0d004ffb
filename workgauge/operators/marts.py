"""Analytical and dashboard models.

Inputs are the current staging tables, where rows with the same market and date are duplicates and count once.
Sources are compared only on matching dates, published rates are preferred to recomputed ones, and missing values
are never imputed. Each model shuffles its sources together once, by market. Set `partitions` for large
inputs (see `sizes.estimate_partitions`).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workgauge.datasets import (
    INFLATION,
    MARKET_ID,
    OPEN_VACANCIES,
    PRICE_INDEX,
    REAL_WAGE_GROWTH,
    RETRIEVED_AT,
    TIGHTNESS,
    UNEMPLOYED,
    UNEMPLOYMENT_RATE,
    WAGE_GROWTH,
    WAGE_INDEX,
)
from workgauge.functions.columns import is_true
from workgauge.functions.exact import rounded_difference, rounded_mean
from workgauge.functions.indicators import (
    either_provisional,
    percent_change,
    real_wage_growth,
    tightness,
    tightness_direction,
)
from workgauge.functions.periods import (
    MONTH,
    QUARTER,
    calendar_quarter,
    calendar_year,
    month_number,
    month_start,
    year_month,
)
from workgauge.operators.frames import get_latest_per_key, outer_align_series, union_all
from workgauge.sources.sizes import repartition_by_keys

# Columns shared by several staging tables, prefixed with their source name to avoid collisions in joins.
_SHARED_COLUMNS = (
    "source_period",
    "status",
    "source_status",
    "is_provisional",
    "source_table_id",
    RETRIEVED_AT,
)


def join_wages_with_prices(
    wages: DataFrame, cpi: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Inner-join wages and prices on market and month."""
    aligned = outer_align_series(
        _prepare_join_side(wages, "wage"),
        _prepare_join_side(cpi, "cpi"),
        partitions=partitions,
    )
    return aligned.filter(F.col("has_wage") & F.col("has_cpi"))


def join_vacancies_with_unemployment(
    vacancies: DataFrame, unemployment: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Left-join vacancies to unemployment in the quarter's final month and compute tightness.

    Vacancies are an end-of-quarter stock, so there is no fallback to another month if the final one is missing.
    """
    monthly_unemployment = _prepare_join_side(unemployment, "unemployment").withColumn(
        "unemployment_period", F.col("period")
    )
    quarterly_vacancies = vacancies.withColumn("period", F.col("quarter_end"))
    aligned = outer_align_series(
        quarterly_vacancies,
        monthly_unemployment.filter(MONTH.on_boundary("period")),
        partitions=partitions,
    )
    month_window = Window.partitionBy(MARKET_ID, month_start("period")).orderBy(
        "period"
    )
    month_start_values = {
        name: F.first(name).over(month_window)
        for name in monthly_unemployment.drop(MARKET_ID, "period").columns
    }
    quarters = (
        aligned.withColumns(month_start_values)
        .filter(F.isnotnull("quarter_end"))
        .drop("period")
    )
    return quarters.withColumn(TIGHTNESS, tightness(OPEN_VACANCIES, UNEMPLOYED))


def dim_month(
    unemployment: DataFrame, vacancies: DataFrame, wages: DataFrame, cpi: DataFrame
) -> DataFrame:
    """Build a gapless calendar per market, from its first unemployment month to the last month of any source."""
    dates = union_all(
        [
            unemployment.select(MARKET_ID, "period", F.col("period").alias("opening")),
            vacancies.select(MARKET_ID, F.col("quarter_end").alias("period")),
            wages.select(MARKET_ID, "period"),
            cpi.select(MARKET_ID, "period"),
        ]
    )
    months = (
        dates.groupBy(MARKET_ID)
        .agg(F.min("opening").alias("first"), F.max("period").alias("last"))
        .select(
            MARKET_ID,
            F.explode(F.sequence(MONTH.ordinal("first"), MONTH.ordinal("last"))).alias(
                "ordinal"
            ),
        )
        .select(MARKET_ID, MONTH.date_of(F.col("ordinal")).alias("month_start"))
    )
    return months.select(
        MARKET_ID,
        "month_start",
        calendar_year("month_start"),
        month_number("month_start"),
        F.date_format("month_start", "MMMM").alias("month_name"),
        calendar_quarter("month_start"),
        year_month("month_start"),
        (F.month("month_start") % 3 == 0).alias("is_quarter_end_month"),
        QUARTER.date_of(QUARTER.ordinal("month_start")).alias("quarter_end"),
    )


def fct_wages_prices(
    wages: DataFrame, cpi: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Compute exact and approximate real wage growth for months with published wage growth and prices."""
    return join_wages_with_prices(
        wages.filter(F.col(WAGE_GROWTH).isNotNull()), cpi, partitions
    ).select(
        MARKET_ID,
        "period",
        "wage_source_period",
        "cpi_source_period",
        WAGE_INDEX,
        WAGE_GROWTH,
        PRICE_INDEX,
        INFLATION,
        real_wage_growth(WAGE_GROWTH, INFLATION).alias(REAL_WAGE_GROWTH),
        rounded_difference(WAGE_GROWTH, INFLATION, 4).alias(
            "nominal_minus_inflation_pp"
        ),
        "wage_status",
        "cpi_status",
        either_provisional(),
        "wage_retrieved_at_utc",
        "cpi_retrieved_at_utc",
    )


def fct_vacancies(
    vacancies: DataFrame, unemployment: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Build quarterly vacancy and tightness facts with changes from the market's previous row, even across a gap."""
    time_window = Window.partitionBy(MARKET_ID).orderBy("quarter_end")
    with_previous = join_vacancies_with_unemployment(
        vacancies, unemployment, partitions
    ).withColumns(
        {
            "previous_vacancies": F.lag(OPEN_VACANCIES).over(time_window),
            "previous_tightness": F.lag(TIGHTNESS).over(time_window),
        }
    )
    return with_previous.select(
        MARKET_ID,
        "quarter_end",
        calendar_year("quarter_end"),
        calendar_quarter("quarter_end"),
        F.col("source_period").alias("vacancy_source_period"),
        OPEN_VACANCIES,
        "unemployment_period",
        "unemployment_source_period",
        UNEMPLOYED,
        UNEMPLOYMENT_RATE,
        TIGHTNESS,
        "status",
        "source_status",
        "is_provisional",
        F.col(RETRIEVED_AT).alias("vacancy_retrieved_at_utc"),
        "unemployment_retrieved_at_utc",
        percent_change(OPEN_VACANCIES, "previous_vacancies", 2).alias(
            "vacancy_growth_qoq_pct"
        ),
        rounded_difference(TIGHTNESS, "previous_tightness", 2).alias(
            "tightness_change_qoq"
        ),
        tightness_direction(F.col(TIGHTNESS), F.col("previous_tightness")).alias(
            "tightness_direction_qoq"
        ),
    )


def get_last_two_quarters(vacancies: DataFrame) -> DataFrame:
    """Return each market's two most recent quarters, which is all `fct_vacancies` needs for the latest row."""
    recency_rank = F.dense_rank().over(
        Window.partitionBy(MARKET_ID).orderBy(F.desc("quarter_end"))
    )
    return (
        vacancies.withColumn("age", recency_rank).filter(F.col("age") <= 2).drop("age")
    )


def fct_labour_market_periodic(
    unemployment: DataFrame,
    wages: DataFrame,
    cpi: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Build monthly unemployment facts, with wages, prices and real wage growth where available."""
    monthly_unemployment = _prepare_join_side(unemployment, "unemployment").filter(
        MONTH.on_boundary("period")
    )
    aligned = outer_align_series(
        monthly_unemployment,
        _prepare_join_side(wages, "wage"),
        _prepare_join_side(cpi, "cpi"),
        partitions=partitions,
    )
    joined = aligned.filter("has_unemployment")
    return joined.withColumn(
        REAL_WAGE_GROWTH, real_wage_growth(WAGE_GROWTH, INFLATION)
    ).select(
        MARKET_ID,
        "period",
        calendar_year("period"),
        month_number("period"),
        calendar_quarter("period"),
        "unemployment_source_period",
        UNEMPLOYED,
        UNEMPLOYMENT_RATE,
        "wage_source_period",
        WAGE_INDEX,
        WAGE_GROWTH,
        "cpi_source_period",
        PRICE_INDEX,
        INFLATION,
        REAL_WAGE_GROWTH,
        either_provisional(),
    )


def agg_wages_prices_annual(wages_prices: DataFrame) -> DataFrame:
    """Aggregate `fct_wages_prices` by market and year to compare wage growth with inflation."""
    return wages_prices.groupBy(MARKET_ID, calendar_year("period")).agg(
        F.count("*").alias("months_observed"),
        rounded_mean(WAGE_GROWTH, 2).alias("avg_nominal_wage_growth_pct"),
        rounded_mean(INFLATION, 2).alias("avg_inflation_yoy_pct"),
        rounded_mean(REAL_WAGE_GROWTH, 2).alias("avg_real_wage_growth_pct"),
        F.count_if(F.col(REAL_WAGE_GROWTH) > 0).alias(
            "months_with_positive_real_wage_growth"
        ),
        F.bool_or("is_provisional").alias("includes_provisional_data"),
    )


def dashboard_monthly_trends(
    unemployment: DataFrame,
    vacancies: DataFrame,
    wages: DataFrame,
    cpi: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Build the chart data for every month in `dim_month`, with source coverage flags.

    Joining the calendar to its own sources would scan each of them twice. Instead, the sources are aligned by
    market and date, and each row is exploded into the calendar months since the previous row.
    """
    sources = union_all(
        [
            unemployment.select(
                MARKET_ID,
                "period",
                UNEMPLOYED,
                UNEMPLOYMENT_RATE,
                F.lit(True).alias("observed"),
            ),
            vacancies.select(MARKET_ID, F.col("quarter_end").alias("period")),
            wages.select(MARKET_ID, "period", WAGE_GROWTH, "is_provisional"),
            cpi.select(MARKET_ID, "period", INFLATION, "is_provisional"),
        ]
    )
    value_cols = sources.columns[2:]
    market_window = Window.partitionBy(MARKET_ID)
    month = F.col("month")
    aligned = (
        repartition_by_keys(sources, partitions, MARKET_ID)
        .groupBy(MARKET_ID, "period")
        .agg(*[F.max(name).alias(name) for name in value_cols])
        .withColumn("month", MONTH.ordinal("period"))
        .withColumn("before", F.lag(month).over(market_window.orderBy("period")))
        .withColumn(
            "opening", F.min(F.when(F.col("observed"), month)).over(market_window)
        )
    )
    range_start = F.greatest(F.col("before") + 1, "opening")
    months = (
        aligned.filter(F.isnotnull("opening") & (range_start <= month))
        .withColumn("month", F.explode(F.sequence(range_start, month)))
        .withColumn("month_start", MONTH.date_of(month))
        .select(
            MARKET_ID,
            F.col("month_start").alias("period"),
            *[
                F.when(F.col("period") == F.col("month_start"), F.col(name)).alias(name)
                for name in value_cols
            ],
        )
    )
    return months.withColumn(
        REAL_WAGE_GROWTH, real_wage_growth(WAGE_GROWTH, INFLATION)
    ).select(
        MARKET_ID,
        "period",
        calendar_year("period"),
        month_number("period"),
        calendar_quarter("period"),
        year_month("period"),
        UNEMPLOYED,
        UNEMPLOYMENT_RATE,
        WAGE_GROWTH,
        INFLATION,
        REAL_WAGE_GROWTH,
        is_true("observed").alias("has_unemployment"),
        F.isnotnull(WAGE_GROWTH).alias("has_wage_growth"),
        F.isnotnull(INFLATION).alias("has_inflation"),
        F.isnotnull(REAL_WAGE_GROWTH).alias("has_real_wage_growth"),
        is_true("is_provisional").alias("is_provisional"),
    )


def dashboard_quarterly_tightness(vacancy_facts: DataFrame) -> DataFrame:
    """Select quarterly chart data from `fct_vacancies`, with the quarter's final month as the calendar join key."""
    return vacancy_facts.select(
        MARKET_ID,
        "quarter_end",
        month_start("quarter_end").alias("quarter_month_start"),
        "calendar_year",
        "calendar_quarter",
        OPEN_VACANCIES,
        UNEMPLOYED,
        UNEMPLOYMENT_RATE,
        TIGHTNESS,
        "vacancy_growth_qoq_pct",
        "tightness_change_qoq",
        "tightness_direction_qoq",
        "status",
        "is_provisional",
    )


def dashboard_kpis(
    unemployment: DataFrame, vacancy_facts: DataFrame, wages_prices: DataFrame
) -> DataFrame:
    """Return each market's latest unemployment, tightness and real wage KPIs, each with its own date.

    Sources publish on different schedules, so the dates may differ. Markets missing from any source are dropped.
    """
    monthly_unemployment = unemployment.filter(MONTH.on_boundary("period"))
    latest_unemployment = monthly_unemployment.groupBy(MARKET_ID).agg(
        F.max("period").alias("unemployment_period"),
        *[
            F.max_by(name, "period").alias(name)
            for name in (UNEMPLOYMENT_RATE, UNEMPLOYED)
        ],
    )
    latest_vacancies = get_latest_per_key(
        vacancy_facts, [MARKET_ID], "quarter_end"
    ).select(
        MARKET_ID,
        F.col("quarter_end").alias("vacancy_period"),
        OPEN_VACANCIES,
        TIGHTNESS,
        "tightness_direction_qoq",
        F.col("status").alias("vacancy_status"),
        F.col("is_provisional").alias("vacancy_is_provisional"),
    )
    latest_wages = get_latest_per_key(wages_prices, [MARKET_ID], "period").select(
        MARKET_ID,
        F.col("period").alias("wage_price_period"),
        WAGE_GROWTH,
        INFLATION,
        REAL_WAGE_GROWTH,
        "wage_status",
        "cpi_status",
        F.col("is_provisional").alias("wage_price_is_provisional"),
    )
    kpis = latest_unemployment.join(latest_vacancies.hint("merge"), MARKET_ID).join(
        latest_wages.hint("merge"), MARKET_ID
    )
    flag_cols = ["vacancy_is_provisional", "wage_price_is_provisional"]
    return kpis.select(
        *[name for name in kpis.columns if name not in flag_cols], *flag_cols
    )


def _prepare_join_side(df: DataFrame, source_name: str) -> DataFrame:
    renamed = df.withColumnsRenamed(
        {name: f"{source_name}_{name}" for name in _SHARED_COLUMNS}
    )
    return renamed.withColumn(f"has_{source_name}", F.lit(True))
