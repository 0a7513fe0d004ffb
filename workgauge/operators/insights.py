"""Cross-market and time series analyses that supplement the standard report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workgauge.datasets import (
    GROWTH_RANGE,
    INFLATION,
    MARKET_ID,
    PRICE_INDEX,
    REAL_WAGE_GROWTH,
    TIGHTNESS,
    UNEMPLOYMENT_RATE,
    WAGE_GROWTH,
    WAGE_INDEX,
    ALL_SECTORS_CODE,
)
from workgauge.functions.columns import is_true, evaluate_once
from workgauge.functions.exact import (
    exact,
    exact_difference,
    exact_multiple,
    exact_sum,
    rounded_difference,
    rounded_quotient,
)
from workgauge.functions.indicators import NOT_AVAILABLE, real_wage_direction
from workgauge.functions.periods import MONTH, calendar_year, month_start
from workgauge.operators.frames import join_series, union_all
from workgauge.operators.marts import join_wages_with_prices

ALL = "all"


def rank_sectors_by_real_wage_growth(
    wages_prices: DataFrame, markets: DataFrame
) -> DataFrame:
    """Rank sectors per year by employee-weighted real wage growth and compute their gap to the whole economy."""
    market_weights = markets.filter(
        F.isnotnull("sector_code") & (F.col("employees_thousands") > 0)
    ).select(MARKET_ID, "sector_code", F.col("employees_thousands").alias("weight"))
    market_years = (
        wages_prices.groupBy(MARKET_ID, calendar_year("period"))
        .agg(
            exact_sum(REAL_WAGE_GROWTH).alias("total"),
            F.count(REAL_WAGE_GROWTH).alias("months"),
        )
        .filter(F.col("months") > 0)
    )
    # These precisions and scales let the products fit in a decimal exactly. Values that don't fit fall back to doubles.
    weight = exact("weight", 20, 8)
    month_count = F.col("months").cast("int")
    weighted_total = weight * exact("total", 16, 4)
    weighted_mean = rounded_quotient(
        F.sum(F.col("weight") * F.col("total")) / F.sum(F.col("weight") * month_count),
        F.when(F.count(weighted_total) == F.count("*"), F.try_sum(weighted_total)),
        F.try_sum(weight * month_count),
        places=2,
    )
    sector_years = (
        market_years.join(market_weights, MARKET_ID)
        .groupBy("sector_code", "calendar_year")
        .agg(F.count("*").alias("markets"), weighted_mean.alias(REAL_WAGE_GROWTH))
    )
    year_window = Window.partitionBy("calendar_year")
    economy_growth = F.max(
        F.when(F.col("sector_code") == ALL_SECTORS_CODE, F.col(REAL_WAGE_GROWTH))
    ).over(year_window)
    return sector_years.withColumn("economy", economy_growth).select(
        *sector_years.columns,
        rounded_difference(REAL_WAGE_GROWTH, "economy", 2).alias("gap_to_total_pp"),
        F.rank()
        .over(year_window.orderBy(F.desc(REAL_WAGE_GROWTH)))
        .cast("long")
        .alias("sector_rank"),
    )


def find_tightest_markets(
    tightness: DataFrame, markets: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` tightest markets per area and quarter, breaking ties by lowest market id.

    Ranks and counts are computed separately so that Spark can reduce large areas map-side before each shuffle.
    """
    group_keys = ["area_id", "quarter_end"]
    market_areas = markets.filter(F.isnotnull("area_id")).select(MARKET_ID, "area_id")
    candidates = (
        tightness.select(MARKET_ID, "quarter_end", TIGHTNESS)
        .filter(F.isnotnull(TIGHTNESS))
        .join(market_areas, MARKET_ID)
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc(TIGHTNESS), MARKET_ID)
    )
    top_markets = candidates.withColumn("place", rank).filter(F.col("place") <= top_n)
    market_counts = candidates.groupBy(*group_keys).agg(
        F.count("*").alias("markets_compared")
    )
    return top_markets.join(market_counts, group_keys).select(
        *group_keys,
        F.col("place").cast("long").alias("tightness_rank"),
        MARKET_ID,
        TIGHTNESS,
        "markets_compared",
    )


def count_markets_by_regime(
    vacancy_facts: DataFrame, wages_prices: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Count markets per quarter by tightness direction and real wage outcome, with subtotals."""
    direction_col = "tightness_direction_qoq"
    outcome_col = "wage_outcome"
    quarters = vacancy_facts.withColumn("period", month_start("quarter_end"))
    real_wages = wages_prices.select(
        MARKET_ID,
        "period",
        REAL_WAGE_GROWTH,
        F.col("is_provisional").alias("pay_is_provisional"),
    )
    regime_counts = (
        join_series(quarters, real_wages, how="left", partitions=partitions)
        .withColumn(
            outcome_col,
            F.coalesce(
                real_wage_direction(F.col(REAL_WAGE_GROWTH)), F.lit(NOT_AVAILABLE)
            ),
        )
        .groupBy("quarter_end", direction_col, outcome_col)
        .agg(
            F.count("*").alias("markets"),
            F.count_if(F.col("is_provisional") | F.col("pay_is_provisional")).alias(
                "provisional_markets"
            ),
        )
    )
    grouping_sets = [
        ["quarter_end", *cols]
        for cols in ([direction_col, outcome_col], [direction_col], [outcome_col], [])
    ]
    totals = (
        regime_counts.groupingSets(
            grouping_sets, "quarter_end", direction_col, outcome_col
        )
        .agg(
            F.sum("markets").alias("markets"),
            F.sum("provisional_markets").alias("provisional_markets"),
        )
        .fillna(ALL, [direction_col, outcome_col])
    )
    quarter_total = F.max("markets").over(Window.partitionBy("quarter_end"))
    return totals.withColumn("market_share", F.col("markets") / quarter_total)


def real_wage_squeezes(wages_prices: DataFrame) -> DataFrame:
    """Find each run of consecutive months of negative real wage growth, with its trough and a recovery flag."""
    time_window = Window.partitionBy(MARKET_ID).orderBy("month")
    month = F.col("month")
    growth = F.col(REAL_WAGE_GROWTH)
    recovers = is_true(
        (F.lead(month).over(time_window) == month + 1)
        & (F.lead(growth).over(time_window) >= 0)
    )
    return (
        wages_prices.filter(MONTH.on_boundary("period"))
        .withColumn("month", MONTH.ordinal("period"))
        .withColumn("recovers", recovers)
        .filter(growth < 0)
        # Gaps and islands: the month ordinal minus the row number is constant across consecutive months.
        .withColumn("spell", month - F.row_number().over(time_window))
        .groupBy(MARKET_ID, "spell")
        .agg(
            F.min("period").alias("start_period"),
            F.max("period").alias("end_period"),
            F.count("*").alias("month_count"),
            F.min(growth).alias("trough_pct"),
            F.min_by("period", F.struct(growth, "period")).alias("trough_period"),
            F.bool_or("recovers").alias("recovered"),
        )
        .drop("spell")
    )


def purchasing_power(
    wages: DataFrame, cpi: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Rebase each market's wage-to-price ratio to 100 in its first month and compare it with its running peak."""
    running_window = (
        Window.partitionBy(MARKET_ID)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ratio = F.col(WAGE_INDEX) / F.col(PRICE_INDEX)
    power_index = F.col("purchasing_power")
    return (
        join_wages_with_prices(
            wages.filter(F.col(WAGE_INDEX) > 0),
            cpi.filter(F.col(PRICE_INDEX) > 0),
            partitions,
        )
        .select(
            MARKET_ID,
            "period",
            F.first("period").over(running_window).alias("base_period"),
            (ratio / F.first(ratio).over(running_window) * 100).alias(
                "purchasing_power"
            ),
        )
        .withColumn("peak_purchasing_power", F.max(power_index).over(running_window))
        .withColumn("pct_of_peak", power_index / F.col("peak_purchasing_power") * 100)
    )


def compute_wage_inflation_lag(
    wages: DataFrame, cpi: DataFrame, max_lag: int = 18, min_pairs: int = 12
) -> DataFrame:
    """Correlate wage growth with lagged inflation per market, for lags of 0 to `max_lag` months."""
    monthly_rates = union_all(
        df.filter(MONTH.on_boundary("period") & GROWTH_RANGE.holds(rate_col)).select(
            MARKET_ID, MONTH.ordinal("period").alias("month"), rate_col
        )
        for df, rate_col in ((wages, WAGE_GROWTH), (cpi, INFLATION))
    )
    # Explode to one row per lag only after the single shuffle by market, to keep that shuffle small.
    lookback_window = (
        Window.partitionBy(MARKET_ID).orderBy("month").rangeBetween(-max_lag, 0)
    )
    inflation_struct = F.when(
        F.isnotnull(INFLATION), F.struct(F.col("month").alias("price_month"), INFLATION)
    )
    pairs = (
        monthly_rates.withColumn(
            "earlier", F.collect_list(inflation_struct).over(lookback_window)
        )
        .filter(F.isnotnull(WAGE_GROWTH))
        .select(MARKET_ID, "month", WAGE_GROWTH, F.inline("earlier"))
    )
    has_variance = (F.min(WAGE_GROWTH) < F.max(WAGE_GROWTH)) & (
        F.min(INFLATION) < F.max(INFLATION)
    )
    stddev_product = F.stddev_pop(WAGE_GROWTH) * F.stddev_pop(INFLATION)
    return (
        pairs.groupBy(
            MARKET_ID,
            (F.col("month") - F.col("price_month")).cast("long").alias("lag_months"),
        )
        .agg(
            F.count("*").alias("pair_count"),
            F.when(
                has_variance,
                F.try_divide(F.covar_pop(WAGE_GROWTH, INFLATION), stddev_product),
            ).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def find_unemployment_outliers(
    unemployment: DataFrame,
    mad_multiplier: int = 5,
    min_mad: float = 0.1,
    min_changes: int = 12,
) -> DataFrame:
    """Find month-over-month changes in the unemployment rate that are far from the market's median change.

    Distance is measured in median absolute deviations (MAD), which the outliers themselves cannot inflate.
    """
    time_window = Window.partitionBy(MARKET_ID).orderBy("period")
    changes = (
        unemployment.filter(
            MONTH.on_boundary("period") & F.isnotnull(UNEMPLOYMENT_RATE)
        )
        .withColumns(
            {
                "month_before": F.lag("period").over(time_window),
                "before": F.lag(UNEMPLOYMENT_RATE).over(time_window),
            }
        )
        .filter(F.add_months("month_before", 1) == F.col("period"))
        .withColumn("change_pp", exact_difference(UNEMPLOYMENT_RATE, "before"))
    )
    market_stats = (
        changes.groupBy(MARKET_ID)
        .agg(
            F.collect_list(F.struct("period", UNEMPLOYMENT_RATE, "change_pp")).alias(
                "months"
            )
        )
        .filter(F.size("months") >= min_changes)
        .withColumn(
            "median_change_pp", evaluate_once(_median(F.col("months.change_pp")))
        )
        .withColumn(
            "distances",
            evaluate_once(
                F.transform(
                    "months.change_pp",
                    lambda change: F.abs(exact_difference(change, "median_change_pp")),
                )
            ),
        )
        .withColumn("mad_pp", evaluate_once(_median(F.col("distances"))))
        .withColumn(
            "limit",
            evaluate_once(
                exact_multiple(F.greatest("mad_pp", F.lit(min_mad)), mad_multiplier)
            ),
        )
    )
    outliers = F.filter(
        "months", lambda _, index: F.get("distances", index) > F.col("limit")
    )
    return market_stats.select(
        MARKET_ID, F.inline(outliers), "median_change_pp", "mad_pp"
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    count = F.size(values)
    lower = F.get(sorted_values, F.shiftright(count - 1, 1))
    upper = F.get(sorted_values, F.shiftright(count, 1))
    return exact_difference(lower, -upper) / 2
