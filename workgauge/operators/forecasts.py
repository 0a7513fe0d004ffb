"""Forecasting models, each pooled across all markets and trained only on data before a cutoff date."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workgauge.datasets import (
    MARKET_ID,
    OPEN_VACANCIES,
    TIGHTNESS,
    UNEMPLOYED,
    UNEMPLOYMENT_RATE,
)
from workgauge.functions.periods import QUARTER
from workgauge.operators.frames import join_series
from workgauge.operators.regression import (
    fit_linear,
    fit_logistic,
    predict_linear,
    predict_probability,
)
from workgauge.operators.series import filter_valid_rates
from workgauge.sources.scratch import materialize, materialize_with_metrics
from workgauge.sources.sizes import estimate_partitions

# Changes beyond these thresholds are usually data errors and are treated as zero.
MAX_MONTHLY_CHANGE_PP = 2.0
MAX_QUARTERLY_CHANGE = 0.5


def forecast_rates(
    unemployment: DataFrame, cutoff: date, horizon: int = 6
) -> DataFrame:
    """Forecast unemployment rates for `horizon` months from `cutoff`, for markets with all 12 preceding months.

    An autoregressive model predicts each monthly change from the previous 11. The result also includes
    a naive baseline, which carries the last rate forward, and the published rate where available.
    """
    market_window = Window.partitionBy(MARKET_ID).orderBy("month")
    rate = F.col(UNEMPLOYMENT_RATE)
    month = F.col("month")
    change_cols = [f"move_{lag}" for lag in range(12)]
    history, metrics = materialize_with_metrics(
        filter_valid_rates(unemployment)
        .withColumn(
            "move",
            _zero_if_implausible(
                rate - F.lag(rate).over(market_window), MAX_MONTHLY_CHANGE_PP
            ),
        )
        .select(
            MARKET_ID,
            "period",
            rate,
            *[
                F.lag("move", lag).over(market_window).alias(name)
                for lag, name in enumerate(change_cols)
            ],
            (F.lag(month, 11).over(market_window) == month - 11).alias(
                "ends_full_year"
            ),
            (F.lag(month, 12).over(market_window) == month - 12).alias(
                "follows_full_year"
            ),
        ),
        months=F.count("*"),
    )
    weights = fit_linear(
        history.filter(F.col("follows_full_year") & (F.col("period") < cutoff)),
        change_cols[1:],
        change_cols[0],
    )

    # Each future change is a linear combination of observed changes; forecasts add their cumulative sum to the rate.
    step_weights = np.eye(len(weights))
    for _ in range(horizon):
        step_weights = np.vstack([weights @ step_weights[: len(weights)], step_weights])
    forecast_exprs = [
        rate + predict_linear(change_cols[:-1], coefs)
        for coefs in np.cumsum(step_weights[:horizon][::-1], axis=0)
    ]
    origins = history.filter(
        F.col("ends_full_year") & (F.col("period") == F.add_months(F.lit(cutoff), -1))
    )
    forecasts = origins.select(
        MARKET_ID,
        rate,
        F.posexplode(F.array(*forecast_exprs)).alias("step", "forecast"),
    ).select(
        MARKET_ID,
        F.add_months(F.lit(cutoff), "step").alias("period"),
        F.least(F.greatest("forecast", F.lit(0.0)), F.lit(100.0)).alias("forecast_pct"),
        rate.alias("naive_pct"),
    )
    actuals = history.filter(F.col("period") >= cutoff).select(
        MARKET_ID, "period", rate.alias("actual_pct")
    )
    return join_series(
        forecasts,
        actuals,
        how="left",
        partitions=estimate_partitions(metrics["months"]),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the naive baseline, per month and overall (null period)."""
    actual = F.col("actual_pct")
    return (
        forecasts.filter(actual.isNotNull())
        .rollup("period")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(F.abs(F.col("forecast_pct") - actual)).alias("model_error_pp"),
            F.avg(F.abs(F.col("naive_pct") - actual)).alias("naive_error_pp"),
        )
    )


def predict_tightening(
    vacancy_facts: DataFrame, cutoff: date, num_lags: int = 4
) -> DataFrame:
    """Return the one-quarter-ahead probability of tightening and the actual outcome for each quarter from `cutoff`.

    Uses logistic regression on the relative changes in vacancies and unemployed in the previous `num_lags` quarters.
    """
    market_window = Window.partitionBy(MARKET_ID).orderBy("quarter")

    def lag_quarters(column: str, quarters: int) -> Column:
        is_contiguous = (
            F.lag("quarter", quarters).over(market_window)
            == F.col("quarter") - quarters
        )
        return F.when(is_contiguous, F.lag(column, quarters).over(market_window))

    def scaled_change(column: str) -> Column:
        # Scale the features by 10 so that the regularization penalty has little effect.
        return (
            _zero_if_implausible(
                F.try_divide(column, lag_quarters(column, 1)) - 1, MAX_QUARTERLY_CHANGE
            )
            * 10
        )

    changes = {
        "vacancies_move": scaled_change(OPEN_VACANCIES),
        "unemployed_move": scaled_change(UNEMPLOYED),
    }
    features = {
        f"{name}_{lag}": F.zeroifnull(lag_quarters(name, lag))
        for name in changes
        for lag in range(1, num_lags + 1)
    }
    features["constant"] = F.lit(1.0)
    samples = materialize(
        vacancy_facts.filter(QUARTER.on_boundary("quarter_end"))
        .withColumn("quarter", QUARTER.ordinal("quarter_end"))
        .withColumns(
            {**changes, "tightened": F.col(TIGHTNESS) > lag_quarters(TIGHTNESS, 1)}
        )
        .select(
            MARKET_ID,
            "quarter_end",
            "tightened",
            *[expr.alias(name) for name, expr in features.items()],
        )
        .filter(F.isnotnull("tightened"))
    )
    coefficients = fit_logistic(
        samples.filter(F.col("quarter_end") < cutoff), list(features), "tightened"
    )
    probability = predict_probability(list(features), coefficients).alias("probability")
    return samples.filter(F.col("quarter_end") >= cutoff).select(
        MARKET_ID, "quarter_end", "tightened", probability
    )


def prediction_quality(predictions: DataFrame) -> DataFrame:
    """Return a single row with the ROC AUC, Brier score and accuracy of the predictions."""
    label = F.col("tightened")
    probability = F.col("probability")
    score_stats = predictions.groupBy(
        F.rint(probability * 10_000).alias("bin"), probability
    ).agg(
        F.count_if(label).alias("rose"),
        F.count_if(~label).alias("stayed"),
        F.sum(F.pow(probability - label.cast("int"), 2)).alias("squared_error"),
        F.count_if((probability > 0.5) == label).alias("right"),
    )
    # Ranks are exact, but only the totals of the 10,001 bins need a global sort.
    negatives_in_lower_bins = F.sum(F.sum("stayed")).over(
        Window.orderBy("bin")
    ) - F.sum("stayed")
    negatives_below_in_bin = (
        F.sum("stayed").over(Window.partitionBy("bin").orderBy(probability))
        - F.col("stayed") / 2
    )
    ranked = score_stats.join(
        score_stats.groupBy("bin").agg(negatives_in_lower_bins.alias("lower")), "bin"
    )
    ranked = ranked.withColumn("outranked", F.col("lower") + negatives_below_in_bin)
    num_samples = F.sum("rose") + F.sum("stayed")
    num_pairs = F.sum("rose").cast("double") * F.sum("stayed")
    return ranked.agg(
        F.zeroifnull(num_samples).alias("cases"),
        F.try_divide(F.sum(F.col("rose") * F.col("outranked")), num_pairs).alias(
            "area_under_roc"
        ),
        F.try_divide(F.sum("squared_error"), num_samples).alias("brier_score"),
        F.try_divide(F.sum("right"), num_samples).alias("accuracy"),
    )


def _zero_if_implausible(change: Column, max_change: float) -> Column:
    return F.when(F.abs(change) <= max_change, change).otherwise(0.0)
