"""Estimate the unemployment trend with the Hodrick-Prescott filter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID, UNEMPLOYMENT_RATE
from workgauge.functions.kernels import hodrick_prescott_trend
from workgauge.functions.periods import MONTH
from workgauge.operators.series import filter_valid_rates

# The conventional Hodrick-Prescott smoothing parameter (lambda) for monthly data.
MONTHLY_SMOOTHING = 14_400

_CELLS_PER_SOLVE = 2**21


def compute_unemployment_trend(
    unemployment: DataFrame, smoothing: float = MONTHLY_SMOOTHING, min_months: int = 24
) -> DataFrame:
    """Return each valid rate with its market's Hodrick-Prescott trend. Missing months are treated as gaps in time."""

    @F.arrow_udf("array<double>")
    def compute_trends(months: pa.Array, rates: pa.Array) -> pa.Array:
        counts = months.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(counts)])
        market_indices = np.repeat(np.arange(len(counts)), counts)
        month_indices = months.flatten().to_numpy()
        rate_values = rates.flatten().to_numpy()
        month_indices = month_indices - month_indices[offsets[:-1]][market_indices]
        series_lengths = month_indices[offsets[1:] - 1] + 1
        trend_values = np.empty(len(rate_values))
        pending_markets = np.argsort(-series_lengths)
        # Batch the longest series first, so one very long series does not force all others to be padded to its length.
        while len(pending_markets):
            max_length = series_lengths[pending_markets[0]]
            batch, pending_markets = np.split(
                pending_markets, [max(_CELLS_PER_SOLVE // max_length, 1)]
            )
            batch = np.sort(batch)
            batch_mask = np.isin(market_indices, batch)
            cell_indices = month_indices[batch_mask], np.searchsorted(
                batch, market_indices[batch_mask]
            )
            rate_matrix = np.full((max_length + 2, len(batch)), np.nan)
            rate_matrix[cell_indices] = rate_values[batch_mask]
            trend_values[batch_mask] = hodrick_prescott_trend(
                rate_matrix, series_lengths[batch], smoothing
            )[cell_indices]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), trend_values)

    histories = (
        filter_valid_rates(unemployment)
        .groupBy(MARKET_ID)
        .agg(
            F.sort_array(F.collect_list(F.struct("month", UNEMPLOYMENT_RATE))).alias(
                "history"
            )
        )
        .filter(F.size("history") >= max(min_months, 2))
    )
    history = F.col("history")
    return (
        histories.withColumn(
            "trend", compute_trends(history["month"], history[UNEMPLOYMENT_RATE])
        )
        .select(MARKET_ID, F.inline(F.arrays_zip("history", "trend")))
        .select(
            MARKET_ID,
            MONTH.date_of(history["month"]).alias("period"),
            history[UNEMPLOYMENT_RATE].alias(UNEMPLOYMENT_RATE),
            F.col("trend").alias("trend_pct"),
        )
    )
