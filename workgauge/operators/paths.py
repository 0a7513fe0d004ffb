"""Represent each market's unemployment time series as a standardised vector for comparing markets."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID, UNEMPLOYMENT_RATE
from workgauge.operators.series import filter_valid_rates


def build_standardised_paths(
    unemployment: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Standardise the rates in the date range into a `path` of z-scores, dropping incomplete or constant series.

    The mean element-wise product of two such paths is the Pearson correlation of their rates.
    """
    num_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    rates = F.sort_array(F.collect_list(F.struct("month", UNEMPLOYMENT_RATE)))[
        UNEMPLOYMENT_RATE
    ]
    return (
        filter_valid_rates(unemployment)
        .filter(F.col("period").between(start_date, end_date))
        .groupBy(MARKET_ID)
        .agg(rates.alias("rates"))
        .filter(
            (F.size("rates") == num_months)
            & (F.array_min("rates") < F.array_max("rates"))
        )
        .withColumn(
            "mean",
            F.aggregate("rates", F.lit(0.0), lambda acc, rate: acc + rate) / num_months,
        )
        .withColumn("centred", F.transform("rates", lambda rate: rate - F.col("mean")))
        .withColumn(
            "variance",
            F.aggregate("centred", F.lit(0.0), lambda acc, x: acc + x * x) / num_months,
        )
        .select(
            MARKET_ID,
            F.transform("centred", lambda x: x / F.sqrt("variance")).alias("path"),
        )
    )


def sample_vectors(
    paths: DataFrame, column: str, size: int, seed: int
) -> tuple[list[int], np.ndarray]:
    """Return a deterministic, hash-based sample of at most `size` market IDs and their vectors."""
    rows = (
        paths.orderBy(F.xxhash64(MARKET_ID, F.lit(seed)), MARKET_ID)
        .select(MARKET_ID, column)
        .take(size)
    )
    return [market_id for market_id, _ in rows], np.array(
        [vector for _, vector in rows]
    )
