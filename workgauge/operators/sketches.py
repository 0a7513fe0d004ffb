"""Approximate aggregates using fixed-size sketches, which merge map-side regardless of group size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID, REAL_WAGE_GROWTH, RETRIEVED_AT, Dataset
from workgauge.functions.periods import month_start, utc_date
from workgauge.operators.frames import union_with_label

# These give a percentile rank error of at most 0.1 percent and a standard error of 0.8 percent on distinct counts.
PERCENTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14


def estimate_real_wage_percentiles(
    wages_prices: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Estimate monthly percentiles of real wage growth across markets. Each percentile is an observed value."""
    estimates = F.percentile_approx(
        REAL_WAGE_GROWTH,
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    return (
        wages_prices.groupBy("period")
        .agg(
            F.count(REAL_WAGE_GROWTH).alias("markets"),
            *[
                estimates[index].alias(f"p{percentile}_pct")
                for index, percentile in enumerate(percentiles)
            ],
        )
        .filter(F.col("markets") > 0)
    )


def estimate_delivery_coverage(deliveries: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Estimate each dataset's distinct markets and observations, per retrieval month and cumulatively."""
    delivered_keys = union_with_label(
        {
            dataset.name: df.select(
                month_start(utc_date(RETRIEVED_AT)).alias("retrieval_month"),
                F.col(MARKET_ID).alias("markets"),
                F.xxhash64(MARKET_ID, dataset.date).alias("observations"),
            )
            for dataset, df in deliveries.items()
        },
        "dataset",
    )
    sketch_columns = ["markets", "observations"]
    monthly_sketches = delivered_keys.groupBy("dataset", "retrieval_month").agg(
        F.count("*").alias("row_count"),
        *[
            F.hll_sketch_agg(name, DISTINCT_SKETCH_BITS).alias(name)
            for name in sketch_columns
        ],
    )
    cumulative_window = Window.partitionBy("dataset").orderBy("retrieval_month")
    return monthly_sketches.select(
        "dataset",
        "retrieval_month",
        "row_count",
        *[F.hll_sketch_estimate(name).alias(name) for name in sketch_columns],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_columns
        ],
    )
