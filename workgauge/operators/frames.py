"""Shared helpers for unioning, joining and deduplicating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID
from workgauge.sources.sizes import repartition_by_keys, repartition_if_large


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def join_series(
    left: DataFrame,
    right: DataFrame,
    date_col: str = "period",
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Join two time series on market and date.

    Uses a sort-merge join: both sides grow with the data and compress so well that Spark's file size estimate
    would lead it to broadcast millions of rows. Inputs partitioned only by market are reshuffled, so set
    `partitions` for large inputs.
    """
    left, right = (
        repartition_if_large(df, partitions, MARKET_ID, date_col)
        for df in (left, right)
    )
    return left.join(right.hint("merge"), [MARKET_ID, date_col], how)


def outer_align_series(*series: DataFrame, partitions: int | None = None) -> DataFrame:
    """Combine the series into one row per market and `period`, with nulls where a series has no row.

    A single shuffle deduplicates the rows and replaces the full outer joins. It partitions by market only, so
    downstream per-market windows and aggregations need no further shuffle. The series must not share any non-key
    columns that are used downstream.
    """
    keys = [MARKET_ID, "period"]
    unioned = union_all(series)
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in keys
    ]
    return (
        repartition_by_keys(unioned, partitions, MARKET_ID)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *order_cols: Column | str
) -> DataFrame:
    """Return the latest row per key by `order_cols`. Spark reduces to one row per key before the shuffle."""
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )
