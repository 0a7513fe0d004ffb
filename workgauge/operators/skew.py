"""Mitigate data skew by balancing rows across tasks, especially when a hot key holds a large share of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workgauge.datasets import RETRIEVED_AT
from workgauge.functions.periods import utc_hour
from workgauge.sources.sizes import repartition_if_large

# Any key outside the top MAX_HOT_KEYS by frequency holds less than 0.1 percent of the rows.
MAX_HOT_KEYS = 1000
MAX_SALT_BUCKETS = 4096


def find_hot_keys(df: DataFrame, keys: Sequence[str], rows_per_slice: int) -> DataFrame:
    """Return the keys with more than `rows_per_slice` rows, with their salt bucket count in `_slices`.

    The result has at most `MAX_HOT_KEYS` rows, so it is safe to broadcast.
    """
    hot_key_counts = df.groupBy(*keys).count().filter(F.col("count") > rows_per_slice)
    bucket_count = F.least(
        F.ceil(F.col("count") / rows_per_slice), F.lit(MAX_SALT_BUCKETS)
    ).alias("_slices")
    return F.broadcast(
        hot_key_counts.orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, bucket_count)
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    hot: DataFrame,
    spread_by: str,
    partitions: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the `hot` keys of `skewed_df` to spread them over several tasks.

    Hot-key rows are assigned to salt buckets by hashing `spread_by`, and matching rows in `lookup_df` are
    replicated to every bucket. Other keys are joined as usual, and the result equals that of an unsalted join.
    If `partitions` is set, both sides are shuffled into that many partitions for a sort-merge join.
    """
    salted = _with_salt_bucket_count(skewed_df, hot).withColumn(
        "_slice", F.pmod(F.xxhash64(spread_by), F.col("_slices"))
    )
    replicated = _with_salt_bucket_count(lookup_df, hot).withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    )
    join_keys = [*on, "_slice"]
    left, right = (
        repartition_if_large(df.drop("_slices"), partitions, *join_keys)
        for df in (salted, replicated)
    )
    return left.join(right.hint("merge") if partitions else right, join_keys, how).drop(
        "_slice"
    )


def with_adjacent_rows(
    deliveries: DataFrame, keys: Sequence[str], value_columns: Sequence[str] = ()
) -> DataFrame:
    """Add `previous` and `next` structs with the retrieval time and `value_columns` of the adjacent rows per key.

    Retrieval times must be unique within a key. To limit skew, lag and lead are computed within each hour,
    and only each hour's first and last rows are shuffled to one task to find their neighbours in other hours.
    """
    row_struct = F.struct(RETRIEVED_AT, *value_columns)
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(RETRIEVED_AT)
    boundary_window = Window.partitionBy(*keys, "_inner_hour").orderBy(RETRIEVED_AT)
    return (
        deliveries.withColumn("_hour", utc_hour(RETRIEVED_AT))
        .withColumns(
            {
                "previous": F.lag(row_struct).over(hour_window),
                "next": F.lead(row_struct).over(hour_window),
            }
        )
        .withColumn(
            "_inner_hour",
            F.when(F.isnotnull("previous") & F.isnotnull("next"), F.col("_hour")),
        )
        .withColumns(
            {
                "previous": F.coalesce(
                    "previous", F.lag(row_struct).over(boundary_window)
                ),
                "next": F.coalesce("next", F.lead(row_struct).over(boundary_window)),
            }
        )
        .drop("_hour", "_inner_hour")
    )


def _with_salt_bucket_count(df: DataFrame, hot: DataFrame) -> DataFrame:
    keys = [name for name in hot.columns if name != "_slices"]
    hot_key_lookup = hot.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
    return df.join(hot_key_lookup, join_condition, "left").select(
        *df.columns, F.coalesce("_slices", F.lit(1)).alias("_slices")
    )
