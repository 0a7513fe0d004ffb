"""Choose join strategies and partition counts from row counts.

Spark estimates a table's size from its file sizes. Time series compress to a few bytes per row, so the estimate is
far too low for the rows themselves and far too high for anything with one row per market. Spark also coalesces
shuffle partitions by compressed size, which can put many millions of rows in one task. It does not coalesce when
the partition count is explicit.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# About 100 MB as a hash table.
MOST_BROADCAST_KEYS = 2_000_000
# About 250 MB for a task that groups its rows and sorts them for a few window functions.
ROWS_PER_TASK = 500_000


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Hint a join's right side: broadcast if `count`, its maximum row count, is small, otherwise sort-merge."""
    return F.broadcast(keys) if count <= MOST_BROADCAST_KEYS else keys.hint("merge")


def estimate_partitions(count: int) -> int | None:
    """Return a partition count that limits task size and uses all cores, or None if `count` rows fit in one task."""
    if count <= ROWS_PER_TASK:
        return None
    return max(
        math.ceil(count / ROWS_PER_TASK),
        SparkSession.active().sparkContext.defaultParallelism,
    )


def repartition_by_keys(
    rows: DataFrame, partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition `rows` by `keys`. If `partitions` is None, Spark chooses the partition count."""
    return (
        rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)
    )


def repartition_if_large(
    rows: DataFrame, partitions: int | None, *keys: str
) -> DataFrame:
    """Like `repartition_by_keys`, but return `rows` unchanged if `partitions` is None."""
    return rows.repartition(partitions, *keys) if partitions else rows
