"""Selection and deduplication of deliveries.

A delivery is a snapshot of one market's published history at one retrieval time. Stored tables retain
every delivery, so a frequently polled market may account for a large share of all rows. To avoid skew,
those rows are never shuffled by market alone. Apart from duplicates, a delivery has at most one row per date,
so the results of `deduplicate_latest_delivery` and `SelectedDeliveries.thinned` are safe to shuffle by market.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import INFLATION, MARKET_ID, RETRIEVED_AT, WAGE_GROWTH
from workgauge.operators.frames import union_all
from workgauge.operators.skew import MAX_HOT_KEYS, find_hot_keys
from workgauge.sources import sizes
from workgauge.sources.scratch import materialize_with_metrics

FIRST_RETRIEVED = "first_retrieved_at_utc"

# A market or delivery with more stored rows than this is a hot key and is not sent to a single task.
BUSY_ROWS = 1_000_000


@dataclass(frozen=True)
class SelectedDeliveries:
    """The `rows` of one delivery per market (at most `row_count`, including duplicates) and any hot-market subset."""

    rows: DataFrame
    row_count: int
    of_busy_markets: DataFrame | None = None

    @cached_property
    def swollen(self) -> bool:
        """Whether duplicates make any market's delivery too large for a single task."""
        return (
            self.of_busy_markets is not None
            and not find_hot_keys(
                self.of_busy_markets, [MARKET_ID], BUSY_ROWS
            ).isEmpty()
        )

    def thinned(self, date: str = "period") -> DataFrame:
        """Return the rows, deduplicating only if a market is too large for one task. This usually avoids a shuffle."""
        return (
            self.rows.dropDuplicates([MARKET_ID, date]) if self.swollen else self.rows
        )

    def without_copies(
        self, date: str = "period", partitions: int | None = None
    ) -> DataFrame:
        """Deduplicate by market and date. Large inputs are repartitioned first so scan tasks need not buffer them."""
        partitions = partitions or sizes.estimate_partitions(self.row_count)
        df = (
            self.thinned(date).repartition(partitions, MARKET_ID)
            if partitions
            else self.rows
        )
        return df.dropDuplicates([MARKET_ID, date])


def get_latest_retrieval_times(deliveries: DataFrame) -> DataFrame:
    """Return each market's latest retrieval time and its total number of `stored_rows`."""
    return deliveries.groupBy(MARKET_ID).agg(
        F.max(RETRIEVED_AT).alias(RETRIEVED_AT), F.count("*").alias("stored_rows")
    )


def select_deliveries(
    deliveries: DataFrame, retrieval_times: DataFrame, size: str = "stored_rows"
) -> SelectedDeliveries:
    """Select the deliveries listed in `retrieval_times`, whose `size` column is an upper bound on their row counts.

    `retrieval_times` holds some or all rows of `get_latest_retrieval_times` and is materialized and counted first.
    If it is small, it is broadcast and the table is not shuffled. Otherwise only the hot markets' keys are
    broadcast, so their rows (many deliveries or many duplicates of one) bypass the shuffle, which is sized by the
    stored row count. Deliveries are append-only, so a lower bound on retrieval time lets each scan skip older files.
    """

    def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return df.join(keys_df, [MARKET_ID, RETRIEVED_AT], "left_semi").select(
            *deliveries.columns
        )

    def filter_since(micros: int) -> DataFrame:
        return deliveries.filter(
            F.col(RETRIEVED_AT) >= F.timestamp_micros(F.lit(micros))
        )

    is_hot = F.col("stored_rows") > BUSY_ROWS
    retrieved_micros = F.unix_micros(RETRIEVED_AT)
    retrieval_times, metrics = materialize_with_metrics(
        retrieval_times,
        markets=F.count("*"),
        row_count=F.coalesce(F.sum(size), F.lit(0)),
        stored_rows=F.coalesce(F.sum("stored_rows"), F.lit(0)),
        since=F.min(retrieved_micros),
        busy_since=F.min(F.when(is_hot, retrieved_micros)),
    )
    candidates = filter_since(metrics["since"] or 0)
    can_broadcast = metrics["markets"] <= sizes.MOST_BROADCAST_KEYS
    if can_broadcast:
        delivery_keys = F.broadcast(retrieval_times)
    else:
        # Spark pushes a semi join below any shuffle of its left side, so set the partition count on the right side.
        partitions = sizes.estimate_partitions(metrics["stored_rows"])
        delivery_keys = sizes.repartition_if_large(
            retrieval_times, partitions, MARKET_ID, RETRIEVED_AT
        ).hint("shuffle_hash")
    selected = filter_by_keys(candidates, delivery_keys)
    if metrics["busy_since"] is None:
        return SelectedDeliveries(selected, metrics["row_count"])
    hot_keys = F.broadcast(
        retrieval_times.filter(is_hot)
        .orderBy(F.desc("stored_rows"), MARKET_ID)
        .limit(MAX_HOT_KEYS)
    )
    hot_rows = filter_by_keys(filter_since(metrics["busy_since"]), hot_keys)
    if not can_broadcast:
        selected = hot_rows.union(
            filter_by_keys(
                candidates.join(hot_keys, MARKET_ID, "left_anti"), delivery_keys
            )
        )
    return SelectedDeliveries(selected, metrics["row_count"], hot_rows)


def select_latest_deliveries(deliveries: DataFrame) -> SelectedDeliveries:
    """Select each market's latest delivery."""
    delivery_sizes = deliveries.groupBy(MARKET_ID, RETRIEVED_AT).count()
    retrieval_times = delivery_sizes.groupBy(MARKET_ID).agg(
        F.max(RETRIEVED_AT).alias(RETRIEVED_AT),
        F.sum("count").alias("stored_rows"),
        F.max_by("count", RETRIEVED_AT).alias("latest_rows"),
    )
    return select_deliveries(deliveries, retrieval_times, "latest_rows")


def latest_rows(deliveries: DataFrame) -> DataFrame:
    """Return the rows of each market's latest delivery, including duplicates."""
    return select_latest_deliveries(deliveries).rows


def deduplicate_latest_delivery(
    deliveries: DataFrame, date: str = "period"
) -> DataFrame:
    """Return each market's latest delivery with one row per date, treating rows that share a date as duplicates."""
    return select_latest_deliveries(deliveries).without_copies(date)


def deduplicate_oversized_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate the deliveries that are too large for a single task, leaving the others unchanged."""
    join_keys = [MARKET_ID, RETRIEVED_AT]
    hot_keys = find_hot_keys(deliveries, join_keys, BUSY_ROWS)
    deduplicated = deliveries.join(hot_keys, join_keys, "left_semi").distinct()
    return (
        deliveries.join(hot_keys, join_keys, "left_anti")
        .union(deduplicated)
        .select(*deliveries.columns)
    )


def retrieved_before(deliveries: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the deliveries retrieved strictly before `cutoff`."""
    return deliveries.filter(F.col(RETRIEVED_AT) < F.lit(cutoff))


def retrieved_from(deliveries: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the deliveries retrieved at or after `cutoff`."""
    return deliveries.filter(F.col(RETRIEVED_AT) >= F.lit(cutoff))


def get_current_rows(deliveries: DataFrame, date: str = "period") -> DataFrame:
    """Return the latest row for each market and date, with the time that date was first retrieved.

    Unlike `deduplicate_latest_delivery`, this retains dates missing from a newer delivery. Previous results
    can be unioned with new deliveries and passed in again, in any order, with the same result.
    """
    value_cols = [
        name
        for name in deliveries.columns
        if name not in (MARKET_ID, date, FIRST_RETRIEVED)
    ]
    first_seen = (
        F.coalesce(FIRST_RETRIEVED, RETRIEVED_AT)
        if FIRST_RETRIEVED in deliveries.columns
        else RETRIEVED_AT
    )
    return (
        deliveries.groupBy(MARKET_ID, date)
        .agg(
            F.max_by(F.struct(*value_cols), RETRIEVED_AT).alias("standing"),
            F.min(first_seen).alias(FIRST_RETRIEVED),
        )
        .select(MARKET_ID, date, "standing.*", FIRST_RETRIEVED)
    )


def get_current_wages_and_prices(
    wages: DataFrame, cpi: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest wage growth and inflation per market and month, for batch or streaming inputs.

    Each source has its own provisional flag and retrieval time, prefixed with `wage_` or `cpi_`.
    All of a source's columns are null if it has no matching row.
    """
    group_keys = [MARKET_ID, "period", *also_by]
    source_dfs = []
    agg_exprs = []
    for prefix, df, rate_col in (("wage", wages, WAGE_GROWTH), ("cpi", cpi, INFLATION)):
        flag_col = f"{prefix}_is_provisional"
        time_col = f"{prefix}_{RETRIEVED_AT}"
        source_dfs.append(
            df.select(
                *group_keys,
                rate_col,
                F.col("is_provisional").alias(flag_col),
                F.col(RETRIEVED_AT).alias(time_col),
            )
        )
        agg_exprs += [
            F.max_by(rate_col, time_col).alias(rate_col),
            F.max_by(flag_col, time_col).alias(flag_col),
            F.max(time_col).alias(time_col),
        ]
    return union_all(source_dfs).groupBy(*group_keys).agg(*agg_exprs)
