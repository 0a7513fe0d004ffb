"""Best-fit bin packing of token chunks into fixed-capacity sequences, in bulk-synchronous steps.

Each step orders the unplaced chunks and the gaps (free space in open sequences) together by descending size and
scans them. Conceptually, each gap is pushed onto a stack and each chunk pops the top one, which is the smallest free
gap it fits. The stack is never built. Its height at any row is a prefix sum, and a chunk takes the gap that last
raised the stack to that height, so chunks competing for equal-sized gaps are assigned different ones by rank. Each
gap then shrinks by the size of its assigned chunks, and the next step begins.

Rows are grouped into ranges by size and type (chunk or gap), and each range is sharded so that common lengths don't
cause skew. Only the row count of each is collected to the driver. Every step is materialized.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workgauge.errors import InvalidInput
from workgauge.llm.joins import materialize_and_count
from workgauge.llm.tokens import SEQUENCE_LENGTH
from workgauge.operators.frames import union_all
from workgauge.sources.scratch import materialize

_FEWEST_SHARDS = 64
_MOST_SHARDS = 1024
_ROWS_PER_SHARD = 1_000_000
_RANGE_KEYS = ["size", "is_gap", "shard"]


def pack_sequences(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    id_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `chunks`, based on its `length` in tokens.

    Chunks in a sequence are contiguous from offset 0. Ties between equal lengths are broken by a hash of `id_columns`,
    so which chunks share a sequence does not depend on partitioning. Sequence ids are arbitrary labels. Duplicate
    rows are placed separately, other columns are preserved, and empty input gives an empty result. Raises
    `InvalidInput` if a length is null or not between 1 and `capacity`.
    """
    staged, count = materialize_and_count(
        chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.coalesce("length", F.lit(0)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("key"),
            F.xxhash64(*id_columns).alias("tie"),
        )
    )
    num_shards = min(max(count // _ROWS_PER_SHARD, _FEWEST_SHARDS), _MOST_SHARDS)
    size, key = F.col("size"), F.col("key")
    # Chunks longer than half the capacity cannot fit together, so each opens its own sequence up front. These
    # sequences get the even ids.
    is_long = size.between(capacity // 2 + 1, capacity)
    initial_gaps = staged.where(is_long & (size < capacity)).select(
        capacity - size, F.lit(True), 2 * key, "tie"
    )
    state = (
        staged.where(~is_long)
        .select(size, F.lit(False).alias("is_gap"), key, "tie")
        .union(initial_gaps)
    )
    placements, num_opened = [], 0
    while not (ranges := _count_ranges(state, num_shards, capacity)).empty:
        new_ids = range(
            num_opened, num_opened + _count_sequences_to_open(ranges, capacity)
        )
        state, ranges = _open_sequences(state, ranges, new_ids, num_shards, capacity)
        step = materialize(
            _apply_placements(
                _match_chunks_to_gaps(state, _with_stack_heights(ranges), num_shards),
                capacity,
            )
        )
        placements.append(
            step.where(F.isnotnull("sequence_id")).select(
                "key", "sequence_id", "offset"
            )
        )
        state = step.where(F.isnull("sequence_id")).select(
            "size", "is_gap", "key", "tie"
        )
        num_opened = new_ids.stop

    long_chunks = staged.where(is_long).select(
        "row", (2 * key).alias("sequence_id"), F.lit(0).alias("offset")
    )
    short_chunks = (
        [staged.where(~is_long).join(union_all(placements), "key")]
        if placements
        else []
    )
    return union_all([long_chunks, *short_chunks]).select(
        "row.*", "sequence_id", F.col("offset").cast("long")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks to one row per `sequence_id`, with `ids`, `doc_ids` and `lengths` in offset order."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["length"].alias("lengths"),
    )


def _with_shard(state: DataFrame, num_shards: int) -> DataFrame:
    return state.withColumn("shard", F.pmod("tie", F.lit(num_shards)))


def _count_ranges(state: DataFrame, num_shards: int, capacity: int) -> pd.DataFrame:
    """Count rows per range (at most 2 * `capacity` * `num_shards` ranges), excluding gaps too small for any chunk."""
    ranges = (
        _with_shard(state, num_shards)
        .groupBy(*_RANGE_KEYS)
        .count()
        .toArrow()
        .to_pandas()
    )
    if not ranges["size"].between(1, capacity).all():
        raise InvalidInput(f"every length must be from 1 to {capacity}")
    return ranges[ranges["size"] >= ranges["size"][~ranges["is_gap"]].min()]


def _count_sequences_to_open(ranges: pd.DataFrame, capacity: int) -> int:
    """Return a lower bound on the number of new sequences needed for the unplaced chunks.

    The longest chunks fit `per_sequence` to a sequence, and those without a gap need new sequences. So do all tokens
    that exceed the free space in gaps large enough for them. This second bound applies only once no chunk exceeds a
    third of the capacity, because until then shorter chunks are better saved to fill the gaps left by long ones.
    """
    sizes = np.arange(capacity + 1)
    chunk_counts, gap_counts = (
        np.bincount(
            ranges["size"], ranges["count"] * (ranges["is_gap"] == is_gap), capacity + 1
        ).astype(np.int64)
        for is_gap in (False, True)
    )
    max_length = np.flatnonzero(chunk_counts)[-1]
    per_sequence = capacity // max_length
    num_unmatched = np.cumsum(
        (chunk_counts - gap_counts * np.maximum(sizes // max_length, 1))[
            : capacity // (per_sequence + 1) : -1
        ]
    ).max()
    overflow_tokens = (
        np.cumsum(((chunk_counts - gap_counts) * sizes)[::-1]).max()
        if per_sequence >= 3
        else 0
    )
    return int(
        max(-(-num_unmatched // per_sequence), -(-overflow_tokens // capacity), 0)
    )


def _open_sequences(
    state: DataFrame, ranges: pd.DataFrame, ids: range, num_shards: int, capacity: int
) -> tuple[DataFrame, pd.DataFrame]:
    """Add empty sequences with odd ids to `state` as full-capacity gaps, and add their counts to `ranges`."""
    ids_df = state.sparkSession.range(ids.start, ids.stop)
    gaps = ids_df.select(F.lit(capacity), F.lit(True), 2 * F.col("id") + 1, "id")
    counts = [
        (capacity, True, first_id % num_shards, len(ids[i::num_shards]))
        for i, first_id in enumerate(ids[:num_shards])
    ]
    new_ranges = pd.DataFrame(counts, columns=ranges.columns).astype(ranges.dtypes)
    return state.union(gaps), pd.concat([ranges, new_ranges], ignore_index=True)


def _with_stack_heights(ranges: pd.DataFrame) -> pd.DataFrame:
    """Add the stack `height` at the start of each range, and the number of chunk slots per row (`seats`).

    A gap that fits the longest chunk several times is pushed once per slot, so short chunks don't each need their
    own step. Slots per gap are capped once there are enough for all chunks.
    """
    ranges = ranges.sort_values(_RANGE_KEYS, ascending=False)
    size = ranges["size"]
    is_gap = ranges["is_gap"]
    count = ranges["count"]
    max_slots, limit = size // size[~is_gap].max(), 1
    while (
        limit < max_slots.max()
        and (max_slots.clip(upper=limit) * count)[is_gap].sum() < count[~is_gap].sum()
    ):
        limit *= 2
    slots = max_slots.clip(1, limit)
    height_delta = (slots * count).where(is_gap, -count)
    return ranges[_RANGE_KEYS].assign(
        seats=slots, height=height_delta.cumsum() - height_delta
    )


def _match_chunks_to_gaps(
    state: DataFrame, heights: pd.DataFrame, num_shards: int
) -> DataFrame:
    """Add a `gap` column with each chunk's best-fit gap, or null if none is left. Gap rows reference themselves."""
    heights_df = state.sparkSession.createDataFrame(
        pa.Table.from_pandas(heights, preserve_index=False)
    )
    is_gap, rank = F.col("is_gap"), F.col("rank")
    level = F.col("height") + F.when(
        is_gap, rank * F.col("seats") + F.col("seat")
    ).otherwise(-rank)
    # A range crosses each level at most once, so a window partition has at most 2 * capacity rows.
    level_window = Window.partitionBy("level").orderBy(F.desc("size"), F.desc("is_gap"))
    candidate_gap = F.when(is_gap, F.struct("key", "size"))
    return (
        _with_shard(state, num_shards)
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*_RANGE_KEYS).orderBy("tie", "key"))
            - 1,
        )
        .join(F.broadcast(heights_df), _RANGE_KEYS)
        .withColumn("seat", F.explode(F.sequence(F.lit(1), "seats")))
        .withColumn("level", level)
        .withColumn(
            "gap", F.coalesce(candidate_gap, F.lag(candidate_gap).over(level_window))
        )
        .where(F.col("seat") == 1)
        .select("size", "is_gap", "key", "tie", "gap")
    )


def _apply_placements(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign `sequence_id` and `offset` to matched chunks, shrink the gaps, and drop the gaps of full sequences."""
    is_gap = F.col("is_gap")
    size = F.col("size")
    gap = F.col("gap")
    gap_window = Window.partitionBy(
        gap.isNull(), F.coalesce(gap["key"], "key")
    ).orderBy(is_gap, -size, "tie", "key")
    preceding_tokens = (
        F.sum(size).over(
            gap_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - size
    )
    return (
        matched.withColumn("room", gap["size"] - preceding_tokens)
        .select(
            F.when(is_gap, F.col("room")).otherwise(size).alias("size"),
            "is_gap",
            "key",
            "tie",
            F.when(~is_gap, gap["key"]).alias("sequence_id"),
            (capacity - F.col("room")).alias("offset"),
        )
        .where(size > 0)
    )
