"""Near-duplicate detection: bucket SimHash fingerprints by Golay key, verify Hamming distances and group matches."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.errors import InvalidInput
from workgauge.llm import golay
from workgauge.llm.batches import map_texts, concat_ranges, run_starts
from workgauge.llm.components import connected_components
from workgauge.llm.joins import (
    salted_left_join,
    filter_by_list,
    materialize_and_count,
    text_hash,
)
from workgauge.llm.words import LOWER_CASE, Words
from workgauge.operators.frames import get_latest_per_key
from workgauge.sources.scratch import materialize
from workgauge.sources.sizes import broadcast_if_small

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 32_768
# At this document count, narrow keys would produce about 20,000 false-positive candidates per fingerprint.
WIDE_KEYS_FROM = 2_000_000_000

_SEED = 42
_SAMPLED_PER_BLOCK = 256


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_leader` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives. `component_id` is
    the minimum `doc_id` in the connected component, and that document is the group's leader. Fingerprints are
    deduplicated first, so exact duplicates add no search cost. At `WIDE_KEYS_FROM` documents or more, the search
    uses more keys with smaller buckets, which produces the same groups.

    Null texts and texts without words have fingerprint zero and are grouped like any other. Null IDs sort last.
    Ties on ID are broken by `text_hash`, and duplicate rows get identical results. Empty input produces an empty
    result.
    """
    fingerprinted = docs.select(
        "doc_id", text_hash(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints, row_count = materialize_and_count(fingerprinted)
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = connected_components(
        find_near_duplicate_edges(
            nodes, max_distance, wide_keys=row_count >= WIDE_KEYS_FROM
        )
    )
    members = materialize(
        nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    leaders = members.groupBy("root").agg(F.min("first").alias("leader"))
    assigned = salted_left_join(
        members, leaders, ["root"], spread_by="fingerprint", rows=row_count
    ).select("fingerprint", "leader")
    leader_lookup = nodes.join(assigned, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )

    return salted_left_join(
        fingerprints, leader_lookup, ["fingerprint"], spread_by="doc_id", rows=row_count
    ).select(
        *fingerprints.columns,
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == sort_key).alias("is_leader"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one unchanged row, the leader, for each of its `near_duplicate_groups`.

    If several rows share the leader's ID and text, keep the one whose JSON representation sorts last.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = groups.groupBy("doc_id", "text_hash", "is_leader").count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("is_leader") | (F.col("count") > 1))
    )
    unique_docs = filter_by_list(
        docs, duplicate_keys.select("doc_id", "text_hash"), "left_anti"
    )
    duplicate_leader_keys = duplicate_keys.filter("is_leader").select(
        "doc_id", "text_hash"
    )
    if duplicate_leader_keys.isEmpty():
        return unique_docs
    duplicate_leaders = filter_by_list(docs, duplicate_leader_keys, "left_semi")
    keyed = duplicate_leaders.select("doc_id", text_hash(), F.struct("*").alias("row"))
    return unique_docs.union(
        get_latest_per_key(keyed, ["doc_id", "text_hash"], F.to_json("row")).select(
            "row.*"
        )
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of `text` as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Each shingle is `shingle_words`
    consecutive words, ASCII-lowercased and joined by spaces. A shorter text forms a single shingle.
    """
    return map_texts(
        text,
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )


def find_near_duplicate_edges(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    wide_keys: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return verified edges (`a`, `b`) that transitively connect all distinct fingerprints within `max_distance`.

    Fingerprints are bucketed by key. Each bucket yields a spanning forest, so it has fewer edges than rows. Skewed
    buckets with more than about `block_rows` rows are split into blocks, and each pair of blocks gets its own
    bucket. Bucket sizes are estimated from a sample, which can affect performance but never the result.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise InvalidInput(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    add_keys = partial(
        _add_bucket_keys, tables=golay.key_tables(max_distance, wide_keys)
    )

    def explode_keys(df: DataFrame) -> DataFrame:
        return df.select("fingerprint").mapInArrow(
            add_keys, "key long, fingerprint long"
        )

    sample_step = max(block_rows // _SAMPLED_PER_BLOCK, 1)
    sizes = (
        explode_keys(nodes.filter(F.xxhash64("fingerprint") % sample_step == 0))
        .groupBy("key")
        .count()
    )
    n_blocks = F.ceil(F.col("count") * sample_step / block_rows).alias("blocks")
    skewed_keys = broadcast_if_small(
        *materialize_and_count(
            sizes.select("key", n_blocks).filter(F.col("blocks") > 1)
        )
    )

    # Each fingerprint explodes into dozens of rows, so repartition first while the table is still small.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    other_block = F.col("other_block")
    block_pair_key = F.xxhash64(
        "key", F.least(block, other_block), F.greatest(block, other_block)
    )
    return (
        explode_keys(nodes.repartition(n_partitions, "fingerprint"))
        .join(skewed_keys, "key", "left")
        .withColumn(
            "other_block", F.explode_outer(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .select(
            F.when(F.isnull("blocks"), F.col("key"))
            .otherwise(block_pair_key)
            .alias("bucket"),
            "fingerprint",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(
            partial(_link_within_buckets, max_distance=max_distance), "a long, b long"
        )
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts, LOWER_CASE)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    ends = words.offsets[starts + np.minimum(words.counts, shingle_words)[text_idx]] - 1
    shingles = map(
        words.data.tobytes().__getitem__,
        map(slice, memoryview(words.offsets[starts]), memoryview(ends)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    # Building a histogram for each of the eight bytes is much cheaper than counting 64 bits individually.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(256 * text_idx + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _add_bucket_keys(
    batches: Iterator[pa.RecordBatch], tables: Sequence[golay.KeyTable]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_idx, keys = golay.fuzzy_keys(fingerprints, tables)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_idx]})


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges per bucket of a sorted partition. Each batch's last bucket is buffered, as it may be incomplete."""
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        buckets = np.append(buckets, batch["bucket"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _spanning_forest_edges(
            buckets[:last_bucket_start], fingerprints[:last_bucket_start], max_distance
        )
        buckets = buckets[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _spanning_forest_edges(buckets, fingerprints, max_distance)


def _spanning_forest_edges(
    buckets: np.ndarray, prints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest for all buckets at once, linking each fingerprint only to the one that discovers it.

    Each iteration removes one pivot per bucket, preferring a visited node, and compares it with the remaining nodes.
    A bucket is finished once all its nodes are visited, which takes few iterations for dense near-duplicate clusters.
    """
    edges = [np.empty((2, 0), np.int64)]
    visited = np.zeros(len(prints), bool)
    while count := len(prints):
        bucket_starts = run_starts(buckets)
        bucket_sizes = np.diff(bucket_starts, append=count)
        pivot_idx = (
            np.minimum.reduceat(np.arange(count) - count * visited, bucket_starts)
            % count
        )
        visited[pivot_idx] = True
        pivots = np.repeat(prints[pivot_idx], bucket_sizes)
        discovered = (
            np.bitwise_count((prints ^ pivots).view(np.uint64)) <= max_distance
        ) & ~visited
        edges.append(np.stack([prints[discovered], pivots[discovered]]))
        visited |= discovered
        active = np.repeat(
            ~np.logical_and.reduceat(visited, bucket_starts), bucket_sizes
        )
        active[pivot_idx] = False
        buckets = buckets[active]
        prints = prints[active]
        visited = visited[active]
    return pa.record_batch(list(np.hstack(edges)), names=["a", "b"])
