"""Find each market's peers by approximate nearest neighbour search, avoiding an all-pairs comparison.

The search uses a random projection forest. Each tree partitions the markets into fixed-size cells of similar
paths. Each shuffle splits every cell into a few hundred, so a billion markets need three shuffles. A task then
splits its cell into leaves of a few hundred markets and compares markets only within a leaf.

The search can miss a true nearest neighbour. How often depends on the data, so the job computes exact
results for a sample of markets and adds trees until the forest reaches the target accuracy on that sample.
"""

import math
from collections.abc import Iterator
from itertools import count, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID
from workgauge.errors import NotConverged
from workgauge.functions.kernels import (
    as_matrix,
    approximate_nearest_neighbours,
    build_projection_tree,
    assign_leaves,
)
from workgauge.operators.frames import union_all
from workgauge.operators.paths import sample_vectors
from workgauge.sources.scratch import materialize, materialize_with_metrics

PEER = "peer_market_id"

_INITIAL_TREES = 4
_NUM_PROBES = 400
# Final cells hold one to two times `_CELL_SIZE` markets. Splits are fitted on `_SAMPLE_PER_CELL` paths per cell.
_CELL_SIZE = 4096
_SAMPLE_PER_CELL = 16
# One shuffle splits a cell into about `_FAN_OUT` cells. A task processes about `_SLICE_SIZE` markets at a time.
_FAN_OUT = 256
_SLICE_SIZE = 65_536
_LEAF_SIZE = 256
_TREES_PER_CELL = 2


def find_nearest_peers(
    paths: DataFrame, k: int = 5, tolerance: float = 0.01, min_accuracy: float = 0.95
) -> DataFrame:
    """For each market, find the `k` other markets whose standardised paths are most correlated with its own.

    Correlations are exact. For the probe markets, at least a fraction `min_accuracy` of them is within `tolerance`
    of the true best at the same rank. Raises `NotConverged` if doubling the number of trees gives no improvement.
    """
    paths, metrics = materialize_with_metrics(paths, markets=F.count("*"))
    k = min(k, metrics["markets"] - 1)
    if k < 1:
        schema = (
            f"{MARKET_ID} bigint, peer_rank bigint, {PEER} bigint, correlation double"
        )
        return paths.sparkSession.createDataFrame([], schema)

    ground_truth = _probe_exact_correlations(paths, k)
    prev_results = []
    tree_ids = range(_INITIAL_TREES)
    prev_score = -math.inf
    while True:
        top_k = materialize(
            _rank_candidates(
                union_all(
                    [
                        _search_cells(paths, metrics["markets"], k, tree_ids),
                        *prev_results,
                    ]
                ),
                k,
            )
        )
        probe_rows = top_k.filter(F.col(MARKET_ID).isin(list(ground_truth))).collect()
        hits = [
            row.correlation
            >= ground_truth[row[MARKET_ID]][row.peer_rank - 1] - tolerance
            for row in probe_rows
        ]
        if np.mean(hits) >= min_accuracy:
            return top_k
        score = math.fsum(row.correlation for row in probe_rows)
        if score <= prev_score + 1e-9:
            raise NotConverged(
                f"{tree_ids.stop} trees find no better peers than {tree_ids.start}"
            )
        prev_results = [top_k]
        tree_ids = range(tree_ids.stop, 2 * tree_ids.stop)
        prev_score = score


def _probe_exact_correlations(paths: DataFrame, k: int) -> dict[int, list[float]]:
    """Compute the exact top `k` peer correlations for a sample of probe markets, in one pass over all paths."""
    probe_ids, probe_vectors = sample_vectors(paths, "path", _NUM_PROBES, seed=-1)

    def compute_top_correlations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_scores = np.empty((len(probe_ids), 0))
        for batch in batches:
            scores = probe_vectors @ as_matrix(batch["path"]).T / probe_vectors.shape[1]
            top_scores = np.sort(np.hstack([top_scores, scores]), axis=1)[:, -k - 1 :]
        yield pa.record_batch(
            {
                MARKET_ID: np.repeat(probe_ids, top_scores.shape[1]),
                "correlation": top_scores.ravel(),
            }
        )

    rank = F.row_number().over(
        Window.partitionBy(MARKET_ID).orderBy(F.desc("correlation"))
    )
    ranked = paths.mapInArrow(
        compute_top_correlations, f"{MARKET_ID} bigint, correlation double"
    ).withColumn("place", rank)
    # Skip rank 1, which is the market's correlation with itself.
    peers_by_market = ranked.filter(F.col("place").between(2, k + 1)).groupBy(MARKET_ID)
    return dict(
        peers_by_market.agg(
            F.sort_array(F.collect_list("correlation"), asc=False)
        ).collect()
    )


def partition_into_cells(
    paths: DataFrame, markets: int, tree_ids: range, fewest: int = 2
) -> DataFrame:
    """Assign each of the `markets` paths to one `cell` per `tree`. No split produces a cell smaller than `fewest`."""
    root = F.lit(0).cast("long").alias("cell")
    cells = paths.select(
        MARKET_ID, "path", F.explode(F.lit(list(tree_ids))).alias("tree"), root
    )
    sizes = list(
        takewhile(
            lambda size: 2 * size <= markets,
            (_CELL_SIZE * _FAN_OUT**level for level in count()),
        )
    )
    for before, after in pairwise([markets, *reversed(sizes)]):
        cells = _split_cells(
            materialize(cells), before, after, max(_SAMPLE_PER_CELL, fewest)
        )
    return cells


def _split_cells(
    cells: DataFrame, before: int, after: int, sample_per_cell: int
) -> DataFrame:
    """Split cells of about `before` markets into cells of about `after` markets.

    Each cell is hash-partitioned into slices. Every slice gets the same sample, so all compute the same splits.
    """

    def split_slice(key: tuple, members: pa.Table, sample: pa.Table) -> pa.Table:
        tree_id, cell_id, _ = (part.as_py() for part in key)
        leaf_ids = np.zeros(members.num_rows, np.int64)
        if members.num_rows and (
            depth := int(math.log2(max(sample.num_rows / sample_per_cell, 1)))
        ):
            rng = np.random.default_rng([tree_id, abs(cell_id)])
            hyperplanes, _ = build_projection_tree(
                as_matrix(sample.sort_by(MARKET_ID)["location"]), depth, rng
            )
            leaf_ids = assign_leaves(as_matrix(members["location"]), hyperplanes)
        return members.select([MARKET_ID, "path", "tree", "cell"]).append_column(
            "piece", pa.array(leaf_ids)
        )

    def group_by_slice(df: DataFrame, slice_id: Column) -> GroupedData:
        # Add jitter so that splits can separate identical paths, which would otherwise skew one cell.
        jittered = F.transform(
            "path",
            lambda value, month: value + F.xxhash64(MARKET_ID, month) / 2.0**63 * 1e-4,
        )
        return (
            df.withColumn("location", jittered)
            .withColumn("slice", slice_id)
            .groupBy("tree", "cell", "slice")
        )

    num_slices = math.ceil(before / _SLICE_SIZE)
    is_sampled = (
        F.xxhash64(MARKET_ID, "tree", "cell") % max(after // sample_per_cell, 1) == 0
    )
    members = group_by_slice(cells, F.pmod(F.hash(MARKET_ID), F.lit(num_slices)))
    samples = group_by_slice(
        cells.toDF(*cells.columns).filter(is_sampled),
        F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1))),
    )
    return (
        members.cogroup(samples)
        .applyInArrow(
            split_slice,
            f"{MARKET_ID} bigint, path array<double>, tree int, cell bigint, piece bigint",
        )
        .select(MARKET_ID, "path", "tree", F.xxhash64("cell", "piece").alias("cell"))
    )


def _search_cells(paths: DataFrame, markets: int, k: int, tree_ids: range) -> DataFrame:
    """Find each market's top `k` candidate peers within its cell of each tree."""

    def search_cell(key: tuple, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by(MARKET_ID)
        ids = cell[MARKET_ID].to_numpy()
        points = as_matrix(cell["path"])
        rng = np.random.default_rng([abs(part.as_py()) for part in key])
        indices, scores = approximate_nearest_neighbours(
            points, k, _LEAF_SIZE, _TREES_PER_CELL, rng
        )
        correlations = (scores / points.shape[1]).clip(-1, 1).ravel()
        return pa.table(
            {
                MARKET_ID: np.repeat(ids, k),
                PEER: ids[indices].ravel(),
                "correlation": correlations,
            }
        )

    return (
        partition_into_cells(paths, markets, tree_ids, fewest=k + 1)
        .groupBy("tree", "cell")
        .applyInArrow(
            search_cell, f"{MARKET_ID} bigint, {PEER} bigint, correlation double"
        )
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(MARKET_ID).orderBy(F.desc("correlation"), PEER)
    )
    return (
        candidates.repartition(MARKET_ID)
        .groupBy(MARKET_ID, PEER)
        .agg(F.max("correlation").alias("correlation"))
        .select(MARKET_ID, rank.cast("long").alias("peer_rank"), PEER, "correlation")
        .filter(F.col("peer_rank") <= k)
    )
