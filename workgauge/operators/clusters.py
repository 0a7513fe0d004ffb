"""Deterministic k-means clustering of markets by their paths.

MLlib's k-means results depend on how the rows are partitioned. This implementation uses hash-based
initialization and fixed-point sums, so the same markets always produce the same clusters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID
from workgauge.functions.kernels import as_matrix, nearest_centroid, squared_distances
from workgauge.operators.paths import sample_vectors
from workgauge.sources.scratch import materialize

_SCHEMA = f"{MARKET_ID} bigint, cluster_id bigint, cluster_size bigint, squared_distance double"

_SEED = 7
_DRAWS, _PATHS_PER_DRAW = 2, 32
_NUM_INITS = 10
_FIXED_POINT_SCALE = 1e12


def cluster_paths(
    paths: DataFrame, num_clusters: int = 6, tolerance: float = 1e-3
) -> DataFrame:
    """Assign each market to a cluster, using the cluster's lowest market ID as its ID.

    Initialization follows k-means|| (Bahmani et al., 2012): markets are grouped around a few dozen
    candidate centroids, and those groups are clustered. Each later iteration reassigns all markets, until
    the relative gain in the explained sum of squares is at most `tolerance`. Convergence is guaranteed
    because that sum is bounded.
    """
    paths = materialize(paths)
    _, candidates = sample_vectors(paths, "path", _PATHS_PER_DRAW, _SEED)
    if not len(candidates):
        return paths.sparkSession.createDataFrame([], _SCHEMA)
    for round_index in range(_DRAWS):
        candidates = np.vstack(
            [candidates, *_sample_candidate_centroids(paths, candidates, round_index)]
        )

    group_means, sizes, _ = _compute_centroids(paths, candidates)
    means, explained_ss = (
        _init_centroids(group_means[sizes > 0], sizes[sizes > 0], num_clusters),
        0.0,
    )
    while True:
        centroids, prev_explained_ss = means, explained_ss
        means, sizes, cluster_ids = _compute_centroids(paths, centroids)
        explained_ss = sizes @ (means**2).sum(axis=1)
        if explained_ss <= prev_explained_ss * (1 + tolerance):
            break

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["path"])
            labels = nearest_centroid(points, centroids)
            yield pa.record_batch(
                {
                    MARKET_ID: batch[MARKET_ID],
                    "cluster_id": cluster_ids[labels],
                    "cluster_size": sizes[labels],
                    "squared_distance": ((points - means[labels]) ** 2).sum(axis=1),
                }
            )

    return paths.mapInArrow(assign_clusters, _SCHEMA)


def _sample_candidate_centroids(
    paths: DataFrame, candidates: np.ndarray, round_index: int
) -> list[list[float]]:
    """Sample market paths, weighted by their squared distance to the nearest existing candidate."""

    @F.arrow_udf("double")
    def min_squared_distance(vectors: pa.Array) -> pa.Array:
        return pa.array(squared_distances(as_matrix(vectors), candidates).min(axis=0))

    uniform = (
        F.shiftrightunsigned(F.xxhash64(MARKET_ID, F.lit(round_index)), 12) + 0.5
    ) / 2.0**52
    scored = paths.withColumn("speed", min_squared_distance("path") / -F.log(uniform))
    return [
        row.path
        for row in scored.orderBy(F.desc("speed"), MARKET_ID).take(_PATHS_PER_DRAW)
        if row.speed
    ]


def _init_centroids(
    group_means: np.ndarray, sizes: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means++ runs on `group_means`, weighted by `sizes`."""
    rng = np.random.default_rng(_SEED)

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return sizes * squared_distances(group_means, centroids).min(axis=0)

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(group_means, 1, p=sizes / sizes.sum())
        while (
            len(centroids) < num_clusters
            and (weights := compute_costs(centroids)).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(group_means, p=weights / weights.sum())]
            )
        best_cost = np.inf
        while (cost := compute_costs(centroids).sum()) < best_cost:
            labels, best_cost = nearest_centroid(group_means, centroids), cost
            masks = [labels == cluster for cluster in np.unique(labels)]
            centroids = np.array(
                [
                    np.average(group_means[mask], axis=0, weights=sizes[mask])
                    for mask in masks
                ]
            )
        return centroids

    return min(
        (run_kmeans() for _ in range(_NUM_INITS)),
        key=lambda centroids: compute_costs(centroids).sum(),
    )


def _compute_centroids(
    paths: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cluster's mean path, size and lowest market ID. Empty clusters keep their current centroid."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = batch[MARKET_ID].to_numpy(), as_matrix(batch["path"])
            labels, scaled = nearest_centroid(points, centroids), np.rint(
                points * _FIXED_POINT_SCALE
            ).astype(np.int64)
            masks = {cluster: labels == cluster for cluster in np.unique(labels)}
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "cluster": cluster,
                        "size": mask.sum(),
                        "name": ids[mask].min(),
                        "total": scaled[mask].sum(axis=0),
                    }
                    for cluster, mask in masks.items()
                ]
            )

    monthly_sums = [
        F.sum(F.col("total")[month].cast("decimal(28,0)"))
        for month in range(centroids.shape[1])
    ]
    partials = paths.mapInArrow(
        compute_partial_sums,
        "cluster bigint, size bigint, name bigint, total array<bigint>",
    )
    cluster_totals = (
        partials.groupBy("cluster")
        .agg(F.sum("size"), F.min("name"), *monthly_sums)
        .collect()
    )
    means = centroids.copy()
    sizes, cluster_ids = np.zeros((2, len(centroids)), dtype=np.int64)
    for cluster, size, min_market_id, *totals in cluster_totals:
        means[cluster] = np.array(totals, dtype=float) / _FIXED_POINT_SCALE / size
        sizes[cluster], cluster_ids[cluster] = size, min_market_id
    return means, sizes, cluster_ids
