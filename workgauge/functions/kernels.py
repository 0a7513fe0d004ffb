"""NumPy kernels that run inside Spark tasks on already partitioned rows."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with one row per centroid and one column per point."""
    return np.array([((points - centroid) ** 2).sum(axis=1) for centroid in centroids])


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    return squared_distances(points, centroids).argmin(axis=0)


def hodrick_prescott_trend(
    series: np.ndarray, lengths: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute the Hodrick-Prescott trend of each column of `series`, where NaN marks a missing month.

    Each column has `lengths` months and at least two rows of padding. The normal equations are pentadiagonal,
    so one pass of forward elimination and one of back substitution solve all columns at once.
    """
    month_index = np.arange(len(series))[:, None]
    is_observed = ~np.isnan(series)
    means = np.nanmean(series, axis=0)
    superdiag2 = (month_index + 2 < lengths) * float(smoothing)
    superdiag1 = -2 * (superdiag2 + np.roll(superdiag2, 1, axis=0))
    diagonal = (
        superdiag2 + 4 * np.roll(superdiag2, 1, axis=0) + np.roll(superdiag2, 2, axis=0)
    )
    diagonal += is_observed | (month_index >= lengths)
    trend = np.where(is_observed, series - means, 0.0)
    for row in range(len(series) - 2):
        factor1 = superdiag1[row] / diagonal[row]
        factor2 = superdiag2[row] / diagonal[row]
        diagonal[row + 1] -= factor1 * superdiag1[row]
        superdiag1[row + 1] -= factor1 * superdiag2[row]
        diagonal[row + 2] -= factor2 * superdiag2[row]
        trend[row + 1] -= factor1 * trend[row]
        trend[row + 2] -= factor2 * trend[row]
    for row in reversed(range(len(series) - 2)):
        trend[row] = (
            trend[row]
            - superdiag1[row] * trend[row + 1]
            - superdiag2[row] * trend[row + 2]
        ) / diagonal[row]
    return trend + means


def build_projection_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a random projection tree, splitting each node at the median along the line between two of its points.

    Returns the splitting hyperplanes in breadth-first order, as rows of normal and offset, and the point
    indices in each leaf.
    """
    planes, nodes = [], [np.arange(len(points))]
    for _ in range(2**depth - 1):
        indices = nodes.pop(0)
        point_a, point_b = points[rng.choice(indices, 2, replace=False)]
        projections = points[indices] @ (point_a - point_b)
        order = np.argsort(projections, kind="stable")
        middle = len(indices) // 2
        planes.append(
            [*(point_a - point_b), projections[order[middle - 1 : middle + 1]].mean()]
        )
        nodes += [indices[order[:middle]], indices[order[middle:]]]
    return np.array(planes), nodes


def assign_leaves(points: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return each point's leaf index in a tree from `build_projection_tree`."""
    node = np.zeros(len(points), dtype=np.int64)
    for _ in range(len(planes).bit_length()):
        node = (
            2 * node + 1 + ((points * planes[node, :-1]).sum(axis=1) > planes[node, -1])
        )
    return node - len(planes)


def approximate_nearest_neighbours(
    points: np.ndarray, k: int, leaf_size: int, num_trees: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Find each point's top `k` neighbours by dot product among the other points that share a leaf with it.

    Returns the neighbour indices and their dot products.
    """
    depth = max(math.ceil(math.log2(len(points) / max(leaf_size, 2 * k + 2))), 0)
    neighbours_by_tree = np.empty((num_trees, len(points), k), dtype=np.int64)
    for neighbours in neighbours_by_tree:
        for leaf in build_projection_tree(points, depth, rng)[1]:
            dot_products = points[leaf] @ points[leaf].T
            np.fill_diagonal(dot_products, -np.inf)
            neighbours[leaf] = leaf[np.argpartition(dot_products, -k, axis=1)[:, -k:]]
    candidates = np.sort(np.hstack(neighbours_by_tree), axis=1)
    scores = np.column_stack(
        [(points * points[indices]).sum(axis=1) for indices in candidates.T]
    )
    scores[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(candidates, top_k, axis=1), np.take_along_axis(
        scores, top_k, axis=1
    )


# Pickle these functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
