"""NumPy routines for k-means on a single batch of points. :mod:`pressgauge.ml.kmeans` distributes them."""

from collections.abc import Buffer

import numpy as np

# Column layout of the cluster sums: a cluster's weight, the sum of its points' squared norms, then their coordinate sums.
WEIGHT, NORMS, SUMS = 0, 1, slice(2, None)


def moments(points: np.ndarray) -> np.ndarray:
    """Return each point's contribution to its cluster's sums: unit weight, squared norm and coordinates."""
    return np.column_stack([np.ones(len(points)), (points**2).sum(axis=1), points])


def unpack_moments(buffer: Buffer, dimensions: int) -> np.ndarray:
    """Deserialise a :func:`moments` array from ``buffer``."""
    return np.frombuffer(buffer).reshape(-1, SUMS.start + dimensions)


def compute_cluster_sums(
    point_moments: np.ndarray, solutions: list[np.ndarray]
) -> np.ndarray:
    """Sum point moments by nearest centre, with one row per centre of each solution. Sums are additive across batches."""
    coordinates = point_moments[:, SUMS].T
    return np.concatenate(
        [members(coordinates, centres) @ point_moments for centres in solutions]
    )


def members(coordinates: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a nearest-centre membership mask with a row per centre and a column per point. Ties go to the first centre."""
    scores = (-2 * centres) @ coordinates
    scores += (centres**2).sum(axis=1, keepdims=True)
    membership = scores == scores.min(axis=0)
    unassigned = np.ones(coordinates.shape[1], bool)
    for cluster_mask in membership:
        cluster_mask &= unassigned
        unassigned ^= cluster_mask
    return membership


def means(centres: np.ndarray, cluster_sums: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. An empty cluster keeps its current centre."""
    weights = cluster_sums[:, [WEIGHT]]
    return np.divide(
        cluster_sums[:, SUMS], weights, out=centres.copy(), where=weights > 0
    )


def inertia(centres: np.ndarray, cluster_sums: np.ndarray) -> float:
    """Return the sum of squared distances from points to their centres, computed from the cluster sums."""
    cross_term = (centres * cluster_sums[:, SUMS]).sum()
    return max(
        0.0,
        float(
            cluster_sums[:, NORMS].sum()
            - 2 * cross_term
            + cluster_sums[:, WEIGHT] @ (centres**2).sum(axis=1)
        ),
    )


def kmeans_pp_sampling_keys(
    coordinates: np.ndarray, hashes: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Derive a random key for each point (column) from its 64-bit hash. The smallest key gives a k-means++ sample.

    Keys are exponentially distributed, with rate equal to the squared distance to the nearest centre. With no centres,
    all points are equally likely.
    """
    sq_distances = [
        sum(
            (values - centre_value) ** 2
            for values, centre_value in zip(coordinates, centre)
        )
        for centre in centres
    ]
    rates = np.min(sq_distances, axis=0) if sq_distances else 1.0
    uniform = ((hashes.view(np.uint64) >> 12) + 0.5) / 2.0**52
    return np.divide(
        -np.log(uniform), rates, out=np.full(len(hashes), np.inf), where=rates > 0
    )
