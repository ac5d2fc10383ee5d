"""Inverted lists for an IVF vector index: centroid training and probe count calibration."""

import math
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.dimension_scan import squared_distances

# Larger lists are divided into splits, which are built and scanned by separate tasks.
ROWS_PER_SPLIT = 32_768

_SAMPLES_PER_LIST = 16
_KMEANS_ITERATIONS = 12
_CALIBRATION_QUERIES = 256
_CALIBRATION_NEIGHBOURS = 10


@dataclass(frozen=True)
class InvertedLists:
    """The centroid and split count (``shares``) of each list, and the number of lists to probe."""

    centres: np.ndarray
    shares: np.ndarray
    probes: int

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the list with the nearest centroid."""
        return squared_distances(vectors.astype(np.float64), self.centres).argmin(
            axis=1
        )

    def turns(self, vectors: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        """Return each list's probe rank per vector: 0 for the assigned list, then by distance."""
        distances = squared_distances(vectors, self.centres)
        distances[np.arange(len(vectors)), assignments] = -np.inf
        return distances.argsort(axis=1, kind="stable").argsort(axis=1)


def fit_inverted_lists(
    sample: np.ndarray, n_vectors: int, recall: float
) -> InvertedLists:
    """Fit inverted lists for ``n_vectors`` vectors from a representative, shuffled ``sample``.

    Half of the sample trains the k-means centroids. The other half calibrates the number of probes
    needed to reach ``recall``. The estimate is conservative, because neighbours are closer together
    in the full dataset than in the sample.
    """
    train, holdout = sample[::2], sample[1::2]
    n_lists = max(1, min(math.isqrt(n_vectors), len(train) // _SAMPLES_PER_LIST))
    centroids = _fit_kmeans(_deduplicate_vectors(train), n_lists)
    assignments = squared_distances(sample, centroids).argmin(axis=1)
    list_sizes = (
        (np.bincount(assignments, minlength=len(centroids)) + 1)
        * n_vectors
        / len(sample)
    )
    n_splits = np.ceil(list_sizes / min(ROWS_PER_SPLIT, 2 * list_sizes.mean())).astype(
        np.int64
    )
    return InvertedLists(
        centroids,
        n_splits,
        _estimate_n_probes(_deduplicate_vectors(holdout), centroids, recall),
    )


def _deduplicate_vectors(vectors: np.ndarray) -> np.ndarray:
    """Drop duplicate vectors, which would pull centroids together and inflate measured recall."""
    return vectors[np.sort(np.unique(vectors, axis=0, return_index=True)[1])]


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return centroids


def _estimate_n_probes(points: np.ndarray, centroids: np.ndarray, recall: float) -> int:
    if len(points) <= _CALIBRATION_NEIGHBOURS:
        return len(centroids)
    centroid_dists = squared_distances(points, centroids)
    probe_ranks = centroid_dists[:_CALIBRATION_QUERIES].argsort(axis=1).argsort(axis=1)
    neighbours = squared_distances(points[:_CALIBRATION_QUERIES], points).argsort(
        axis=1
    )
    neighbour_lists = centroid_dists.argmin(axis=1)[
        neighbours[:, 1 : _CALIBRATION_NEIGHBOURS + 1]
    ]
    return (
        int(
            np.quantile(
                np.take_along_axis(probe_ranks, neighbour_lists, axis=1),
                recall,
                method="higher",
            )
        )
        + 1
    )
