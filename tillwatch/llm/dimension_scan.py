"""Near-neighbour scan over a block of vectors, with early termination by blocks of dimensions.

Based on Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and
Efficient Distance Comparison Operations" (2023). After a random rotation, any d of D dimensions
account for about d / D of a squared distance. Once the partial distance significantly exceeds that
fraction of the threshold, the candidate is pruned without reading its remaining dimensions.
"""

import numpy as np

COLUMN_BLOCK_WIDTH = 16

# Relative error allowed when pruning, since rotated vectors may be stored in single precision.
_ROUNDING_TOLERANCE = 1e-6


def random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Return a random distance-preserving matrix that pads vectors to whole column blocks."""
    padded_dim = -(-dimension // COLUMN_BLOCK_WIDTH) * COLUMN_BLOCK_WIDTH
    return np.linalg.qr(
        np.random.default_rng(seed).normal(size=(padded_dim, padded_dim))
    )[0][:dimension]


def to_column_blocks(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Rotate the vectors and return them with shape (n_blocks, n_vectors, COLUMN_BLOCK_WIDTH).

    Values are divided by the square root of the padded dimension, so that no component exceeds the
    largest input component in magnitude.
    """
    rotated = vectors @ (rotation / np.sqrt(rotation.shape[1]))
    return np.ascontiguousarray(
        rotated.reshape(len(vectors), -1, COLUMN_BLOCK_WIDTH).swapaxes(0, 1)
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix of ``left`` and ``right``, subject to rounding error."""
    return _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T


def paired_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact Euclidean distances between corresponding rows, in double precision."""
    return np.sqrt(np.square(left.astype(np.float64) - right).sum(axis=-1))


def find_candidate_pairs(
    queries: np.ndarray, vectors: np.ndarray, radii: np.ndarray, significance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the (query, vector) pairs that may be within the query's radius.

    Both inputs must use the ``to_column_blocks`` layout. The probability that a test wrongly prunes
    a pair falls exponentially with the square of ``significance``. With infinite significance, only
    pairs that are guaranteed to be outside the radius are pruned.
    """
    dimension = len(queries) * COLUMN_BLOCK_WIDTH
    scaled_radii = radii / np.sqrt(dimension)
    norms = np.sqrt(_squared_norms(queries).sum(axis=0))
    limits = np.square(
        scaled_radii
        + _ROUNDING_TOLERANCE * (scaled_radii + norms)
        + np.finfo(vectors.dtype).tiny
    )
    dims_scanned = np.arange(COLUMN_BLOCK_WIDTH, dimension + 1, COLUMN_BLOCK_WIDTH)
    ratios = np.minimum(
        dims_scanned / dimension * np.square(1 + significance / np.sqrt(dims_scanned)),
        1,
    )

    partial_dists = squared_distances(queries[0], vectors[0].astype(np.float64))
    query_idx, vector_idx = np.nonzero(partial_dists <= ratios[0] * limits[:, None])
    partial_dists = partial_dists[query_idx, vector_idx]
    for query_block, vector_block, ratio in zip(queries[1:], vectors[1:], ratios[1:]):
        partial_dists += _squared_norms(
            query_block.take(query_idx, axis=0) - vector_block.take(vector_idx, axis=0)
        )
        remaining = np.flatnonzero(partial_dists <= ratio * limits[query_idx])
        query_idx = query_idx[remaining]
        vector_idx = vector_idx[remaining]
        partial_dists = partial_dists[remaining]
    return query_idx, vector_idx


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
