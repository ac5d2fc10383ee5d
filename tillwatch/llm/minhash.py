"""Word shingling and MinHash signatures using one-permutation hashing.

Based on Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing" (2017).
"""

import numpy as np
import pyarrow as pa

from tillwatch.llm.blocks import sizes_to_offsets, get_group_positions
from tillwatch.llm.hashing import mix64, hash_words


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words yields one shingle containing all of them, or none if it has no words.
    """
    word_hashes, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    text_idx, positions = get_group_positions(n_shingles)
    starts = offsets[text_idx] + positions
    ends = offsets[text_idx + 1]
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(width):
        next_hashes = word_hashes.take(starts + step, mode="clip") * (
            starts + step < ends
        )
        shingles = mix64(shingles + next_hashes)
    return [
        _sorted_unique(hashes)
        for hashes in np.split(shingles, sizes_to_offsets(n_shingles)[1:-1])
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


class OnePermutationHasher:
    """Computes MinHash signatures of ``bands * rows`` values from a single hash per shingle.

    The hash range is split into equal bins, and a signature holds the set's minimum hash in each.
    Empty bins are densified: each copies the first non-empty bin in its own random probe order. Two
    signatures then agree at any position with probability equal to the sets' Jaccard similarity.
    """

    def __init__(self, bands: int, rows: int):
        self._shape = bands, rows
        n_bins = bands * rows
        self._edges = np.array(
            [(bin_idx << 64) // n_bins for bin_idx in range(n_bins)], np.uint64
        )
        probe_hashes = mix64(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)
        ).reshape(n_bins, n_bins)
        self._probe_times = (
            probe_hashes.argsort(axis=0).argsort(axis=0).astype(np.uint16)
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a sorted, non-empty shingle set."""
        min_idx = shingles.searchsorted(self._edges)
        is_filled = min_idx < np.append(min_idx[1:], len(shingles))
        filled_bins = np.flatnonzero(is_filled)
        empty_bins = np.flatnonzero(~is_filled)
        min_idx[empty_bins] = min_idx[
            filled_bins[self._probe_times[filled_bins][:, empty_bins].argmin(axis=0)]
        ]
        return shingles[min_idx]

    def buckets(self, shingle_sets: list[np.ndarray]) -> pa.Array:
        """Return each set's LSH bucket keys, one per signature band. An empty set has none."""
        bands, rows = self._shape
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets if len(shingles)],
            np.uint64,
        )
        keys = np.arange(bands, dtype=np.uint64)
        for values in signatures.reshape(-1, bands, rows).transpose(2, 0, 1):
            keys = mix64(keys + values)
        offsets = sizes_to_offsets(
            np.array([bands if len(shingles) else 0 for shingles in shingle_sets])
        )
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))
