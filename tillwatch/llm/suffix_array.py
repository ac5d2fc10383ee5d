"""Enhanced suffix array for finding maximal repeats in the strings of a single task.

Based on Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays"
(2004).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwatch.llm.blocks import concat_text_bytes, get_group_positions, slice_bytes
from tillwatch.llm.hashing import sliding_hashes

# Sentinel for the start of a string, or for differing preceding bytes. Never equals a real byte.
_LEFT_DIVERSE = -1


class EnhancedSuffixArray:
    """Sorted suffixes at which a maximal repeat of at least ``min_length`` bytes can start.

    Entry i is the suffix of string ``owners[i]`` from ``offsets[i]`` to the end of that string.
    A string flagged in ``has_copies`` gets one extra entry, marked ``is_copy``, for all its copies.
    """

    def __init__(self, strings: pa.Array, has_copies: np.ndarray, min_length: int):
        data, bounds = concat_text_bytes(strings)
        string_indices, offsets = get_group_positions(
            np.maximum(np.diff(bounds) - min_length + 1, 0)
        )
        n_originals = len(string_indices)
        string_indices = np.append(string_indices, np.flatnonzero(has_copies))
        offsets = np.pad(offsets, (0, len(string_indices) - n_originals))
        starts = bounds[string_indices] + offsets
        prev_bytes = np.where(
            offsets > 0, data[starts - 1].astype(np.int16), _LEFT_DIVERSE
        )

        entries = _find_left_diverse_suffixes(
            sliding_hashes(data, min_length)[starts], prev_bytes
        )
        suffixes = slice_bytes(
            data, starts[entries], bounds[string_indices[entries] + 1]
        )
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        entries = entries[order]
        self.owners = string_indices[entries]
        self.offsets = offsets[entries]
        self.is_copy = entries >= n_originals
        self._before = prev_bytes[entries].tolist()
        lcp_lengths = (
            common_prefix_length(suffixes[i], suffixes[j]) for i, j in pairwise(order)
        )
        self._common_with_next = [
            length if length >= min_length else 0 for length in lcp_lengths
        ] + [0]

    def maximal_repeats(self) -> Iterator[tuple[int, int, int]]:
        """Yield each maximal repeat's length and the half-open range of entries that start with it.

        A single stack-based scan traverses the longest common prefix (LCP) interval tree bottom-up.
        Each interval's string is right-maximal. It is a maximal repeat if it is also left-diverse,
        meaning that its occurrences are not all preceded by the same byte.
        """
        stack = [[0, 0, _LEFT_DIVERSE]]
        for entry, (lcp, prev_byte) in enumerate(
            zip(self._common_with_next, self._before)
        ):
            low = entry
            while lcp < stack[-1][0]:
                length, low, interval_prev_byte = stack.pop()
                if prev_byte != interval_prev_byte:
                    prev_byte = _LEFT_DIVERSE
                if prev_byte == _LEFT_DIVERSE:
                    yield length, low, entry + 1
            if lcp > stack[-1][0]:
                stack.append([lcp, low, prev_byte])
            elif prev_byte != stack[-1][2]:
                stack[-1][2] = _LEFT_DIVERSE


def _find_left_diverse_suffixes(
    prefix_hashes: np.ndarray, prev_bytes: np.ndarray
) -> np.ndarray:
    """Return the indices of suffixes that share a prefix hash with one preceded by another byte.

    Only these can start a maximal repeat, so most suffixes are pruned before sorting. Hash
    collisions only add extra candidates.
    """
    order = prefix_hashes.argsort()
    prefix_hashes = prefix_hashes[order]
    prev_bytes = prev_bytes[order]
    is_same_prefix = prefix_hashes[1:] == prefix_hashes[:-1]
    group_ids = np.cumsum(np.append(False, ~is_same_prefix))[: len(order)]
    is_diverse = np.zeros(len(order), bool)
    is_diverse[
        group_ids[1:][
            is_same_prefix
            & ((prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == _LEFT_DIVERSE))
        ]
    ] = True
    return order[is_diverse[group_ids]]


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length in bytes of the longest common prefix."""
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8
