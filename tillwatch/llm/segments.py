"""Split texts into overlapping segments so that identical byte windows get the same key.

A window's key is its minimizer (the smallest hash of its n-grams), so it depends only on the
window's bytes. Adjacent windows usually share the same minimizer and together form a segment.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.llm.blocks import concat_text_bytes, slice_bytes
from tillwatch.llm.hashing import sliding_hashes, sliding_minimum, hash_strings


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, start offset, length, key and content hash."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    digests: np.ndarray


def cut(
    texts: pa.Array, window_size: int, ngram_sizes: Sequence[int], hot_keys: np.ndarray
) -> Segments:
    """Split texts into segments that cover each window once, with no duplicates within a segment.

    Keys are computed from n-grams of ``ngram_sizes[0]`` bytes. A segment whose key is in the sorted
    array ``hot_keys`` is split again with the next size, which spreads its windows over more keys.
    """
    data, bounds = concat_text_bytes(texts)
    hashes = sliding_hashes(data, ngram_sizes[0]).view(np.int64)
    keys = sliding_minimum(hashes, window_size - ngram_sizes[0] + 1)
    # A segment ends when a smaller hash enters the window or the current minimizer leaves it.
    is_last = (keys[1:] != keys[:-1]) | (hashes[: len(keys)] == keys)[:-1]
    starts = np.sort(
        np.concatenate([np.flatnonzero(is_last) + 1, bounds[bounds < len(keys)]])
    )
    text_indices = bounds.searchsorted(starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(keys))[1:] + window_size - 1, bounds[text_indices + 1]
    )
    has_full_window = ends - starts >= window_size
    starts = starts[has_full_window]
    text_indices = text_indices[has_full_window]
    ends = ends[has_full_window]
    strings = slice_bytes(data, starts, ends)
    digests = hash_strings(strings).view(np.int64)
    segments = Segments(
        text_indices,
        starts - bounds[text_indices],
        ends - starts,
        keys[starts],
        digests,
    )

    is_hot = hot_keys.searchsorted(segments.keys) < hot_keys.searchsorted(
        segments.keys, "right"
    )
    if len(ngram_sizes) == 1 or not is_hot.any():
        return segments
    hot_indices = np.flatnonzero(is_hot)
    refined = cut(
        pa.array([strings[i] for i in hot_indices]),
        window_size,
        ngram_sizes[1:],
        hot_keys,
    )
    parents = hot_indices[refined.owners]
    refined = refined._replace(
        owners=text_indices[parents], starts=segments.starts[parents] + refined.starts
    )
    return Segments(
        *(
            np.append(field[~is_hot], refined_field)
            for field, refined_field in zip(segments, refined)
        )
    )
