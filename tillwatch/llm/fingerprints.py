"""Similarity digests of texts, built from statistically improbable byte windows.

Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010). Windows are ranked by how
rare their entropy score is in the corpus. Those that rank first in many of their neighbourhoods
become the text's features. Selection is local, so an edit only changes nearby features. The
features are inserted into a chain of small Bloom filters, about 6% of the size of the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillwatch.llm.blocks import (
    blocks,
    sizes_to_offsets,
    concat_text_bytes,
    get_group_positions,
    slice_bytes,
)
from tillwatch.llm.hashing import sliding_minimum, hash_strings

WINDOW_BYTES = 32
MIN_VOTES = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Entropy is scored from 0 to 1000. Windows scoring 100 or less, such as lines of dashes, are never
# selected as features.
MAX_SCORE = 1000
WEAK_SCORE = 100

# Two filters only match if their overlap exceeds chance by this many standard deviations.
_SIGNIFICANCE = 3

_EXCLUDED_RANK = MAX_SCORE + 1
_BLOCK_BYTES = 1 << 18


def fit_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank the entropy scores by frequency across all windows of all texts, rarest first.

    Fingerprints are only comparable if they were built with the same ranks. Ties are broken by
    ascending score; in a table with no text, all scores are tied.
    """

    def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(MAX_SCORE + 1, np.int64)
        for block in blocks(batches, _BLOCK_BYTES):
            histogram += np.bincount(
                entropy_scores(*concat_text_bytes(block[0])), minlength=len(histogram)
            )
        yield pa.record_batch(
            {"score": np.arange(len(histogram)), "windows": histogram}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_scores, "score long, windows long"
    )
    histogram = np.zeros(MAX_SCORE + 1, np.int64)
    for score, count in partial_counts.groupBy("score").sum("windows").collect():
        histogram[score] = count
    ranks = histogram.argsort(kind="stable").argsort()
    ranks[: WEAK_SCORE + 1] = _EXCLUDED_RANK
    return ranks


def fingerprint(text: Column | str, ranks: np.ndarray) -> Column:
    """Return the Bloom filter chain of the full text as a binary column.

    Identical texts have identical fingerprints, and a null or empty text has an empty one. A text
    with no features, such as one shorter than a window, is hashed whole as a single feature.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        text_blocks = blocks([texts], _BLOCK_BYTES)
        return pa.concat_arrays(
            [
                _build_filter_chains(*_extract_features(block, ranks))
                for block in text_blocks
            ]
        )

    return arrow_udf(compute_fingerprints, "binary")(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the chance-corrected fraction of set bits shared by two fingerprints, from 0 to 1.

    Each filter is compared with its best match at any position in the other chain. The measure is
    symmetric and is 1 for identical fingerprints. Null is treated as empty, and an empty
    fingerprint scores 0 against any non-empty one.
    """

    def compute_similarities(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(
            left_batch.fill_null(b"").to_pylist(),
            right_batch.fill_null(b"").to_pylist(),
        )
        return pa.array([_compute_similarity(*pair) for pair in pairs], pa.float64())

    return arrow_udf(compute_similarities, "double")(left, right)


def entropy_scores(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy score of the window starting at each byte, or 0 if it overruns its text."""
    padded = np.pad(data, (0, WINDOW_BYTES))
    matches_before, matches_after = np.zeros((2, len(padded)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (padded[distance:] == padded[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal

    # Entropy falls as the sum of c log c over the window's byte counts rises. The rolling sum uses
    # fixed-point integers so that rounding cannot depend on earlier text.
    counts = np.arange(1, WINDOW_BYTES + 1)
    terms = np.rint(
        (MAX_SCORE << 10)
        * counts
        * np.log(counts)
        / (WINDOW_BYTES * np.log(WINDOW_BYTES))
    )
    increments = np.diff(terms, prepend=0).astype(np.int32)
    deltas = increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= increments.take(matches_after[:-WINDOW_BYTES])
    scores = MAX_SCORE - (deltas.cumsum(dtype=np.int32)[WINDOW_BYTES - 1 : -1] >> 10)

    text_idx, positions = get_group_positions(
        np.minimum(np.diff(offsets), WINDOW_BYTES - 1)
    )
    scores[offsets[text_idx + 1] - 1 - positions] = 0
    return scores


def _extract_features(
    texts: pa.Array, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of feature hashes and the number of features in each text."""
    data, offsets = concat_text_bytes(texts)
    # Each neighbourhood votes for its best-ranked window, with ties going to the earliest.
    rank_keys = ranks.take(entropy_scores(data, offsets)) << 32 | np.arange(len(data))
    min_keys = sliding_minimum(
        np.pad(rank_keys, WINDOW_BYTES, constant_values=_EXCLUDED_RANK << 32),
        WINDOW_BYTES,
    )
    run_starts = np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1
    selected_keys = min_keys[run_starts[:-1][np.diff(run_starts) >= MIN_VOTES]]
    starts = selected_keys[selected_keys >> 32 < _EXCLUDED_RANK] & 0xFFFFFFFF

    n_features = np.diff(starts.searchsorted(offsets))
    featureless_idx = np.flatnonzero((n_features == 0) & (np.diff(offsets) > 0))
    n_features[featureless_idx] = 1
    ends = np.sort(np.append(starts + WINDOW_BYTES, offsets[featureless_idx + 1]))
    starts = np.sort(np.append(starts, offsets[featureless_idx]))
    return hash_strings(slice_bytes(data, starts, ends)), n_features


def _build_filter_chains(hashes: np.ndarray, n_features: np.ndarray) -> pa.Array:
    chain_offsets = sizes_to_offsets(-(-n_features // FEATURES_PER_FILTER))
    text_idx, positions = get_group_positions(n_features)
    filter_idx = chain_offsets[text_idx] + positions // FEATURES_PER_FILTER
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_idx = np.divmod(hashes, FILTER_BITS)
        bits[filter_idx, bit_idx] = True
    byte_offsets = chain_offsets * (FILTER_BITS // 8)
    return pa.array(
        slice_bytes(np.packbits(bits), byte_offsets[:-1], byte_offsets[1:]), pa.binary()
    )


def _compute_similarity(left: bytes, right: bytes) -> float:
    if left == right or not (left and right):
        return float(left == right)
    short_chain, long_chain = (
        np.frombuffer(chain, np.uint64).reshape(-1, FILTER_BITS // 64)
        for chain in sorted([left, right], key=lambda chain: (len(chain), chain))
    )
    short_counts = _count_set_bits(short_chain)
    long_counts = _count_set_bits(long_chain)
    short_overlap = np.zeros(len(short_counts))
    long_overlap = np.zeros(len(long_counts))
    for i, (bits, bit_count) in enumerate(zip(short_chain, short_counts)):
        expected = bit_count * long_counts / FILTER_BITS
        short_unset_ratio = 1 - bit_count / FILTER_BITS
        long_unset_ratio = 1 - long_counts / FILTER_BITS
        excess = _count_set_bits(long_chain & bits) - expected
        excess[
            excess
            < _SIGNIFICANCE * np.sqrt(expected * short_unset_ratio * long_unset_ratio)
        ] = 0
        short_overlap[i] = (excess / long_unset_ratio).max()
        np.maximum(long_overlap, excess / short_unset_ratio, out=long_overlap)
    return min(
        1.0,
        (short_overlap.sum() + long_overlap.sum())
        / (short_counts.sum() + long_counts.sum()),
    )


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.float64)
