"""Language model counts: exact for unigrams, in a log-frequency Bloom filter for longer n-grams.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). An n-gram with count c
is inserted at each level from 1 to 1 + floor(log2 c). A lookup probes successive levels until the
first miss. It never underestimates the level, and each extra level requires another false positive.

Keys are 64-bit hashes, even for unigrams and odd for longer n-grams, and are range-partitioned into
shards. All bits of an entry are stored in one 64-bit cell, so a probe needs a single memory read.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.llm.blocks import sizes_to_offsets
from tillwatch.llm.hashing import mix64, hash_words

# These settings give a false positive rate of about 2% per probe.
BITS_PER_ENTRY = 10
_NUM_HASHES = 5

_ONE = np.uint64(1)
_END_TOKEN = 0


def compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return keys for the 1- to ``order``-grams ending at each token, and each text's start offset.

    Each text is tokenised into its words plus an end token. N-grams that would start before the
    text are padded.
    """
    word_hashes, offsets = hash_words(texts)
    tokens = np.insert(word_hashes, offsets[1:], _END_TOKEN)
    text_starts = offsets[:-1] + np.arange(len(texts))
    ngram_keys = [tokens & ~_ONE]
    for length in range(2, order + 1):
        prefix_keys = np.roll(ngram_keys[-1], 1)
        prefix_keys[text_starts] = length
        ngram_keys.append(mix64(mix64(prefix_keys) + tokens) | _ONE)
    return np.stack(ngram_keys), text_starts


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unigram keys."""
    return keys & _ONE == 0


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID of each key. The mapping preserves sort order."""
    return ((keys >> 32) * n_shards >> 32).view(np.int64)


class Shard(NamedTuple):
    """Sorted unigram keys, their counts and the Bloom filter cells, as 64-bit integer buffers."""

    words: bytes
    counts: bytes
    cells: bytes


def build_shard(keys: np.ndarray, counts: np.ndarray) -> Shard:
    """Build a shard from sorted, distinct ``keys``, sizing the Bloom filter to its entry count."""
    unigram_mask = is_unigram(keys)
    ngram_keys = keys[~unigram_mask]
    levels = np.frexp(counts[~unigram_mask])[1]
    cells = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        ngram_keys = ngram_keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(cells, *_entries(ngram_keys, level, len(cells)))
    return Shard(
        keys[unigram_mask].tobytes(),
        counts[unigram_mask].astype(np.int64).tobytes(),
        cells.tobytes(),
    )


def concat_shards(
    shards: Iterable[Shard],
) -> tuple[bytearray, bytearray, bytearray, list[int]]:
    """Return consecutive shards' concatenated words, counts and cells, plus their cell counts."""
    buffers = (bytearray(), bytearray(), bytearray())
    cell_counts = []
    for shard in shards:
        for buffer, chunk in zip(buffers, shard):
            buffer += chunk
        cell_counts.append(len(shard.cells) // 8)
    return *buffers, cell_counts


class NgramCounts:
    """N-gram count lookups over a contiguous range of a model's shards.

    ``shards`` is the output of ``concat_shards`` for the range starting at ``first_shard``.
    ``n_shards`` is the total number of shards in the model.
    """

    def __init__(self, shards: Sequence, first_shard: int, n_shards: int):
        words, counts, cells, cell_counts = shards
        self._words = np.frombuffer(words, np.uint64)
        self._cells = np.frombuffer(cells, np.uint64)
        self._counts = np.frombuffer(counts, np.int64)
        self._sizes = np.array(cell_counts, np.uint64)
        self._starts = sizes_to_offsets(cell_counts)
        self._first_shard = first_shard
        self._n_shards = n_shards

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return exact counts for unigram keys and log-frequency levels for the remaining keys."""
        unigram_mask = is_unigram(keys)
        return self._word_counts(keys[unigram_mask]), self._levels(keys[~unigram_mask])

    def _word_counts(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._words):
            return np.zeros(len(keys), np.int64)
        indices = np.minimum(self._words.searchsorted(keys), len(self._words) - 1)
        return self._counts[indices] * (self._words[indices] == keys)

    def _levels(self, keys: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, 64):
            shard_indices = get_shard_ids(keys, self._n_shards) - self._first_shard
            cell_indices, masks = _entries(keys, level, self._sizes[shard_indices])
            hit_indices = np.flatnonzero(
                self._cells[self._starts[shard_indices] + cell_indices] & masks == masks
            )
            if not len(hit_indices):
                break
            keys = keys[hit_indices]
            active_indices = active_indices[hit_indices]
            levels[active_indices] = level
        return levels


def estimates(
    keys: np.ndarray, word_counts: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Estimate each key's count, mapping each level to the midpoint of its count range."""
    lower_bounds = np.exp2(np.arange(63))
    unigram_mask = is_unigram(keys)
    counts = np.empty(len(keys))
    counts[unigram_mask] = word_counts
    counts[~unigram_mask] = np.append(0, (3 * lower_bounds - 1) / 2)[levels]
    return counts


def _entries(
    keys: np.ndarray, level: int, n_cells: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return the Bloom filter cell index and bit mask for each key at ``level``."""
    hashes = mix64(keys + mix64(np.array([level], np.uint64)))
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * _NUM_HASHES, 6):
        masks |= _ONE << (hashes >> shift & 63)
    return ((hashes >> 32) * n_cells >> 32).view(np.int64), masks
