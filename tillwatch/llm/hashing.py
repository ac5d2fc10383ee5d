"""Batched 64-bit hashing of words and byte strings."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwatch.llm.blocks import sizes_to_offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text.

    Words are split on ASCII whitespace, and A to Z are lowercased. A null text has no words.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.large_binary())
    encoded = words.dictionary_encode()
    hashes = hash_strings(encoded.dictionary.to_numpy(zero_copy_only=False))
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def sliding_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` bytes. ``width`` must be at least 8."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    covered = 8
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return mix64(hashes)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
