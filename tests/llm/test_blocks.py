"""Tests that the vectorized array helpers match plain Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_words
from tillwatch.llm.blocks import (
    annotate_batches,
    blocks,
    sizes_to_offsets,
    concat_text_bytes,
    pack_arrays,
    unpack_arrays,
)
from tillwatch.llm.hashing import (
    sliding_hashes,
    sliding_minimum,
    hash_strings,
    hash_words,
)


def test_blocks_respect_size_limit_and_preserve_rows_in_order():
    texts = pa.array(["x" * size for size in (10, 5000, 10, 10, 400, 400, 400, 0)])
    chunks = list(blocks([texts, texts[:0]], limit=900))
    assert pa.concat_arrays(chunks) == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= 900 for chunk in chunks)


def test_concat_text_bytes_handles_slice_with_nulls():
    data, offsets = concat_text_bytes(pa.array(["skipped", "é", None, "", "ab"])[1:])
    assert (data.tobytes(), offsets.tolist()) == ("éab".encode(), [0, 2, 2, 2, 4])


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=2),
    st.sampled_from([np.uint8, np.uint32, np.int64]),
)
def test_packed_arrays_round_trip_after_slicing(sizes, dtype):
    values = np.arange(sum(sizes)).astype(dtype)
    unpacked, offsets = unpack_arrays(
        pack_arrays(values, sizes_to_offsets(sizes))[1:], dtype
    )
    assert unpacked.tolist() == values[sizes[0] :].tolist()
    assert np.diff(offsets).tolist() == sizes[1:]


def test_hash_words_splits_only_on_ascii_whitespace():
    texts = [*EDGE_CASE_TEXTS, "A b\x1cC d"]
    hashes, offsets = hash_words(pa.array(["skipped", *texts])[1:])
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert hashes[start:end].tolist() == hash_strings(split_words(text)).tolist()


@settings(database=None, deadline=None)
@given(st.text("ab", max_size=60), st.integers(8, 20))
def test_sliding_hashes_and_minima(text, width):
    data = np.frombuffer(text.encode(), np.uint8)
    windows = [text[start : start + width] for start in range(len(text) - width + 1)]
    hashes = sliding_hashes(data, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert sliding_minimum(data, width).tolist() == [
        ord(min(window)) for window in windows
    ]


def test_filter_on_added_column_does_not_reevaluate_udf(spark):
    def compute_lengths(texts):
        return [[len(text) for text in texts.to_pylist()]]

    annotated_df = annotate_batches(
        documents(spark, ["a", "bc"]), "text", "size long", lambda: compute_lengths
    )
    filtered_df = annotated_df.filter("size > 1")
    assert (
        filtered_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert filtered_df.collect() == [(1, "bc", 2)]
