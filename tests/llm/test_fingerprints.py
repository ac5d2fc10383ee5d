"""Tests that fingerprints select statistically improbable windows and similarity tracks text overlap."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillwatch.llm.blocks import concat_text_bytes
from tillwatch.llm.fingerprints import (
    entropy_scores,
    fingerprint,
    fit_entropy_ranks,
    fingerprint_similarity,
)


def get_entropy_scores(text):
    data, offsets = concat_text_bytes(pa.array([text], pa.string()))
    return entropy_scores(data, offsets)[: max(len(data) - 31, 0)].tolist()


def reference_fingerprint(text, ranks):
    data = (text or "").encode()
    scores = get_entropy_scores(text)
    votes = Counter()
    for window_end in range(len(scores) + 31):
        window = range(max(window_end - 31, 0), min(window_end + 1, len(scores)))
        candidates = [pos for pos in window if scores[pos] > 100]
        if candidates:
            votes[min(candidates, key=lambda pos: ranks[scores[pos]])] += 1
    features = [data[pos : pos + 32] for pos in sorted(votes) if votes[pos] >= 8] or [
        data
    ][: len(data)]
    bloom_filters = bytearray(256 * math.ceil(len(features) / 160))
    for feature_index, feature in enumerate(features):
        for hash_index in range(5):
            bit = xxhash.xxh3_64_intdigest(feature) >> 11 * hash_index & 2047
            bloom_filters[feature_index // 160 * 256 + bit // 8] |= 128 >> bit % 8
    return bloom_filters


@pytest.fixture(scope="module")
def ranks(spark):
    rng = random.Random(1)
    return fit_entropy_ranks(
        documents(spark, [generate_text(rng, 300) for _ in range(50)])
    )


def test_scores_match_window_entropy():
    text = (
        generate_text(random.Random(2), 100)
        + "-" * 40
        + "".join(map(chr, range(48, 90)))
    )
    for start, score in enumerate(get_entropy_scores(text)):
        probabilities = [
            count / 32 for count in Counter(text[start : start + 32]).values()
        ]
        assert score == pytest.approx(
            -200 * sum(p * math.log2(p) for p in probabilities), abs=1.01
        )


def test_entropy_ranks_follow_score_frequency(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, 500)] * 2,
        generate_text(rng, 500, "bb"),
    ]
    counts = Counter(score for text in texts for score in get_entropy_scores(text))
    fitted_ranks = fit_entropy_ranks(
        add_conflicting_columns(documents(spark, texts), "score", "windows")
    )
    eligible_scores = range(101, 1001)
    assert sorted(eligible_scores, key=fitted_ranks.__getitem__) == sorted(
        eligible_scores, key=counts.__getitem__
    )


def test_fingerprints_match_reference_implementation(spark, ranks):
    rng = random.Random(4)
    random_texts = [
        generate_text(rng, 2000)[:size] for size in (*range(25, 70), 200, 1000, 12_000)
    ]
    texts = [*EDGE_CASE_TEXTS, "-" * 500, *random_texts, *random_texts[-3:]]
    rows = documents(spark, texts).select("text", fingerprint("text", ranks)).collect()
    assert len(rows) == len(texts)
    assert all(actual == reference_fingerprint(text, ranks) for text, actual in rows)


def test_similarity_tracks_text_overlap(spark, ranks):
    rng = random.Random(5)
    text = generate_text(rng, 500)
    other_text = generate_text(rng, 500)
    long_text = generate_text(rng, 300_000)
    quarter = len(text) // 4
    cases = [
        (text, text, 1, 1),
        (None, "", 1, 1),
        ("tiny", "tiny", 1, 1),
        (text, text[:-quarter] + other_text[:quarter], 0.6, 0.9),
        (text, text[:quarter] + other_text[quarter:], 0.1, 0.4),
        (text, text[2 * quarter :] + text[: 2 * quarter], 0.85, 1),
        (
            long_text,
            long_text[: len(long_text) // 2] + generate_text(rng, 150_000),
            0.45,
            0.65,
        ),
        (text, other_text, 0, 0.1),
        ("tiny", long_text, 0, 0.01),
        ("tiny", "small", 0, 0),
        (text, None, 0, 0),
    ]
    left_texts, right_texts, lower_bounds, upper_bounds = zip(*cases)
    left = fingerprint("text", ranks)
    right = fingerprint("other", ranks)
    docs_df = documents(spark, left_texts, other=right_texts)
    rows = collect_sorted_by_id(
        docs_df.select(
            "doc_id",
            fingerprint_similarity(left, right),
            fingerprint_similarity(right, left),
        )
    )
    for (_, forward_score, reverse_score), low, high in zip(
        rows, lower_bounds, upper_bounds, strict=True
    ):
        assert low <= forward_score == reverse_score <= high


def test_empty_input(spark):
    empty_df = documents(spark, [])
    fitted_ranks = fit_entropy_ranks(empty_df)
    assert np.array_equal(fitted_ranks[101:], np.arange(101, 1001))
    assert empty_df.select(fingerprint("text", fitted_ranks)).collect() == []
