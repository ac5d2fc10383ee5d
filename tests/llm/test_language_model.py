"""Tests that language model scores match reference n-gram counts, with and without broadcasting."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tillwatch.llm.count_filter import NgramCounts, build_shard, concat_shards
from tillwatch.llm.language_model import Smoothing, train_model, score_texts
from tillwatch.llm.queries import text_probabilities
from tillwatch.session import overriding


def reference_scores(train_texts, texts, order=2, smoothing=Smoothing()):
    """Yield the scores the model would produce if its count filter had no false positives."""

    def extract_ngrams(text):
        tokens = ["start"] * (order - 1) + split_words(text) + ["end"]
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    counts = Counter(
        ngram[n:]
        for text in train_texts
        for ngram in extract_ngrams(text)
        for n in range(order)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def estimate_count(ngram):
        if ngram[-1] == "start":
            return len(train_texts)
        if len(ngram) == 1 or not counts[ngram]:
            return counts[ngram]
        bucket_midpoint = (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2
        return min(
            bucket_midpoint, estimate_count(ngram[1:]), estimate_count(ngram[:-1])
        )

    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    for text in texts:
        n_known = base_score = score = 0
        for ngram in extract_ngrams(text):
            probability = (counts[ngram[-1:]] + 0.5) / smoothed_total
            n_known += counts[ngram[-1:]] > 0
            base_score += math.log10(probability)
            for length in range(2, order + 1):
                context_count = estimate_count(ngram[-length:-1])
                weight = smoothing.trust / (context_count + smoothing.prior)
                probability = (
                    weight * estimate_count(ngram[-length:])
                    + (1 - weight * context_count) * probability
                )
            score += math.log10(probability)
        yield len(extract_ngrams(text)), n_known, base_score, score


def generate_sentences(rng, n_words):
    """Generate text in which each word has only three possible successors."""
    word_id, words = 0, []
    for _ in range(n_words):
        word_id = (7 * word_id + rng.randrange(3)) % 101
        words.append(f"W{word_id}")
    return " ".join(words)


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    keys = np.sort(rng.integers(0, 2**64, 40_000, np.uint64) | np.uint64(1))
    counts = np.minimum(rng.zipf(1.7, len(keys)), 10**9) * (np.arange(len(keys)) % 2)
    shard = build_shard(keys[1::2], counts[1::2])
    errors = (
        NgramCounts(concat_shards([shard]), 0, 1).look_up(keys)[1] - np.frexp(counts)[1]
    )
    assert errors.min() == 0
    assert np.mean(errors > 0) < 0.03 and np.mean(errors > 1) < 0.002


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_with_and_without_broadcast(spark, order):
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_sentences(rng, 300) for _ in range(40)),
        *[generate_text(rng, 500)] * 3,
    ]
    texts = [
        *train_texts[:15],
        generate_sentences(rng, 300).lower(),
        generate_text(rng, 300),
        "never seen",
    ]
    model = train_model(
        add_conflicting_columns(documents(spark, train_texts), "shard", "keys"),
        order,
        5000,
    )
    docs_df = add_conflicting_columns(
        documents(spark, texts), "score", "block", "count", "n_tokens"
    )

    rows = collect_sorted_by_id(score_texts(docs_df, model))

    assert model.totals.n_shards > 5
    assert (
        collect_sorted_by_id(score_texts(docs_df, model, max_broadcast_bytes=0)) == rows
    )
    for row, (*exact_fields, score) in zip(
        rows, reference_scores(train_texts, texts, order), strict=True
    ):
        assert row[1:4] == pytest.approx(exact_fields)
        assert row.score == pytest.approx(score, rel=0.02, abs=0.5)


def test_scores_with_more_shards_than_keys_and_small_arrow_batches(spark):
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *(generate_sentences(rng, 20) for _ in range(6))]
    docs_df = documents(spark, texts)
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        model = train_model(docs_df, shard_text_bytes=1)
        rows = collect_sorted_by_id(score_texts(docs_df, model, max_broadcast_bytes=0))
    assert model.totals.n_shards > 2 * model.totals.tokens
    for row, expected in zip(rows, reference_scores(texts, texts), strict=True):
        assert row[1:] == pytest.approx(expected)


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_scoring_handles_edge_case_rows_and_reflects_word_order(spark, limit):
    rng = random.Random(4)
    model = train_model(documents(spark, [generate_sentences(rng, 700_000)]))
    fluent_text = generate_sentences(rng, 200)
    shuffled_text = " ".join(rng.sample(fluent_text.split(), 200))
    docs_df = documents(
        spark,
        [fluent_text, fluent_text, shuffled_text, generate_sentences(rng, 700_000)],
        [1, 1, 2, None],
    )
    fluent_row, duplicate_row, shuffled_row, long_row = collect_sorted_by_id(
        score_texts(docs_df, model, max_broadcast_bytes=limit)
    )
    assert fluent_row == duplicate_row and (long_row.doc_id, long_row.n_tokens) == (
        None,
        700_001,
    )
    assert fluent_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        fluent_row.score
        > fluent_row.base_score / 2
        > fluent_row.base_score
        > shuffled_row.score
    )


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_empty_inputs(spark, limit):
    model = train_model(documents(spark, []))
    assert (
        score_texts(documents(spark, []), model, max_broadcast_bytes=limit).collect()
        == []
    )
    scored_df = score_texts(documents(spark, ["a b"]), model, max_broadcast_bytes=limit)
    assert scored_df.collect() == [(0, 3, 0, 0, 0)]


def test_sample_corpus_scores_match_reference(spark, sample_folder, sample_docs):
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1 for doc in sample_docs]
    texts = [doc["text"] for doc in sample_docs]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    rows = collect_sorted_by_id(text_probabilities(spark, sample_folder))
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(split_words(text)) + 1 for text in train_texts)
    }
    for row, (*exact_fields, score) in zip(
        rows, reference_scores(train_texts, texts), strict=True
    ):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            exact_fields
        )
        assert row.score == pytest.approx(score, rel=0.03, abs=3)
