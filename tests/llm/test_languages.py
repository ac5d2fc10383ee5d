"""Tests for compression-based language identification and rejection of ambiguous text."""

import random
import zlib

import pytest

from tests.llm.corpora import (
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillwatch.llm.languages import MAX_LANGUAGES, identify_language, train_dictionaries
from tillwatch.llm.queries import predicted_languages


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(1)
    langs = list(SYLLABLES) * 60
    texts = [generate_text(rng, 120, lang) for lang in langs]
    return train_dictionaries(
        documents(
            spark, [*texts, None, "123", "unlabelled"], lang=[*langs, "xx", "yy", None]
        )
    )


def test_identifies_unseen_texts_regardless_of_case(spark, dictionaries):
    rng = random.Random(2)
    langs = list(SYLLABLES) * 20
    texts = [generate_text(rng, 30, lang) for lang in langs]
    docs_df = documents(
        spark, texts + [text.upper().replace(" ", "!! ") for text in texts]
    )
    rows = collect_sorted_by_id(identify_language(docs_df, dictionaries))
    assert set(dictionaries) == set(SYLLABLES)
    assert [row.lang_pred for row in rows] == langs * 2
    assert all(0 < row.score < 1 and not row.rejected for row in rows)


def test_prediction_uses_full_text(spark, dictionaries):
    rng = random.Random(3)
    text = generate_text(rng, 20_000, "aa") + " " + generate_text(rng, 300_000, "bb")
    assert (
        identify_language(documents(spark, [text]), dictionaries).first().lang_pred
        == "bb"
    )


def test_rejects_low_margin_predictions(spark, dictionaries):
    rng = random.Random(4)
    unknown_lang_text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(500))
    row = identify_language(documents(spark, [unknown_lang_text]), dictionaries).first()
    assert row.rejected and row.lang_pred in dictionaries

    identical_dictionaries = {"zz": dictionaries["aa"], "aa": dictionaries["aa"]}
    row = identify_language(
        documents(spark, [generate_text(rng, 50)]), identical_dictionaries
    ).first()
    assert (row.lang_pred, row.score, row.rejected) == ("aa", 0, True)


def test_handles_edge_case_rows(spark, dictionaries):
    text = generate_text(random.Random(5), 40, "cc")
    docs_df = documents(
        spark, [None, "", "12 + 3 🙂", text, text, text], [0, 1, 2, 3, 3, None]
    )
    rows = collect_sorted_by_id(
        identify_language(
            add_conflicting_columns(docs_df, "Score", "rejected", "lang"), dictionaries
        )
    )
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[:3]] == [
        ("und", 0, True)
    ] * 3
    assert [(row.doc_id, row.lang_pred) for row in rows[3:]] == [
        (3, "cc"),
        (3, "cc"),
        (None, "cc"),
    ]
    assert {row.extra for row in rows} == {"unrelated"}


def test_empty_inputs(spark, dictionaries):
    empty_df = documents(spark, [], lang=[])
    assert identify_language(empty_df, dictionaries).collect() == []
    predictions_df = identify_language(
        documents(spark, ["words"]), train_dictionaries(empty_df)
    )
    assert predictions_df.collect() == [(0, "words", "und", 0, True)]


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, 100) for _ in range(50)]
    baseline = train_dictionaries(documents(spark, texts, lang=["aa"] * 50), 4, 20)
    texts_with_duplicates = texts[::-1] + texts[:1] * 100
    assert (
        train_dictionaries(
            documents(spark, texts_with_duplicates, lang=["aa"] * 150), 4, 20
        )
        == baseline
    )
    assert len(baseline["aa"]) == 4 * 21 - 1


def test_training_rejects_too_many_languages(spark):
    labels = list(map(str, range(MAX_LANGUAGES + 1)))
    with pytest.raises(ValueError, match="languages"):
        train_dictionaries(documents(spark, ["word"] * len(labels), lang=labels))


def test_held_out_accuracy_on_sample_corpus(spark, sample_folder, sample_docs):
    rows = collect_sorted_by_id(predicted_languages(spark, sample_folder))
    folds = [zlib.crc32(str(doc["doc_id"]).encode()) % 4 for doc in sample_docs]
    assert [row.held_out for row in rows] == [fold == 2 for fold in folds]
    is_correct = [
        row.lang_pred == doc["lang"]
        for row, doc in zip(rows, sample_docs)
        if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)
