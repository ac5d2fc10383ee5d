"""Tests that each pipeline stage is applied and clean documents reach the output."""

import random
from collections import Counter

from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)
from tillwatch.llm.inputs import get_sentencepiece_model_path
from tillwatch.sources.workspace import materialize


def corpus(spark, rows):
    ids, texts, langs, sources = list(zip(*rows)) or [[]] * 4
    docs_df = documents(spark, texts, ids, lang=langs, source=sources)
    return docs_df.withColumn("n_chars", length("text").cast("long"))


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_rows = [(n, generate_text(rng, 100), "aa", "large") for n in range(150)]
    clean_rows += [
        (n, generate_text(rng, 100, "bb"), "bb", "small") for n in range(150, 170)
    ]
    clean_rows += [
        (170, generate_text(rng, 100), None, None),
        (None, generate_text(rng, 30_000), "aa", "large"),
    ]
    # The password is a dummy value for this test.
    secret_row = (
        171,
        f"{generate_text(rng, 100, 'bb')} password = hunter2hunter2",
        "bb",
        "small",
    )
    duplicate_rows = [clean_rows[0], (200, clean_rows[1][1], "aa", "small")]
    duplicate_rows.append(
        (201, apply_random_edits(rng, clean_rows[2][1], 1), "aa", "other")
    )
    invalid_rows = [
        (300, None, "aa", "small"),
        (301, "", None, None),
        (302, "12 34", "bb", "large"),
    ]
    docs_df = corpus(spark, [*clean_rows, secret_row, *duplicate_rows, *invalid_rows])

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = add_conflicting_columns(
            docs_df, "rejected", "kept", "n_redacted", "epoch", "ids", "n_tokens"
        )
        docs_df = materialize(stage(spark, input_df, ""))
        stage_outputs.append(Counter(docs_df.drop("ids").collect()))
    filtered, deduplicated, redacted, mixed, _ = stage_outputs

    assert filtered == Counter(
        (*row, len(row[1])) for row in [*clean_rows, secret_row, *duplicate_rows]
    )
    assert deduplicated == Counter(
        (*row, len(row[1])) for row in [*clean_rows, secret_row]
    )
    redacted_row = (
        171,
        secret_row[1].replace("hunter2hunter2", "[SECRET]"),
        "bb",
        "small",
    )
    assert redacted == Counter(
        (*row, len(row[1])) for row in [*clean_rows, redacted_row]
    )
    assert set(mixed) < set(redacted)
    # The smallest source hits the four-epoch cap, which gives the next smallest 1.95 epochs.
    assert [mixed[row] for row in redacted if row.source is None] == [4]
    assert sum(mixed[row] for row in redacted if row.source == "small") in (41, 42)
    tokenizer = SentencePieceProcessor(model_file=get_sentencepiece_model_path())
    decoded = Counter(
        (row.doc_id, tokenizer.decode(row.ids)) for row in docs_df.collect()
    )
    assert decoded == Counter(row[:2] for row in mixed.elements())


def test_empty_corpus(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "lang", "source", "n_tokens", "ids"],
        0,
    )
