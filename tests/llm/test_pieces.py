"""Tests that encoding via deduplicated chunks produces the same token IDs as SentencePiece."""

import hashlib
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillwatch.llm.inputs import get_sentencepiece_model_path
from tillwatch.llm.pieces import _build_chunk_cache, decode, encode
from tillwatch.llm.queries import piece_round_trip


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_sentencepiece_model_path())


@pytest.mark.parametrize("shared_chunks", [0, 250_000])
def test_encode_and_decode_match_sentencepiece(spark, library, shared_chunks):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(" ▁\n\r;abé🙂", k=rng.randint(1, 30))) for _ in range(400)
    ]
    long_texts = [generate_text(rng, 400_000), "unbroken" * 20_000, " " * 1000]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_texts,
        "same row",
        "same row",
        "no id",
    ]
    ids = [*range(len(texts) - 2), len(texts) - 3, None]
    docs = add_conflicting_columns(
        documents(spark, texts, ids), "IDS", "decoded", "chunk", "grade"
    )

    rows = collect_sorted_by_id(
        decode(
            encode(docs, get_sentencepiece_model_path(), shared_chunks),
            get_sentencepiece_model_path(),
        )
    )

    assert [(row.doc_id, row.text) for row in rows] == list(zip(ids, texts))
    for row in rows:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (library.decode(row.ids) or "")
        assert row.extra == row.chunk == "unrelated"


def test_chunk_cache_respects_size_limit_and_prefers_frequent_chunks(spark, library):
    text = (
        "often " * 100 + "sometimes " * 10 + "twice again " * 2 + ("x" * 40 + " ") * 200
    )
    chunks, token_ids = _build_chunk_cache(
        documents(spark, [text]), Path(get_sentencepiece_model_path()).read_bytes(), 3
    )
    expected = {f"▁{word}": library.encode(word) for word in ("often", "sometimes")}
    assert dict(zip(chunks.to_pylist(), token_ids.to_pylist())) == expected


def test_rejects_model_with_piece_spanning_words(spark, tmp_path):
    # Append a synthetic serialised piece to the model's vocabulary.
    piece = b"\x0a\x08" + "of▁the".encode()
    path = tmp_path / "crossing.model"
    path.write_bytes(
        Path(get_sentencepiece_model_path()).read_bytes() + b"\x0a\x0a" + piece
    )
    with pytest.raises(ValueError, match="across"):
        encode(documents(spark, ["of the"]), str(path))


def test_handles_empty_input_and_null_token_ids(spark):
    assert (
        decode(
            encode(documents(spark, []), get_sentencepiece_model_path()),
            get_sentencepiece_model_path(),
        ).collect()
        == []
    )
    null_ids_df = spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
    assert decode(null_ids_df, get_sentencepiece_model_path()).collect() == [(None, "")]


def test_sample_corpus_digests_match_reference(
    spark, library, sample_folder, sample_docs
):
    def build_expected_row(doc):
        token_ids = library.encode(doc["text"] or "")
        texts = ",".join(map(str, token_ids)), library.decode(token_ids) or ""
        return (
            doc["doc_id"],
            len(token_ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    assert collect_sorted_by_id(piece_round_trip(spark, sample_folder)) == list(
        map(build_expected_row, sample_docs)
    )
