"""Tests for secret detection by pattern and token efficiency. All credentials here are fake."""

import base64
import hashlib
import random
import re
import string
import uuid

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillwatch.llm.inputs import get_tiktoken_vocabulary_path
from tillwatch.llm.queries import secret_spans
from tillwatch.llm.secret_scan import find_secrets, redact_secrets

# Fake credentials for testing only.
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
RANDOM_KEY = "q7Zp0XvB3nLk9RtY2mWc8JdF"


def found(spark, texts):
    rows = collect_sorted_by_id(
        find_secrets(documents(spark, texts), get_tiktoken_vocabulary_path())
    )
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in rows
    ]


def find_pattern_matches(text, group=2):
    assignment_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    assignments = [
        m for m in re.finditer(assignment_pattern, text, re.I | re.A) if len(m[2]) >= 6
    ]
    matches = [
        *((m.span(group), 0, "assign", 6) for m in assignments),
        *((m.span(), 1, "access", 20) for m in re.finditer("AKIA[A-Z0-9]+", text)),
        *((m.span(), 2, "hex", 24) for m in re.finditer("[0-9a-f]+", text)),
    ]
    matches.sort(key=lambda match: (match[0][0], match[1]))
    return [
        (kind, start, end)
        for (start, end), _, kind, min_length in matches
        if end - start >= min_length
    ]


def test_detection_boundary_cases(spark):
    cases = {
        "🙂 PassWord: 'abcdef' x": [("assign", "abcdef")],
        "password=abcde": [],
        '"apikey"  =  "a.b-c_d"': [("assign", "a.b-c_d")],
        "token\t= abcdefgh": [],
        "toKen = abcdefgh": [],
        "secret=token: abcdefgh": [],
        ACCESS_KEY: [("access", ACCESS_KEY)],
        ACCESS_KEY[:-1]: [],
        "af" * 12: [("hex", "af" * 12)],
        "af" * 11 + "a": [],
        "a1" * 11 + "a": [("random", "a1" * 11 + "a")],
        f"token={'b2' * 12}": [("assign", "b2" * 12), ("hex", "b2" * 12)],
        f"use {RANDOM_KEY}.": [("random", RANDOM_KEY)],
        f"use {RANDOM_KEY[:19]}.": [],
        f"secret = {RANDOM_KEY}": [("assign", RANDOM_KEY)],
    }
    assert dict(zip(cases, found(spark, list(cases)))) == cases


def test_pattern_spans_match_reference(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "passwd",
        "=",
        ":",
        " ",
        "'",
        "é🙂",
        "AKIA",
        "0A1B2C3D",
        "abcdef12",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    for row in find_secrets(
        documents(spark, texts), get_tiktoken_vocabulary_path()
    ).collect():
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == find_pattern_matches(row.text)


def test_detects_random_keys(spark):
    rng = random.Random(3)
    alphabet = string.ascii_letters + string.digits
    keys = [
        *("".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(200)),
        *(
            base64.b64encode(rng.randbytes(rng.randint(18, 48))).decode()
            for _ in range(200)
        ),
        *(base64.b32encode(rng.randbytes(20)).decode() for _ in range(100)),
    ]
    secrets_per_doc = found(spark, [f"see {key} here" for key in keys])
    assert sum(
        secrets == [("random", key)] for secrets, key in zip(secrets_per_doc, keys)
    ) >= 0.97 * len(keys)


def test_digests_identifiers_and_long_words_are_not_flagged(spark):
    rng = random.Random(4)
    texts = [
        *(str(uuid.UUID(bytes=rng.randbytes(16))) for _ in range(20)),
        *(
            hashlib.new(name, b"x").hexdigest().upper()
            for name in ("md5", "sha1", "sha256")
        ),
        "sha384-" + base64.b64encode(rng.randbytes(48)).decode(),
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean XMLHttpRequestUpload2Handler",
        "max_bytes_per_batch_v2 /usr/lib/x86_64-linux-gnu/libz 12345678901234567890123",
        "Donaudampfschifffahrtsgesellschaft " + "-" * 40,
    ]
    assert found(spark, texts) == [[]] * len(texts)


def test_redaction_handles_edge_case_rows(spark):
    filler = generate_text(random.Random(5), 400_000)
    secret_text = f"é token={'c3' * 12}-x and {RANDOM_KEY}"
    texts = [
        *EDGE_CASE_TEXTS,
        f"{filler} {ACCESS_KEY}",
        secret_text,
        secret_text,
        secret_text,
    ]
    ids = [*range(len(texts) - 2), len(texts) - 3, None]
    docs = add_conflicting_columns(
        documents(spark, texts, ids), "secrets", "n_redacted"
    )

    redacted_df = redact_secrets(docs, get_tiktoken_vocabulary_path())

    expected = [
        *EDGE_CASE_TEXTS,
        f"{filler} [SECRET]",
        *["é token=[SECRET] and [SECRET]"] * 3,
    ]
    counts = [0] * len(EDGE_CASE_TEXTS) + [1, 2, 2, 2]
    rows = collect_sorted_by_id(
        find_secrets(redacted_df, get_tiktoken_vocabulary_path())
    )
    assert [(row.doc_id, row.text, row.n_redacted) for row in rows] == [
        *zip(ids, expected, counts)
    ]
    assert all(row.secrets == [] and row.extra == "unrelated" for row in rows)


def test_handles_empty_input(spark):
    assert (
        find_secrets(documents(spark, []), get_tiktoken_vocabulary_path()).collect()
        == []
    )
    assert (
        redact_secrets(documents(spark, []), get_tiktoken_vocabulary_path()).collect()
        == []
    )


def test_sample_corpus_digests_match_reference(spark, sample_folder, sample_docs):
    def build_expected_row(doc):
        spans = find_pattern_matches(doc["text"] or "", group=0)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
            0,
        )

    assert collect_sorted_by_id(secret_spans(spark, sample_folder)) == list(
        map(build_expected_row, sample_docs)
    )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    # Fake credentials for testing only.
    cases = {
        "🙂 PassWord: 'abcdef' x": (1, 0, 0, "assign:2:19"),
        "password = abcde": (0, 0, 0, ""),
        f"token={'b2' * 12}": (1, 0, 1, "assign:0:30,hex:6:30"),
        f"my_api_key={ACCESS_KEY}": (1, 1, 0, "assign:3:31,access:11:31"),
        None: (0, 0, 0, ""),
    }
    documents(spark, list(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        row[1:6] for row in collect_sorted_by_id(secret_spans(spark, str(tmp_path)))
    ] == [
        (*counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        for *counts, spans_str in cases.values()
    ]
