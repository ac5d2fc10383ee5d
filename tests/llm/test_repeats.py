"""Tests for repeated substring detection and removal against a brute-force window search."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)
from tillwatch.llm.queries import repeated_passages
from tillwatch.llm.repeats import remove_repeats, find_repeat_groups
from tillwatch.llm.segments import cut
from tillwatch.llm.suffix_array import EnhancedSuffixArray


def reference_removals(texts, window_size):
    """Return the removed spans and retained bytes for each text, computed by brute force."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removal_mask[start : start + window_size] = b"\x01" * window_size
            seen.add(window)
        retained = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\x00+", removal_mask)
        )
        results.append(
            ([match.span() for match in re.finditer(b"\x01+", removal_mask)], retained)
        )
    return results


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.text("ab\x00", min_size=8, max_size=24).map(str.encode),
        min_size=1,
        max_size=6,
    )
)
def test_maximal_repeats_match_brute_force(strings):
    strings = [*strings, strings[0][1:] + b"ab", b"b" + strings[-1]]
    occurrences = defaultdict(set)
    for string_index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 8, len(string) + 1):
                occurrences[string[start:end]].add((string_index, start))
    non_maximal = {
        substring
        for repeat, positions in occurrences.items()
        for substring in (repeat[1:], repeat[:-1])
        if len(occurrences.get(substring, ())) == len(positions)
    }
    expected = [
        (len(repeat), sorted(positions))
        for repeat, positions in occurrences.items()
        if len(positions) > 1 and repeat not in non_maximal
    ]

    suffix_array = EnhancedSuffixArray(
        pa.array(strings), np.zeros(len(strings), bool), 8
    )
    entries = list(zip(suffix_array.owners.tolist(), suffix_array.offsets.tolist()))
    actual = [
        (length, sorted(entries[low:high]))
        for length, low, high in suffix_array.maximal_repeats()
    ]
    assert sorted(actual) == sorted(expected)


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab", max_size=80), min_size=1, max_size=5), st.booleans())
def test_identical_windows_share_key_but_not_segment(texts, refine):
    segments = cut(pa.array(texts), 20, [8], np.empty(0, np.int64))
    if refine:
        segments = cut(pa.array(texts), 20, [8, 14, 20], np.sort(segments.keys[::2]))
    positions, key_by_window = [], {}
    for text_index, start, length, key, _ in zip(*segments):
        offsets = range(start, start + length - 19)
        windows = {texts[text_index][offset : offset + 20] for offset in offsets}
        assert len(windows) == len(offsets)
        assert all(key_by_window.setdefault(window, key) == key for window in windows)
        positions += [(text_index, offset) for offset in offsets]
    expected = [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 19)
    ]
    assert sorted(positions) == expected


@pytest.mark.parametrize("length, key_variants", [(100, 2000), (100, 3), (12, 10)])
def test_removals_match_brute_force(spark, length, key_variants):
    rng = random.Random(length)
    passage = generate_text(rng, 60, "cc")
    line = generate_text(rng, 10)
    base_text = generate_text(rng, 120)
    digits = "".join(rng.choices("0123456789", k=199))
    texts = [
        *(
            f"{generate_text(rng, 20)} {passage} {generate_text(rng, 9)} {line} {generate_text(rng, 9)}"
            for _ in range(40)
        ),
        *(apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(40)),
        *("".join(rng.choices("ab", [20, 1], k=300)) for _ in range(10)),
        *(
            f"<{digits[:100]}>",
            f"[{digits[:100]}]",
            f"<{digits[100:]}>",
            f"[{digits[100:]}]",
        ),
        *("z" * 100, "y" * 101, "xw" * 400, passage[:70], passage[70:]),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = collect_sorted_by_id(
        remove_repeats(documents(spark, texts), length, key_variants)
    )
    assert [(row.removed, row.kept) for row in rows] == reference_removals(
        texts, length
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 250_000)
    text = generate_text(rng, 40, "bb")
    ids = [-1, 1, 1, 2, 2, None]
    texts = [f"{long_text}|{long_text[:500]}", text, text, text, "other", text]
    docs = add_conflicting_columns(
        documents(spark, texts, ids), "removed", "kept", "version", "start", "key"
    )
    rows = remove_repeats(docs).collect()
    expected_texts = [f"{long_text}|", text, text, "", "other", text]
    actual = [(row.doc_id, row.kept.decode()) for row in rows]
    assert sorted(actual, key=str) == sorted(zip(ids, expected_texts), key=str)
    assert {(row.version, row.start, row.extra) for row in rows} == {("unrelated",) * 3}


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert find_repeat_groups(documents(spark, [])).collect() == []


def test_repeat_groups_are_maximal_and_include_all_occurrences(spark):
    rng = random.Random(2)
    first, second, suffix = (generate_text(rng, size) for size in (300, 40, 50))
    texts = [f"A{first}B", f"CC{first}D{first}E"]
    texts += [f"F{second}{suffix}G", f"{second}{suffix}", f"H{second}I"]
    groups = defaultdict(set)
    for row in find_repeat_groups(
        documents(spark, [*texts, texts[0]], [0, 1, 2, 3, 4, 0])
    ).collect():
        repeat = texts[row.doc_id][row.start : row.start + row.length]
        groups[row.group_id, repeat].add((row.doc_id, row.start))

    assert len({group_id for group_id, _ in groups}) == len(groups) == 3
    assert {repeat: positions for (_, repeat), positions in groups.items()} == {
        first: {(0, 1), (1, 2), (1, len(first) + 3)},
        second + suffix: {(2, 1), (3, 0)},
        second: {(2, 1), (3, 0), (4, 1)},
    }


def test_sample_corpus_digests_match_reference(spark, sample_folder, sample_docs):
    texts = [doc["text"] or "" for doc in sample_docs]
    expected = [
        (
            size := len(text.encode()),
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for text, (spans, retained) in zip(texts, reference_removals(texts, 100))
    ]
    assert [
        row[1:] for row in collect_sorted_by_id(repeated_passages(spark, sample_folder))
    ] == expected
