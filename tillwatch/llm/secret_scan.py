"""Finding and redacting secrets, by patterns and by how badly a tokenizer packs a string.

A vocabulary learned from ordinary text covers words and code with three or more characters a
token, but random strings with less than two. That exposes keys for which there is no pattern.
Digests and identifiers pack badly too, so they are excluded before the test.
"""

import base64
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from tillwatch.llm.blocks import Annotator, annotate_batches

# The kinds of secret that patterns find. A pattern's last group is the secret, which counts if it
# has at least so many characters.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# The strings whose token efficiency is tested.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"

# Random by design, yet public: MD5, SHA-1 and SHA-2 digests, integrity hashes, UUIDs and ULIDs.
_NON_SECRET_PATTERN = re.compile(
    r"""(?i:(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|(?:[0-9a-f]{32}){2,4}))
    |(?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+=*
    |(?i:[a-z/_-]*[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})
    |[0-7][0-9A-HJKMNP-TV-Z]{25}""",
    re.VERBOSE,
)

# One part of a name or path: a word in one case or in camel case, a number, or both in that order.
_IDENTIFIER_PART_PATTERN = re.compile(
    r"(?:[A-Z]++|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)[0-9]*+"
)

# How the byte-level vocabularies split a text before they merge its bytes.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging is quadratic in the length of an unbroken run, so long strings are counted in parts.
_MAX_TOKENIZED_CHARS = 1000

MAX_CHARS_PER_TOKEN = 2.0

Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each one in the whole ``text``.

    Places count code points, and the end is exclusive. The kinds are those of ``PATTERNS``, and
    ``random`` for a string that none of those covers and that has fewer than
    ``max_chars_per_token`` under the tiktoken ranks in ``vocabulary_path``. Spans are ordered by
    start, then by kind in that order; those of different kinds may overlap. A null or empty text
    has none. Every row is scanned, also a repeated one, and other columns pass through; one named
    ``secrets`` is replaced.

    The span of an assignment is its value. With ``whole_matches`` it starts at the keyword.
    """
    vocabulary = Path(vocabulary_path).read_bytes()

    def prepare() -> Annotator:
        scanner = _SecretScanner(vocabulary, max_chars_per_token, whole_matches)
        return lambda texts: [scanner.scan(texts)]

    return annotate_batches(
        docs, "text", "secrets array<struct<kind:string,start:int,end:int>>", prepare
    )


def redact_secrets(
    docs: DataFrame,
    vocabulary_path: str,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Put ``placeholder`` in the place of each secret in ``text``, and add ``n_redacted``.

    Secrets are those of ``find_secrets``; overlapping ones count as one. A text without any stays
    as it is, also a null one. No row is dropped, and a column ``n_redacted`` is replaced.
    """
    vocabulary = Path(vocabulary_path).read_bytes()

    def prepare() -> Annotator:
        scanner = _SecretScanner(vocabulary, max_chars_per_token)

        def redact(texts: pa.Array) -> list:
            redacted = texts.to_pylist()
            counts = [0] * len(texts)
            for row, spans in enumerate(scanner.scan(texts)):
                if spans:
                    parts = list(_split_around_spans(redacted[row], spans))
                    redacted[row], counts[row] = placeholder.join(parts), len(parts) - 1
            return [redacted, counts]

        return redact

    return annotate_batches(docs, "text", "text string, n_redacted long", prepare)


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """The parts of ``text`` before, between and after the spans."""
    reached = 0
    for _, start, end in spans:
        if start >= reached:
            yield text[reached:start]
        reached = max(reached, end)
    yield text[reached:]


class _SecretScanner:
    """A vocabulary loaded in a task."""

    def __init__(
        self, vocabulary: bytes, max_chars_per_token: float, whole_matches: bool = False
    ):
        lines = map(bytes.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "secret-scan",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._max_chars_per_token = max_chars_per_token
        self._whole_matches = whole_matches

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        # One pass of an automaton clears most texts, several times faster than the searches would.
        anything = "|".join(
            [CANDIDATE_PATTERN, *(f"(?:{pattern})" for pattern, _ in PATTERNS.values())]
        )
        suspects = pc.match_substring_regex(texts, anything).to_pylist()
        return [
            self._spans(text.as_py()) if hit else []
            for text, hit in zip(texts, suspects)
        ]

    def _spans(self, text: str) -> list[Span]:
        spans = [
            (kind, *match.span(0 if self._whole_matches else match.lastindex))
            for kind, (pattern, shortest) in PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[match.lastindex]) >= shortest
        ]
        spans.sort(key=lambda span: span[1])
        starts = [start for _, start, _ in spans]
        reached = list(accumulate((end for _, _, end in spans), max, initial=0))
        for match in re.finditer(CANDIDATE_PATTERN, text):
            is_covered = reached[bisect_right(starts, match.start())] >= match.end()
            if not is_covered and self._is_random(match[0]):
                spans.append(("random", *match.span()))
        return sorted(spans, key=lambda span: span[1])

    def _is_random(self, string: str) -> bool:
        if _NON_SECRET_PATTERN.fullmatch(string) or all(
            map(_IDENTIFIER_PART_PATTERN.fullmatch, re.split("[+/_=-]", string))
        ):
            return False
        parts = (
            string[at : at + _MAX_TOKENIZED_CHARS]
            for at in range(0, len(string), _MAX_TOKENIZED_CHARS)
        )
        n_tokens = sum(len(self._encoding.encode_ordinary(part)) for part in parts)
        return len(string) < self._max_chars_per_token * n_tokens
