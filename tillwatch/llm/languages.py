"""Compression-based language identification.

Each language is modelled by a text sample, used as a Zstandard raw-content dictionary. A text has
more and longer matches in its own language's dictionary than in any other, so it compresses best.
"""

import string
from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tillwatch.llm.blocks import Annotator, annotate_batches

UNDETERMINED = "und"

# Caps the number of dictionaries collected and broadcast, regardless of label cardinality.
MAX_LANGUAGES = 250

# Chunks are compressed independently, or a long text would match itself instead of the dictionary.
_CHUNK_BYTES = 2048

_COMPRESSION_LEVEL = 7
_IGNORED_BYTES = (string.digits + string.punctuation).encode()
_WHITESPACE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


def train_dictionaries(
    labelled_docs: DataFrame, max_excerpts: int = 256, excerpt_chars: int = 512
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from a bounded sample of its ``text``.

    Samples up to ``max_excerpts`` excerpts of ``excerpt_chars`` characters per language. Texts and
    offsets are chosen by hash, so duplicates count once and row order does not matter. Rows with a
    null language or no letters are ignored; if no rows remain, the result is empty.
    """
    text = col("text")
    text_hash = xxhash64("text")
    start = pmod(F.hash(text), greatest(length(text) - excerpt_chars, lit(0)) + 1) + 1
    excerpt = struct(
        text_hash.alias("draw"), substring(text, start, excerpt_chars).alias("text")
    )
    samples = (
        labelled_docs.filter(col("lang").isNotNull() & text.rlike(r"\p{L}"))
        .select(
            "lang",
            pmod(text_hash, lit(max_excerpts)).alias("slot"),
            excerpt.alias("excerpt"),
        )
        .groupBy("lang", "slot")
        .agg(F.min("excerpt").alias("excerpt"))
        .groupBy("lang")
        .agg(array_join(sort_array(collect_list("excerpt"))["text"], " "))
        .take(MAX_LANGUAGES + 1)
    )
    if len(samples) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    return {lang: _normalise_text(sample) for lang, sample in sorted(samples)}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on the full ``text``.

    ``lang_pred`` is the language whose dictionary compresses the text best, with ties broken by
    name. ``score`` is its margin, from 0 to 1: the fraction of bytes saved over the next best
    dictionary, or over no dictionary if that does better. A text with a margin below ``min_margin``
    is ``rejected``.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected, as is every
    text if there are no dictionaries. All rows are classified, including duplicates. Existing
    columns with any of the three output names are replaced, and other columns pass through.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def build_annotator() -> Annotator:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dicts.value.items()
        }
        baseline_compressor = _build_compressor(b"")

        def classify_text(text: str | None) -> tuple[str, float, bool]:
            if not (compressors and text and any(map(str.isalpha, text))):
                return UNDETERMINED, 0.0, True
            data = _normalise_text(text)
            sizes = sorted(
                (_size(data, compressor), lang)
                for lang, compressor in compressors.items()
            )
            (best_size, lang), *others = sizes
            next_best_size = min(
                [_size(data, baseline_compressor), *(size for size, _ in others)]
            )
            margin = max(0.0, 1 - best_size / next_best_size)
            return lang, margin, margin < min_margin

        def classify_batch(texts: pa.Array) -> list:
            return list(zip(*map(classify_text, texts.to_pylist())))

        return classify_batch

    return annotate_batches(
        docs,
        "text",
        "lang_pred string, score double, rejected boolean",
        build_annotator,
    )


def _normalise_text(text: str) -> bytes:
    """Lowercase and encode the text, drop ASCII digits and punctuation, and map whitespace to spaces.

    Case, digits, punctuation and layout carry no information about the language.
    """
    return text.lower().encode().translate(_WHITESPACE_TABLE, _IGNORED_BYTES)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=dictionary)


def _size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    starts = range(0, len(data), _CHUNK_BYTES)
    return sum(
        len(compressor.compress(data[start : start + _CHUNK_BYTES])) for start in starts
    )
