"""Partition a corpus across suffix arrays so that identical windows are co-located.

1. Texts are split into segments such that identical windows have the same key (see ``segments``).
   Hot keys with too many distinct segments, such as at the edge of a common passage, are refined.
2. A segment with a unique key contains no repeat. This drops most before any text is shuffled.
3. Identical segments are deduplicated to one variant, regardless of how often they occur.
4. Each task builds enhanced suffix arrays over the variants of its keys and scans them for maximal
   repeats (see ``suffix_array``). The repeats are joined back to every occurrence of their variant.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_distinct, desc, struct, when
from pyspark.sql.types import StructType

from tillwatch.llm.blocks import blocks, get_group_positions
from tillwatch.llm.segments import cut
from tillwatch.llm.suffix_array import EnhancedSuffixArray
from tillwatch.operators.joins import lookup
from tillwatch.sources.workspace import ScratchTable

# The version is a hash of the text that distinguishes rows with the same id.
DOCUMENT_KEYS = ["doc_id", "version"]
VARIANT_KEYS = ["key", "digest"]

# Caps the broadcast list of hot keys at 8 MB. Beyond the cap, the keys with the fewest variants are
# not refined; none of them can account for more than 1 / MAX_HOT_KEYS of all variants.
MAX_HOT_KEYS = 1_000_000

_SAMPLES_PER_HOT_KEY = 10
_TEXT_BLOCK_BYTES = 1 << 20
_ARRAY_BLOCK_BYTES = 1 << 19


class TaggedSpans(NamedTuple):
    """Spans starting at suffix array ``entries``, each tagged with a numeric reason code."""

    entries: np.ndarray
    lengths: np.ndarray
    tags: np.ndarray


SpanFinder = Callable[[pa.RecordBatch, EnhancedSuffixArray], TaggedSpans]


def to_binary_texts(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id, add ``version`` and cast ``text`` to binary."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("version"),
        col("text").cast("binary").alias("text"),
    )


@contextmanager
def scanned(
    texts: DataFrame, window: int, key_variants: int, report: SpanFinder
) -> Iterator[DataFrame]:
    """Yield the spans ``report`` finds in the suffix arrays, at every occurrence of their variant.

    Rows have the document keys, ``start``, ``end``, ``tag`` and ``is_first``, which marks a
    variant's first occurrence. Within each key, variants are ordered by first occurrence.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for variants in _rebatch_by_key(batches):
            is_duplicated = variants["copied"].to_numpy(zero_copy_only=False)
            suffix_array = EnhancedSuffixArray(variants["text"], is_duplicated, window)
            entries, lengths, tags = report(variants, suffix_array)
            span_variants = variants.select([*VARIANT_KEYS, "first"]).take(
                suffix_array.owners[entries]
            )
            spans = {
                "offset": suffix_array.offsets[entries],
                "length": lengths,
                "tag": tags,
            }
            yield pa.record_batch(
                dict(zip(span_variants.schema.names, span_variants.columns)) | spans
            )

    location = struct(*DOCUMENT_KEYS, "start", "end")

    def find_spans(segments: DataFrame) -> ScratchTable:
        first = F.min(location).alias("first")
        is_duplicated = (F.min(location) < F.max(location)).alias("copied")
        with ScratchTable(
            segments.groupBy(VARIANT_KEYS).agg(first, is_duplicated)
        ) as unique_segments:
            first_occurrences = unique_segments.rows.select(
                *VARIANT_KEYS, "copied", "first.*"
            )
            variants = ScratchTable(with_span_text(texts, first_occurrences))
        span_schema = StructType.fromDDL("offset long, length long, tag long")
        with variants:
            return ScratchTable(
                variants.rows.select(
                    *VARIANT_KEYS, location.alias("first"), "copied", "text"
                )
                .repartition("key")
                .sortWithinPartitions("key", "first")
                .mapInArrow(
                    scan_partition,
                    StructType(
                        [*unique_segments.rows.drop("copied").schema, *span_schema]
                    ),
                )
            )

    # Materialize each step to release its shuffle files before the next step writes its own.
    with (
        ScratchTable(_find_shared_segments(texts, window, key_variants)) as segments,
        find_spans(segments.rows) as spans,
    ):
        start = col("start") + col("offset")
        yield lookup(segments.rows, spans.rows, VARIANT_KEYS, "inner").select(
            *DOCUMENT_KEYS,
            start.alias("start"),
            (start + col("length")).alias("end"),
            "tag",
            (col("first") == location).alias("is_first"),
        )


def with_span_text(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each span's ``text`` from ``start`` to ``end``, truncated at the end of the document."""

    def extract_span_text(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _TEXT_BLOCK_BYTES):
            span_batch = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
            doc_texts = block["text"].to_pylist()
            doc_indices, _ = get_group_positions(
                block["wanted"].value_lengths().to_numpy()
            )
            starts, ends = (
                span_batch[name].to_numpy().tolist() for name in ("start", "end")
            )
            span_texts = [
                doc_texts[doc_idx][start:end]
                for doc_idx, start, end in zip(doc_indices, starts, ends)
            ]
            yield span_batch.append_column("text", pa.array(span_texts, pa.binary()))

    # Collect each document's spans into one row so the join does not copy its text for every span.
    spans_by_doc = spans.groupBy(DOCUMENT_KEYS).agg(
        collect_list(struct(spans.columns)).alias("wanted")
    )
    joined = (
        texts.join(spans_by_doc, DOCUMENT_KEYS)
        .dropDuplicates(DOCUMENT_KEYS)
        .select("text", "wanted")
    )
    return joined.mapInArrow(
        extract_span_text, StructType([*spans.schema, texts.schema["text"]])
    )


def _get_ngram_lengths(window: int) -> list[int]:
    """Return increasing n-gram lengths, ending at the full window, where each key has one variant."""
    return sorted({max(8, window * percent // 100) for percent in (32, 64, 92, 100)})


def _find_hot_keys(texts: DataFrame, window: int, key_variants: int) -> np.ndarray:
    """Estimate from a sample which keys have more than ``key_variants`` variants."""

    def extract_variant_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _TEXT_BLOCK_BYTES):
            for ngram_length in _get_ngram_lengths(window)[:-1]:
                segments = cut(
                    block["text"], window, [ngram_length], np.empty(0, np.int64)
                )
                yield pa.record_batch(
                    {"key": segments.keys, "digest": segments.digests}
                )

    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / key_variants)
    hot_keys = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(extract_variant_keys, "key long, digest long")
        .groupBy("key")
        .agg(count_distinct("digest").alias("variants"))
        .filter(col("variants") > fraction * key_variants)
        .orderBy(desc("variants"))
        .limit(MAX_HOT_KEYS)
    )
    return np.sort(hot_keys.toArrow()["key"].to_numpy())


def _find_shared_segments(
    texts: DataFrame, window: int, key_variants: int
) -> DataFrame:
    """Return the segments whose key occurs more than once, without their text."""
    hot_keys = texts.sparkSession.sparkContext.broadcast(
        _find_hot_keys(texts, window, key_variants)
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _TEXT_BLOCK_BYTES):
            segments = cut(
                block["text"], window, _get_ngram_lengths(window), hot_keys.value
            )
            _, first_indices, counts = np.unique(
                segments.keys, return_index=True, return_counts=True
            )
            partial_counts = np.zeros(len(segments.keys), np.int32)
            partial_counts[first_indices] = counts
            columns = {
                "doc_id": block["doc_id"].take(segments.owners),
                "version": block["version"].take(segments.owners),
                "start": segments.starts.astype(np.int32),
                "end": (segments.starts + segments.lengths).astype(np.int32),
                "key": segments.keys,
                "digest": segments.digests,
                "tally": partial_counts,
            }
            yield pa.record_batch(columns)

    # Within a block, the first segment of each key carries that key's count. The rest are already
    # known to share their key, so they are salted to avoid skew from frequent keys.
    salt = when(col("tally") == 0, F.hash("doc_id", "start"))
    schema = (
        "doc_id long, version int, start int, end int, key long, digest long, tally int"
    )
    return (
        texts.mapInArrow(extract_segments, schema)
        .withColumn("total", F.sum("tally").over(Window.partitionBy("key", salt)))
        .filter("total != 1")
        .drop("tally", "total")
    )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``key`` into small batches without splitting a key across batches."""
    pending = []
    for block in blocks(batches, _ARRAY_BLOCK_BYTES):
        keys = block["key"].to_numpy()
        if last_key_start := int(keys.searchsorted(keys[-1])):
            yield pa.concat_batches([*pending, block.slice(0, last_key_start)])
            pending = []
        pending.append(block.slice(last_key_start))
    if pending:
        yield pa.concat_batches(pending)
