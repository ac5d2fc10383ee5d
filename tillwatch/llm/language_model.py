"""Training and scoring for an n-gram language model backed by log-frequency Bloom filters.

All n-grams in the training texts are counted without pruning, so the model grows with the corpus.
It is stored as a table of shards (see ``count_filter``). A model within the size limit is broadcast
and texts are scored map-side. For a larger model, the distinct keys of each block of texts are
shuffled to the shards instead. Both strategies produce the same scores.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillwatch.llm.blocks import (
    BLOCK_BYTES,
    blocks,
    sizes_to_offsets,
    pack_arrays,
    unpack_arrays,
)
from tillwatch.llm.count_filter import (
    NgramCounts,
    Shard,
    build_shard,
    estimates,
    compute_ngram_keys,
    is_unigram,
    concat_shards,
    get_shard_ids,
)
from tillwatch.sources.workspace import ScratchTable, materialize, materialize_scoped

MAX_BROADCAST_BYTES = 256 << 20

# Lookup keys are larger than their results, so shards are queried in waves, with only one wave's
# keys on disk at a time.
_TASK_WAVES = 2

_SHARD_SCHEMA = "shard long, tokens long, words binary, counts binary, cells binary"
_LOOKUP_RESULT_SCHEMA = "block long, shard long, counts binary, levels binary"
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_MERGE_BATCH_BYTES = 12 << 20


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating an n-gram estimate with the next lower-order estimate.

    A context seen c times gets the weight ``trust * c / (c + prior)``.
    """

    trust: float = 0.5
    prior: float = 100.0

    def __post_init__(self):
        if not (0 <= self.trust < 1 and self.prior > 0):
            raise ValueError(
                "the trust must be from 0 to below 1, and the prior positive"
            )


@dataclass(frozen=True)
class ModelStats:
    """Model order and size, plus the document, token and distinct token counts from training."""

    order: int
    n_shards: int
    documents: int
    tokens: int
    vocabulary: int
    n_bytes: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's materialized shards and summary statistics."""

    shards: DataFrame
    totals: ModelStats


def train_model(
    docs: DataFrame, order: int = 2, shard_text_bytes: int = 1 << 21
) -> LanguageModel:
    """Train a model by counting all n-grams up to ``order`` in the full ``text`` of each row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
    A null or empty text has only that token. Duplicate rows are each counted. One shard is created
    per ``shard_text_bytes`` of text, which bounds the number of keys that a task holds.
    """
    texts = docs.select("text")
    n_docs, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    n_shards = (n_bytes or 0) // shard_text_bytes + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keys, counts = np.unique(
                compute_ngram_keys(block[0], order)[0], return_counts=True
            )
            yield _pack_by_shard(n_shards, keys=keys, counts=counts.astype(np.uint32))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in _group_batches_by_shard(batches):
            keys, counts = _sum_counts_by_key(shard_batches)
            metadata = {"shard": shard_id, "tokens": counts[is_unigram(keys)].sum()}
            yield pa.RecordBatch.from_pylist(
                [metadata | build_shard(keys, counts)._asdict()]
            )

    # Add an empty row per shard so that shards with no keys still appear in the table.
    placeholders = docs.sparkSession.range(n_shards).select("id", lit(b""), lit(b""))
    partial_counts = texts.mapInArrow(
        count_ngrams, "shard long, keys binary, counts binary"
    ).union(placeholders)
    shard_table = ScratchTable(
        _repartition_by_shard(partial_counts, n_shards).mapInArrow(
            build_shards, _SHARD_SCHEMA
        ),
        tokens=F.sum("tokens"),
        word_bytes=F.sum(octet_length("words")),
        all_bytes=F.sum(
            sum(octet_length(field).cast("long") for field in Shard._fields)
        ),
    )
    n_tokens, word_bytes, total_bytes = itemgetter("tokens", "word_bytes", "all_bytes")(
        shard_table.metrics
    )
    stats = ModelStats(order, n_shards, n_docs, n_tokens, word_bytes // 8, total_bytes)
    return LanguageModel(shard_table.rows, stats)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: Smoothing = Smoothing(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text. ``base_score`` is the unigram equivalent,
    with add-0.5 smoothing over the vocabulary plus one unknown word. ``n_known`` counts the tokens
    seen in training. A null or empty text is scored as a single end-of-text token. Duplicate rows
    and null ids are scored normally, and other columns are ignored. A model trained on no documents
    scores every text 0.
    """
    texts = docs.select("doc_id", "text")
    scorer = _Scorer(model.totals, smoothing)
    if model.totals.n_bytes > max_broadcast_bytes:
        return materialize_scoped(
            lambda: _score_with_shuffle(texts, model.shards, scorer)
        ).rows

    sorted_shards = (
        model.shards.orderBy("shard").select(*Shard._fields).toLocalIterator()
    )
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        concat_shards(sorted_shards)
    )

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = NgramCounts(broadcast_shards.value, 0, scorer.totals.n_shards)
        for block in blocks(batches):
            yield pa.record_batch(
                {"doc_id": block[0], **scorer.score(block[1], counts.look_up)}
            )

    try:
        return materialize(texts.mapInArrow(score_blocks, _result_schema(texts)))
    finally:
        broadcast_shards.destroy()


@dataclass(frozen=True)
class _Scorer:
    totals: ModelStats
    smoothing: Smoothing

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return the sorted distinct n-gram keys that ``score`` looks up."""
        return np.unique(
            compute_ngram_keys(texts, self.totals.order)[0], return_counts=True
        )[0]

    def score(self, texts: pa.Array, look_up: Callable) -> dict[str, np.ndarray]:
        ngrams, text_starts = compute_ngram_keys(texts, self.totals.order)
        keys, inverse = np.unique(ngrams, return_inverse=True)
        unigram_counts, *higher_order_counts = estimates(keys, *look_up(keys))[
            inverse
        ].reshape(ngrams.shape)
        unigram_probability = (unigram_counts + 0.5) / (
            self.totals.tokens + 0.5 * (self.totals.vocabulary + 1)
        )
        probability = unigram_probability
        capped_counts = unigram_counts
        for counts in higher_order_counts:
            context_counts = np.roll(capped_counts, 1)
            context_counts[text_starts] = self.totals.documents
            # An n-gram cannot be more frequent than its prefix or suffix, so capping its count
            # removes many Bloom filter false positives.
            capped_counts = np.minimum(
                counts, np.minimum(capped_counts, context_counts)
            )
            weight = self.smoothing.trust / (context_counts + self.smoothing.prior)
            probability = (
                weight * capped_counts + (1 - weight * context_counts) * probability
            )
        return {
            "n_tokens": np.diff(text_starts, append=len(unigram_counts)),
            "n_known": np.add.reduceat(unigram_counts > 0, text_starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probability), text_starts),
            "score": np.add.reduceat(np.log10(probability), text_starts),
        }


def _score_with_shuffle(
    texts: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    """Shuffle each block's distinct keys to their shards, then score it from the lookup results."""
    n_shards = scorer.totals.n_shards

    def build_requests(block: pa.Table) -> pa.Table:
        packed_keys = _pack_by_shard(
            n_shards, keys=scorer.keys(block["text"].combine_chunks())
        )
        return pa.table(packed_keys).append_column(
            "block", pa.repeat(block["block"][0], len(packed_keys))
        )

    def run_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in _group_batches_by_shard(batches):
            first_batch = next(shard_batches)
            shard = Shard(*(first_batch[field][0].as_py() for field in Shard._fields))
            counts = NgramCounts(concat_shards([shard]), shard_id, n_shards)
            for request_batch in blocks(chain([first_batch[1:]], shard_batches)):
                yield _look_up_counts(request_batch, counts)

    def score_block(block: pa.Table, results: pa.Table) -> pa.Table:
        results = results.sort_by("shard")
        counts_and_levels = [
            unpack_arrays(results[name].combine_chunks(), dtype)[0]
            for name, dtype in (("counts", np.int64), ("levels", np.uint8))
        ]
        scores = scorer.score(
            block["text"].combine_chunks(), lambda keys: counts_and_levels
        )
        row_idx = np.repeat(np.arange(len(block)), block["count"].to_numpy())
        return pa.table({"doc_id": block["doc_id"], **scores}).take(row_idx)

    n_rows, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    n_blocks = (8 * n_rows + (n_bytes or 0)) // BLOCK_BYTES + 1

    def group_by_block():
        block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).alias("block")
        partitioned = texts.select(block_id, "doc_id", "text").repartition("block")
        return partitioned.groupBy("block", "doc_id", "text").count().groupBy("block")

    requests = group_by_block().applyInArrow(
        build_requests, "shard long, keys binary, block long"
    )
    requests_and_shards = requests.unionByName(
        shards.drop("tokens"), allowMissingColumns=True
    )
    shards_per_wave = -(-n_shards // _TASK_WAVES)
    wave_results = []
    for first_shard in range(0, n_shards, shards_per_wave):
        wave = requests_and_shards.filter(
            col("shard").between(first_shard, first_shard + shards_per_wave - 1)
        )
        partitioned_wave = _repartition_by_shard(
            wave, shards_per_wave, asc_nulls_first("block")
        )
        wave_results.append(
            materialize(partitioned_wave.mapInArrow(run_lookups, _LOOKUP_RESULT_SCHEMA))
        )
    cogrouped = group_by_block().cogroup(
        reduce(lambda acc, df: acc.union(df), wave_results).groupBy("block")
    )
    return cogrouped.applyInArrow(score_block, _result_schema(texts))


def _repartition_by_shard(
    df: DataFrame, n_shards: int, *sort_cols: Column
) -> DataFrame:
    """Assign shards to partitions round-robin. They are equally sized, so hashing would add skew."""
    n_partitions = min(
        n_shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = df.repartitionById(
        n_partitions, (col("shard") % n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shard", *sort_cols)


def _result_schema(texts: DataFrame) -> str:
    return f"doc_id {texts.schema[0].dataType.simpleString()}, {_SCORES_SCHEMA}"


def _pack_by_shard(n_shards: int, **arrays: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard of the sorted ``keys``, with its slice of each array as binary.

    In a large model nearly every key gets its own row, so rows are always processed in bulk.
    """
    shard_ids = get_shard_ids(arrays["keys"], n_shards)
    offsets = _find_run_offsets(shard_ids)
    packed_columns = {
        name: pack_arrays(values, offsets) for name, values in arrays.items()
    }
    return pa.record_batch({"shard": shard_ids[offsets[:-1]], **packed_columns})


def _find_run_offsets(shard_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))


def _group_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows by shard id into batches of bounded size. The input must be sorted by shard."""
    shard_batches = (
        block[start:end]
        for block in blocks(batches)
        for start, end in pairwise(_find_run_offsets(block["shard"].to_numpy()))
    )
    return groupby(shard_batches, lambda batch: batch["shard"][0].as_py())


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to amortise the cost of merging with all of a shard's keys."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _MERGE_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _sum_counts_by_key(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a shard's partial counts into sorted distinct keys and their total counts."""
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in _coalesce_batches(batches):
        all_keys = np.append(keys, unpack_arrays(batch["keys"], np.uint64)[0])
        all_counts = np.append(counts, unpack_arrays(batch["counts"], np.uint32)[0])
        keys, inverse = np.unique(all_keys, return_inverse=True)
        counts = np.bincount(inverse, all_counts, len(keys)).astype(np.int64)
    return keys, counts


def _look_up_counts(requests: pa.RecordBatch, counts: NgramCounts) -> pa.RecordBatch:
    """Return the unigram counts and higher-order log-frequency levels for each lookup request."""
    keys, offsets = unpack_arrays(requests["keys"], np.uint64)
    unigram_counts, levels = counts.look_up(keys)
    unigram_offsets = sizes_to_offsets(is_unigram(keys))[offsets]
    columns = {
        "block": requests["block"],
        "shard": requests["shard"],
        "counts": pack_arrays(unigram_counts, unigram_offsets),
        "levels": pack_arrays(levels, offsets - unigram_offsets),
    }
    return pa.record_batch(columns)
