"""Exact repeated-substring detection and removal, using the suffix arrays from ``repeat_scan``.

Texts are processed in full as UTF-8 bytes, and repeats never cross document boundaries. Null text
is treated as empty, and empty input produces no rows. Rows with a null ``doc_id`` are excluded from
matching. Rows with the same id and text count as one document; different texts with the same id
are separate documents, ordered by hash.

``key_variants`` is the number of distinct segments above which a key is split into finer keys. It
limits the data held per task and never affects which bytes are removed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    reverse,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.blocks import annotate_batches, get_group_positions
from tillwatch.llm.hashing import mix64
from tillwatch.llm.repeat_scan import (
    DOCUMENT_KEYS,
    VARIANT_KEYS,
    TaggedSpans,
    to_binary_texts,
    scanned,
    with_span_text,
)
from tillwatch.llm.suffix_array import EnhancedSuffixArray, common_prefix_length
from tillwatch.operators.joins import lookup
from tillwatch.sources.workspace import ScratchTable, materialize


def remove_repeats(
    docs: DataFrame, min_length: int = 100, key_variants: int = 2000
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    An earlier occurrence is in a document with a smaller id, or at a smaller offset in the same
    document (overlaps included). Adds or replaces ``removed``, the ``start`` and exclusive ``end``
    of each merged removed span, and ``kept``, the remaining bytes, which may be cut mid-character.
    All rows and their other columns are preserved, including duplicate rows. Nothing is removed
    from rows with a null id.
    """
    with scanned(
        to_binary_texts(docs),
        _validate_min_length(min_length),
        key_variants,
        _find_duplicate_spans,
    ) as spans:
        duplicates = spans.filter("tag = 0 OR NOT is_first")
        removed_spans = sort_array(collect_list(struct("start", "end"))).alias(
            "removed"
        )
        removals = materialize(
            _merge_spans(duplicates, DOCUMENT_KEYS)
            .groupBy(DOCUMENT_KEYS)
            .agg(removed_spans)
        )

    annotated = (
        docs.drop("removed")
        .withColumn("_version", F.hash("text"))
        .join(
            removals.withColumnRenamed("version", "_version"),
            ["doc_id", "_version"],
            "left",
        )
        .withColumn("removed", coalesce("removed", F.array()))
        .drop("_version")
    )
    input_col = struct(col("text").cast("binary"), "removed")
    return annotate_batches(annotated, input_col, "kept binary", lambda: _remove_spans)


def find_repeat_groups(
    docs: DataFrame, min_length: int = 100, key_variants: int = 2000
) -> DataFrame:
    """Return ``group_id``, ``length``, ``doc_id`` and ``start`` for each maximal repeat occurrence.

    Every repeated ``min_length``-byte substring is reported with all its occurrences, extended in
    both directions while they all match. A long repeat that only concatenates parts of more
    frequent repeats is not reported separately, because near-duplicates produce quadratically many
    of them. Other input columns are ignored.
    """
    texts = to_binary_texts(docs)
    start = col("start")
    with scanned(
        texts, _validate_min_length(min_length), key_variants, _find_group_members
    ) as spans:
        fragments = ScratchTable(spans.drop("is_first").distinct())

    # Segmentation splits a repeat into fragments with the same shape: they occur in the same
    # documents at the same relative offsets.
    with fragments:
        origins = fragments.rows.groupBy("tag").agg(F.min(start).alias("origin"))
        shifted = lookup(fragments.rows, origins, ["tag"]).withColumn(
            "shift", start - col("origin")
        )
        shape = bit_xor(xxhash64(*DOCUMENT_KEYS, "shift")).alias("shape")
        shapes = shifted.groupBy("tag").agg(shape)
        merged = ScratchTable(
            _merge_spans(
                lookup(shifted, shapes, ["tag"]), [*DOCUMENT_KEYS, "shape", "shift"]
            )
        )

    group_id = xxhash64("shape", start - col("shift")).alias("group_id")
    with merged:
        extended = _extend_spans(merged.rows.select("*", group_id), texts)
        length = (col("end") - start).alias("length")
        occurrences = extended.select(
            group_id, length, *DOCUMENT_KEYS, start
        ).distinct()
        return materialize(occurrences.drop("version"))


def _validate_min_length(min_length: int) -> int:
    if min_length < 8:
        raise ValueError("a repeat must have at least eight bytes")
    return min_length


def _find_duplicate_spans(
    variants: pa.RecordBatch, array: EnhancedSuffixArray
) -> TaggedSpans:
    """Return the longest repeat at each entry that also occurs earlier, tagging copies with 1."""
    position_order = np.lexsort((array.is_copy, array.offsets, array.owners))
    ranks = position_order.argsort().tolist()
    max_length_by_rank: dict[int, int] = {}
    for length, low, high in array.maximal_repeats():
        member_ranks = ranks[low:high]
        member_ranks.remove(min(member_ranks))
        for rank in member_ranks:
            max_length_by_rank.setdefault(rank, length)
    entries = position_order[list(max_length_by_rank)]
    lengths = np.array(list(max_length_by_rank.values()), np.int64)
    return TaggedSpans(entries, lengths, array.is_copy[entries].astype(np.int64))


def _find_group_members(
    variants: pa.RecordBatch, array: EnhancedSuffixArray
) -> TaggedSpans:
    """Return all entries of each repeat, tagged with a hash of its first entry and its length."""
    lengths, lows, highs = (
        np.array(list(array.maximal_repeats()), np.int64).reshape(-1, 3).T
    )
    keys, digests = (
        variants[name].to_numpy()[array.owners[lows]] for name in VARIANT_KEYS
    )
    tags = np.zeros(len(lows), np.uint64)
    for component in (keys, digests, array.offsets[lows], lengths):
        tags = mix64(tags + component.astype(np.uint64))
    groups, positions = get_group_positions(highs - lows)
    return TaggedSpans(
        lows[groups] + positions, lengths[groups], tags.view(np.int64)[groups]
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans for each key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _extend_spans(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each group's spans while they all match, e.g. into a more frequent repeat.

    The common prefix of a set of strings equals that of its minimum and maximum. Each iteration
    compares the next bytes on the sides that still match, with a step eight times the previous one.
    """
    is_left = col("is_left")
    extension = col("gained")
    match_length = col("agreed")
    sides = groups.select("group_id").distinct()
    sides = sides.select("*", explode(lit([True, False])).alias("is_left"))
    state = ScratchTable(sides.selectExpr("*", "0L AS gained", "true AS is_open"))
    step = 64
    while not state.rows.filter("is_open").isEmpty():
        probe_start = when(is_left, col("start") - extension - step).otherwise(
            col("end") + extension
        )
        probe_bounds = {
            "start": greatest(probe_start, lit(0)),
            "end": probe_start + step,
        }
        probes = lookup(groups, state.rows.filter("is_open"), ["group_id"], "inner")
        outward_hex = (
            when(is_left, reverse(F.hex("text")))
            .otherwise(F.hex("text"))
            .cast("binary")
        )
        extremes = (
            with_span_text(texts, probes.withColumns(probe_bounds))
            .groupBy("group_id", is_left, extension)
            .agg(F.array(F.min(outward_hex), F.max(outward_hex)).alias("extremes"))
        )
        updated = annotate_batches(
            extremes, "extremes", "agreed long", lambda: _common_prefix_lengths
        ).select("group_id", is_left, extension + match_length, match_length == step)
        with state:
            state, step = (
                ScratchTable(state.rows.filter("NOT is_open").union(updated)),
                8 * step,
            )

    extensions = state.rows.groupBy("group_id").agg(
        F.max(when(is_left, extension)).alias("before"),
        F.max(when(~is_left, extension)).alias("after"),
    )
    extended_bounds = {
        "start": col("start") - col("before"),
        "end": col("end") + col("after"),
    }
    return lookup(groups, extensions, ["group_id"]).withColumns(extended_bounds)


def _common_prefix_lengths(hex_pairs: pa.Array) -> list:
    return [[common_prefix_length(*pair) // 2 for pair in hex_pairs.to_pylist()]]


def _remove_spans(block: pa.StructArray) -> list:
    deduplicated = []
    for text, spans in zip(*(column.to_pylist() for column in block.flatten())):
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), None]
        deduplicated.append(
            b"".join((text or b"")[start:end] for start, end in zip(starts, ends))
        )
    return [deduplicated]
