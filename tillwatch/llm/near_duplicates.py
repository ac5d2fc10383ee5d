"""Group near-duplicate documents with MinHash LSH, without enumerating all pairs in a bucket.

1. Documents with identical shingle sets are deduplicated to a single node.
2. Each node is hashed to one bucket per signature band. Each bucket produces a star graph, with an
   edge from its most central member to every other member. Edges are verified on the full sets.
3. Two members can be similar even if neither is similar to the hub, so members of buckets that
   still span several components go through an exact prefix filter for cross-component pairs.

All steps are joins and aggregations, so no task holds an entire bucket in memory.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    row_number,
    struct,
)

from tillwatch.llm.blocks import Annotator, annotate_batches
from tillwatch.llm.minhash import OnePermutationHasher, compute_shingle_sets
from tillwatch.operators.graphs.components import connected_components
from tillwatch.operators.joins import lookup
from tillwatch.sources.workspace import ScratchTable, materialize, materialize_scoped


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents match if their Jaccard similarity is at least ``percent``%.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands. With
    the defaults, that is 3e-6 at the threshold and below 1e-12 for s >= 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and the percentage from 1 to 100")


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Whole texts are compared after splitting on ASCII whitespace and lowercasing A to Z. A text
    shorter than one shingle becomes a single shingle. Null texts and texts without words have no
    shingles and no matches. Rows with a null id never match and are always kept. Rows with the same
    id count as one document, which matches anything that one of its texts matches. Other columns
    are ignored, and empty input returns no rows.
    """
    return materialize_scoped(
        lambda: _build_groups(docs.select("doc_id", "text"), config)
    ).rows


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    If several rows have the kept id, keep the one whose text sorts first. All null-id rows are kept.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, config).filter("NOT kept").select("doc_id")
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )
    deduplicated = (
        docs.filter(col("doc_id").isNotNull())
        .select("doc_id", struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("text", col("row.text"))
        .withColumn("turn", row_num)
        .filter("turn = 1")
        .select("row.*")
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def _build_groups(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    signatures = materialize(_compute_signatures(texts, config))
    valid_signatures = signatures.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    members = materialize(_get_bucket_members(valid_signatures))
    shingle_sets = materialize(
        _compute_candidate_shingles(texts, members, config.shingle_words)
    )

    edges = materialize(
        _verify_pairs(_build_star_edges(members), shingle_sets, config).union(
            _copies(valid_signatures)
        )
    )
    components = materialize(connected_components(edges))
    labelled = _add_component_labels(
        signatures.withColumn("node", col("doc_id")), components
    )

    unresolved_sets = shingle_sets.join(
        _find_unresolved_nodes(members, components), "node"
    )
    prefixes = materialize(_extract_prefixes(unresolved_sets, config))
    cross_edges = ScratchTable(
        _verify_pairs(_find_prefix_candidates(prefixes), shingle_sets, config)
    )
    if cross_edges.row_count:
        merged = connected_components(
            cross_edges.rows.selectExpr("src_label src", "dst_label dst")
        )
        labelled = _add_component_labels(
            labelled.withColumn("node", col("label")), merged
        )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "label component_id", "doc_id <=> label kept"
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, shingle set digest and LSH buckets."""

    def make_annotator() -> Annotator:
        hasher = OnePermutationHasher(config.bands, config.band_rows)

        def hash_batch(batch: pa.Array) -> list:
            shingle_sets = compute_shingle_sets(batch, config.shingle_words)
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            return [
                [len(shingles) for shingles in shingle_sets],
                digests,
                hasher.buckets(shingle_sets),
            ]

        return hash_batch

    signature_schema = "n_shingles long, digest binary, buckets array<long>"
    return annotate_batches(texts, "text", signature_schema, make_annotator).drop(
        "text"
    )


def _copies(signatures: DataFrame) -> DataFrame:
    """Return an edge to each exact duplicate from the smallest id with the same shingle set."""
    digest_groups = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("src"), count("*").alias("n")
    )
    duplicates = lookup(signatures, digest_groups.filter("n > 1"), ["digest"], "inner")
    return duplicates.select("src", col("doc_id").alias("dst"))


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket ``size`` for buckets with several distinct sets."""
    nodes = signatures.groupBy("digest", "buckets").agg(F.min("doc_id").alias("node"))
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return lookup(members, shared_buckets, ["bucket"], "inner")


def _compute_candidate_shingles(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` only for nodes that share a bucket, as sets are larger than the texts."""

    def shingle_batch(batch: pa.Array) -> list:
        return [
            [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(batch, shingle_words)
            ]
        ]

    nodes = members.select("node").distinct()
    candidates = texts.toDF("node", "text").join(nodes, "node", "left_semi").distinct()
    return annotate_batches(
        candidates, "text", "shingles array<long>", lambda: shingle_batch
    ).drop("text")


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Build an edge from each bucket's hub to every other member.

    The hub is the member with the largest total bucket size. Among edited copies, that is the least
    edited one, which is similar to the most other members.
    """
    centrality = F.sum("size").over(Window.partitionBy("node"))
    ranked = members.withColumn("rank", struct(-centrality, "node"))
    hubs = ranked.groupBy("bucket").agg(F.min("rank")["node"].alias("src"))
    edges = lookup(members, hubs, ["bucket"], "inner").select(
        "src", col("node").alias("dst")
    )
    return edges.filter("src != dst").distinct()


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the (``src``, ``dst``) pairs whose exact Jaccard similarity meets the threshold."""
    joined = lookup(pairs, shingle_sets.toDF("dst", "theirs"), ["dst"], "inner")
    joined = lookup(joined, shingle_sets.toDF("src", "ours"), ["src"], "inner")
    # The union size is the sum of both set sizes minus the intersection size.
    intersection_size = F.size(array_intersect("ours", "theirs")).cast("long")
    total_size = F.size("ours").cast("long") + F.size("theirs")
    is_similar = (
        100 + config.percent
    ) * intersection_size >= config.percent * total_size
    return joined.filter(is_similar).select(pairs.columns)


def _add_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``label``: the component id of each ``node``, or its own id if it has no edges."""
    joined = lookup(df, components, ["node"])
    return joined.withColumn("label", coalesce("component", "node")).drop("component")


def _find_cross_component_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return the ``key_col`` values that occur in several components, with their ``frequency``."""
    spans_components = (F.min("label") < F.max("label")).alias("spans")
    key_stats = df.groupBy(key_col).agg(count("*").alias("frequency"), spans_components)
    return key_stats.filter("spans").drop("spans")


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Find nodes in buckets that may have missed edges. Two-node buckets are already verified."""
    labelled = _add_component_labels(members.filter("size > 2"), components)
    unresolved = lookup(
        labelled, _find_cross_component_keys(labelled, "bucket"), ["bucket"], "inner"
    )
    return unresolved.select("node", "label").distinct()


def _extract_prefixes(shingle_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each set's prefix: shingles that could be the rarest one shared with a similar set.

    Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Two sets
    share at most their rarest common shingle and the more frequent ones, which gives ``reach``, an
    upper bound on the size of a similar set. Only cross-component matches matter, so shingles that
    occur in a single component are dropped.
    """
    size, percent = col("size"), config.percent
    shingles = shingle_sets.select(
        "node",
        "label",
        F.hash("shingles").alias("version"),
        F.size("shingles").cast("long").alias("size"),
        "shingles",
    ).select("node", "label", "version", "size", explode("shingles").alias("shingle"))
    frequency_window = Window.partitionBy("node", "version").orderBy(
        desc("frequency"), "shingle"
    )
    return (
        lookup(
            shingles,
            _find_cross_component_keys(shingles, "shingle"),
            ["shingle"],
            "inner",
        )
        .withColumn("overlap", row_number().over(frequency_window).cast("long"))
        .filter(100 * col("overlap") >= percent * size)
        .withColumn("reach", floor((100 + percent) * col("overlap") / percent) - size)
        .select("shingle", "node", "label", "size", "reach")
    )


def _find_prefix_candidates(prefixes: DataFrame) -> DataFrame:
    """Find cross-component pairs that pass the prefix filter, with the smaller set as ``src``.

    Each set is first joined to per-component summaries, which avoids generating pairs within a
    large component.
    """
    larger = prefixes.toDF("shingle", "dst", "dst_label", "dst_size", "dst_reach")
    smaller = prefixes.filter("size <= reach")
    smaller = smaller.toDF("shingle", "src", "src_label", "src_size", "src_reach")
    summaries = smaller.groupBy("shingle", "src_label").agg(
        F.min("src_size").alias("src_size"), F.max("src_reach").alias("src_reach")
    )
    size_filter = "src_size <= least(dst_size, dst_reach) AND dst_size <= src_reach"
    candidates = (
        lookup(larger, summaries, ["shingle"], "inner")
        .filter(f"src_label != dst_label AND {size_filter}")
        .drop("src_size", "src_reach")
    )
    pairs = lookup(candidates, smaller, ["shingle", "src_label"], "inner").filter(
        size_filter
    )
    return pairs.select("src", "dst", "src_label", "dst_label").distinct()
