"""Community detection by modularity maximisation, using a parallel variant of the Louvain method.

Based on Blondel et al., "Fast unfolding of communities in large networks" (2008). Modularity
subtracts the edge weight expected by chance, so a hub does not merge the whole graph into one
community as it does under plain label propagation.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.operators.joins import lookup
from tillwatch.operators.skew import find_skewed_groups, get_skew_threshold
from tillwatch.sources.tables import explode_records
from tillwatch.sources.workspace import ScratchTable

# Fraction of nodes that move per sweep. If all moved at once, neighbours' labels would oscillate.
_MOVE_FRACTION = 0.7

# Keep sweeping while each sweep adds at least this fraction of the level's modularity gain so far.
_MIN_RELATIVE_GAIN = 0.03

# Bounds on edges per task. Tasks get fewer than the maximum when needed to use every core.
_MAX_EDGES_PER_TASK = 500_000
_MIN_EDGES_PER_TASK = 20_000


@dataclass(frozen=True)
class _PartitionedGraph:
    """One level's graph, with edges (``ties``) cached in ``tasks`` partitions by ``dst`` and ``lot``.

    ``lot`` is a salt. In ``nodes``, ``lots`` is the number of salt buckets: one, or several for a hub.
    """

    ties: DataFrame
    nodes: DataFrame
    tasks: int
    weight: float


def detect_communities(
    edges: DataFrame, min_gain: float = 1e-5, seed: int = 0
) -> DataFrame:
    """Assign each ``node`` a ``community`` id. Edges have a ``weight``; direction is ignored.

    In each sweep, most nodes move to the neighbouring community with the highest modularity gain.
    Once sweeps converge, each community is contracted into a single node for the next level. Stops
    at the first level that improves modularity by less than ``min_gain``. With integer weights, the
    result is deterministic for the given edges and seed.
    """
    if min_gain <= 0:
        raise ValueError("the least gain must be positive")
    # Small integer ids are more compact than names or hashes. Assign them in hash order so that
    # id comparisons do not depend on partitioning.
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    sorted_nodes = nodes.withColumn("hash", xxhash64("node")).orderBy("hash", "node")
    node_ids = ScratchTable(
        sorted_nodes.withColumn("community", monotonically_increasing_id())
    )
    hashes = node_ids.rows.select(col("community").alias("node"), "hash")
    src = col("src")
    dst = col("dst")
    weight = col("weight")
    # Zero-weight self-loops make every node's current community one of its candidates.
    symmetric_edges = _relabel_ends(edges, node_ids.rows).select(
        explode_records(
            {
                "src": start,
                "dst": end,
                "weight": weight if start is not end else weight * 0,
            }
            for start in (src, dst)
            for end in (src, dst)
        )
    )
    with node_ids:
        members, graph = ScratchTable(
            node_ids.rows.drop("hash")
        ), _merge_parallel_edges(symmetric_edges)
        for level in count():
            with _partition_graph(graph, hashes) as partitioned:
                labels, gain = _move_nodes(partitioned, min_gain, f"{seed}/{level}")
            with graph, labels, members:
                relabelled = _relabel(members.rows, "community", labels.rows)
                if gain < min_gain:
                    hash_labels = hashes.withColumnRenamed("hash", "community")
                    return ScratchTable(
                        _relabel(relabelled, "community", hash_labels)
                    ).rows
                members = ScratchTable(relabelled)
                graph = _merge_parallel_edges(_relabel_ends(graph.rows, labels.rows))


def _merge_parallel_edges(edges: DataFrame) -> ScratchTable:
    """Merge parallel edges by summing their weights, and record the total ``weight`` as a metric."""
    weight = F.sum("weight")
    return ScratchTable(
        edges.groupBy("src", "dst").agg(weight.alias("weight")), weight=weight
    )


@contextmanager
def _partition_graph(
    graph: ScratchTable, hashes: DataFrame
) -> Iterator[_PartitionedGraph]:
    """Partition the edges once for all sweeps of a level and cache them until the context exits."""
    spark, rows = graph.rows.sparkSession, graph.rows
    hubs = find_skewed_groups(rows, col("src"), get_skew_threshold(spark))
    for endpoint in ("src", "dst"):
        if hubs is None:
            rows = rows.withColumn(f"{endpoint}_lots", lit(1).cast("long"))
        else:
            bucket_counts = hubs.withColumnsRenamed(
                {"_group": endpoint, "_shares": f"{endpoint}_lots"}
            )
            rows = rows.join(bucket_counts, endpoint, "left").fillna(
                1, [f"{endpoint}_lots"]
            )
    is_self_loop = col("src") == col("dst")
    weight = col("weight")
    num_cores = min(
        spark.sparkContext.defaultParallelism,
        ceil(graph.row_count / _MIN_EDGES_PER_TASK),
    )
    num_partitions = max(2, num_cores, ceil(graph.row_count / _MAX_EDGES_PER_TASK))
    edges = (
        rows.withColumn("lot", _hash_bucket("src", "dst_lots"))
        .repartition(num_partitions, "dst", "lot")
        .cache()
    )
    try:
        # Materialize the cache: the planner only knows its partitioning once it is populated.
        edges.count()
        nodes = edges.groupBy(
            col("dst").alias("node"), col("dst_lots").alias("lots")
        ).agg(
            F.sum(weight).alias("strength"),
            F.sum(when(is_self_loop, weight)).alias("loop"),
        )
        yield _PartitionedGraph(
            edges,
            lookup(nodes, hashes, ["node"]),
            num_partitions,
            graph.metrics["weight"] or 1,
        )
    finally:
        edges.unpersist()


def _move_nodes(
    graph: _PartitionedGraph, min_gain: float, seed: str
) -> tuple[ScratchTable, float]:
    """Run the local moving phase from singleton communities; return the labels and modularity gain.

    If conflicting moves leave no gain, the sweep is rolled back and the move fraction is halved.
    """
    best = _assessed(graph, graph.nodes.withColumn("community", col("node")))
    initial_modularity = best.metrics["modularity"]
    move_fraction = _MOVE_FRACTION
    for sweep in count():
        required_gain = max(
            min_gain,
            _MIN_RELATIVE_GAIN * (best.metrics["modularity"] - initial_modularity),
        )
        if move_fraction * best.metrics["promised"] < required_gain:
            break
        sample_bucket = pmod(xxhash64("hash", lit(f"{seed}/{sweep}")), lit(1000))
        # Always move the node with the highest gain so that sampling cannot produce a no-op sweep.
        should_move = (sample_bucket < 1000 * move_fraction) | (
            col("node") == best.metrics["keenest"]
        )
        new_community = when(should_move, col("choice")).otherwise(col("community"))
        candidate = _assessed(
            graph,
            best.rows.select(*graph.nodes.columns, new_community.alias("community")),
        )
        gain = candidate.metrics["modularity"] - best.metrics["modularity"]
        best, worse = (candidate, best) if gain > 0 else (best, candidate)
        worse.discard()
        if gain <= 0:
            move_fraction /= 2
        elif gain < required_gain:
            break
    return best, best.metrics["modularity"] - initial_modularity


def _assessed(graph: _PartitionedGraph, labels: DataFrame) -> ScratchTable:
    """Add each node's ``choice``: the community where its edge weight most exceeds the expected weight.

    Metrics include the current ``modularity`` and ``promised``, the gain if moves were independent.
    """
    is_own = col("is_own")
    strength = col("strength")
    total_weight = graph.weight
    candidates = _get_candidate_communities(graph, labels)
    other_strength = col("total") - strength * is_own.cast("int")
    excess = col("tie") - strength * (other_strength / total_weight)
    own_excess = F.max(when(is_own, excess))
    scored = candidates.groupBy(graph.nodes.columns).agg(
        F.max(when(is_own, col("community"))).alias("community"),
        max_by("community", struct(excess, is_own, "community")).alias("choice"),
        (own_excess + F.max("loop") - strength * (strength / total_weight)).alias(
            "part"
        ),
        (2 * (F.max(excess) - own_excess)).alias("promise"),
    )

    def sum_normalised(column: str) -> Column:
        # Decimal sums are order-independent, so no decision depends on partitioning.
        return zeroifnull(
            F.sum((col(column) / total_weight).cast("decimal(28, 20)"))
        ).cast("double")

    max_gain_node = max_by("node", struct("promise", "node"))
    return ScratchTable(
        scored,
        modularity=sum_normalised("part"),
        promised=sum_normalised("promise"),
        keenest=max_gain_node,
    )


def _get_candidate_communities(
    graph: _PartitionedGraph, labels: DataFrame
) -> DataFrame:
    """Return each node's adjacent communities, with edge weight (``tie``) and ``total`` strength.

    Labels are joined to the pre-partitioned edges, so edges are shuffled only once, by source node.
    """

    def replicate_per_salt(nodes: DataFrame) -> DataFrame:
        salts = explode(sequence(lit(0), col("lots") - 1))
        return nodes.withColumn("lot", salts).hint("shuffle_hash")

    community_strengths = labels.groupBy("community").agg(
        F.sum("strength").alias("total")
    )
    dst_labels = lookup(labels, community_strengths, ["community"]).withColumnRenamed(
        "node", "dst"
    )
    edge_weight = (
        when(col("src") != col("dst"), col("weight")).otherwise(0).alias("tie")
    )
    node = col("src").alias("node")
    salt = _hash_bucket("community", "src_lots").alias("lot")
    return (
        graph.ties.join(replicate_per_salt(dst_labels), ["dst", "lot"])
        .select(salt, node, "community", "total", edge_weight)
        .repartition(graph.tasks, "node", "lot")
        .groupBy("node", "lot", "community")
        .agg(zeroifnull(F.sum("tie")).alias("tie"), F.max("total").alias("total"))
        .join(
            replicate_per_salt(labels.withColumnRenamed("community", "own")),
            ["node", "lot"],
        )
        .withColumn("is_own", col("community") == col("own"))
    )


def _hash_bucket(column: str, bucket_count_col: str) -> Column:
    return pmod(xxhash64(column), col(bucket_count_col))


def _relabel_ends(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return _relabel(_relabel(edges, "src", labels), "dst", labels)


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its community id."""
    mapping = labels.select(col("node").alias(column), col("community").alias("_label"))
    return (
        lookup(rows, mapping, [column]).withColumn(column, col("_label")).drop("_label")
    )
