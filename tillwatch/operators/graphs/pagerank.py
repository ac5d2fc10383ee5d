"""Weighted PageRank.

Dangling nodes (those without outgoing edges) all distribute their rank identically, so they are
lumped into one pool node with an edge to every node, following Ipsen and Selee, "PageRank
Computation, with Special Attention to Dangling Nodes" (2007). Each iteration is then one join and
one aggregation, with no separate global sum of dangling rank.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from tillwatch.operators.joins import lookup
from tillwatch.operators.skew import get_skew_threshold
from tillwatch.sources.tables import explode_records, create_literal_df
from tillwatch.sources.workspace import ScratchTable

_ITERATIONS_PER_CHECKPOINT = 5

# Iterations use generated node ids starting at 0, so -1 cannot collide with a real node.
_POOL_NODE_ID = -1

_SENDER_KEYS = ["sender", "shard"]


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each ``node``'s ``rank`` after a fixed number of iterations from uniform ranks.

    ``edges`` has one row per pair, with a positive ``weight``. A node distributes its rank over its
    outgoing edges by weight; a dangling node distributes it evenly over all nodes. Ranks sum to 1.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    with ScratchTable(edges) as graph:
        nodes = ScratchTable(_build_nodes(graph.rows))
        transition_table = ScratchTable(_build_transitions(graph.rows, nodes))
    with transition_table:
        # Partition and sort the transitions once so that each iteration only shuffles the ranks.
        transitions = (
            transition_table.rows.repartition(*_SENDER_KEYS)
            .sortWithinPartitions(*_SENDER_KEYS)
            .persist()
        )
        try:
            ranks = _iterate(transitions, iterations, damping)
        finally:
            transitions.unpersist()
    return ranks.join(nodes.rows, "number").select("node", "rank")


def _iterate(transitions: DataFrame, iterations: int, damping: float) -> DataFrame:
    is_from_pool = col("sender") == _POOL_NODE_ID
    # The pool links to all nodes uniformly, so its edges also carry the teleportation term.
    contribution = col("share") * (
        damping * col("rank") + when(is_from_pool, 1 - damping).otherwise(0)
    )
    shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    rank_sum = F.sum("given").alias("rank")

    contributions = transitions.filter(is_from_pool).withColumn("given", col("share"))
    checkpoints = []
    for iteration in range(iterations):
        ranks = contributions.groupBy("holder", "shards").agg(rank_sum)
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            checkpoints.append(ScratchTable(ranks))
            ranks = checkpoints[-1].rows
        sender_ranks = ranks.select(col("holder").alias("sender"), shard, "rank")
        contributions = transitions.join(
            sender_ranks.hint("merge"), _SENDER_KEYS
        ).withColumn("given", contribution)
    result = ScratchTable(
        contributions.groupBy(col("receiver").alias("number")).agg(rank_sum)
    )
    for checkpoint in checkpoints:
        checkpoint.discard()
    return result.rows


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its id (``number``), out-degree (``degree``) and out-weight (``out``)."""
    endpoints = explode_records(
        [
            {"node": col("src"), "weight": col("weight")},
            {"node": col("dst"), "weight": None},
        ]
    )
    outgoing_aggs = count("weight").alias("degree"), F.sum("weight").alias("out")
    nodes = edges.select(endpoints).groupBy("node").agg(*outgoing_aggs)
    return nodes.withColumn("number", monotonically_increasing_id())


def _build_transitions(edges: DataFrame, nodes: ScratchTable) -> DataFrame:
    """Return the graph and pool edges, each with its transition probability as ``share``.

    ``holder`` is the node that redistributes the ``receiver``'s rank: the receiver itself, or the pool
    if it is dangling. A hub's edges are salted across several ``shards``, with its rank replicated to each.
    """
    node_id = col("number")
    has_out_edges = col("degree") > 0
    node_count = max(nodes.row_count, 1)
    degree = when(has_out_edges, col("degree")).otherwise(node_count)
    num_shards = (degree / get_skew_threshold(edges.sparkSession)).cast("int") + 1
    receivers = nodes.rows.select(
        col("node").alias("dst"),
        node_id.alias("receiver"),
        when(has_out_edges, node_id).otherwise(_POOL_NODE_ID).alias("holder"),
        num_shards.alias("shards"),
    )
    with_src_stats = lookup(edges, nodes.rows.withColumnRenamed("node", "src"), ["src"])
    # A zero-weight self-loop keeps the pool in the rank table when there are no dangling nodes.
    self_loop = {
        "receiver": _POOL_NODE_ID,
        "holder": _POOL_NODE_ID,
        "weight": 0.0,
        "out": 1.0,
    }
    num_pool_shards = node_count // get_skew_threshold(edges.sparkSession) + 1
    pool_edge = create_literal_df(
        edges.sparkSession, [self_loop | {"shards": num_pool_shards}]
    )
    return (
        lookup(with_src_stats, receivers, ["dst"])
        .unionByName(receivers, allowMissingColumns=True)
        .unionByName(pool_edge, allowMissingColumns=True)
        .select(
            coalesce(node_id, lit(_POOL_NODE_ID)).alias("sender"),
            pmod(F.hash("receiver"), num_shards).alias("shard"),
            "receiver",
            "holder",
            "shards",
            coalesce(col("weight") / col("out"), lit(1 / node_count)).alias("share"),
        )
    )
