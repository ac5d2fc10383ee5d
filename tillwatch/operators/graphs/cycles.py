"""Detection of directed three-node cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, struct, when

from tillwatch.operators.joins import lookup
from tillwatch.sources.tables import explode_records
from tillwatch.sources.workspace import materialize


def find_three_cycles(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per directed three-node cycle within each group, with its edges as ``legs``.

    ``edges`` must be unique on ``src``, ``dst`` and ``group_cols``, with no self-loops.

    Each cycle is found only from its lowest-degree node, by pairing an incoming edge with an outgoing
    edge and joining the closing edge. This avoids enumerating all neighbour pairs of a hub: with m
    edges, no node has more than sqrt(2m) neighbours of equal or higher degree.
    """
    oriented = materialize(_orient_by_degree(edges, group_cols))
    edge_struct = struct(*(name for name in edges.columns if name not in group_cols))
    incoming = oriented.filter(~col("ascends")).select(
        *group_cols,
        col("dst").alias("start"),
        col("src").alias("dst"),
        edge_struct.alias("last"),
    )
    outgoing = oriented.filter("ascends").select(
        *group_cols,
        col("src").alias("start"),
        col("dst").alias("src"),
        edge_struct.alias("first"),
    )
    two_hop_paths = outgoing.join(incoming, [*group_cols, "start"])
    closing_edges = oriented.select(
        *group_cols, "src", "dst", edge_struct.alias("middle")
    )
    cycles = two_hop_paths.join(closing_edges, [*group_cols, "src", "dst"])
    return cycles.select(*group_cols, array("first", "middle", "last").alias("legs"))


def _orient_by_degree(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``ascends``: whether ``src`` has a lower degree than ``dst``, breaking ties by node id.

    Keeps only edges between nodes that have both incoming and outgoing edges.
    """
    edges = materialize(edges)
    endpoints = explode_records(
        [{"node": col("src"), "sends": True}, {"node": col("dst"), "sends": False}]
    )
    degrees = (
        edges.select(*group_cols, endpoints)
        .groupBy(*group_cols, "node")
        .agg(count("*").alias("degree"), count_if("sends").alias("outgoing"))
        .filter(col("outgoing").between(1, col("degree") - 1))
    )
    for endpoint in ("src", "dst"):
        degree = degrees.select(
            *group_cols,
            col("node").alias(endpoint),
            col("degree").alias(f"_{endpoint}"),
        )
        edges = lookup(edges, degree, [*group_cols, endpoint], "inner")
    ascends_by_id = col("src") < col("dst")
    ascends_by_degree = col("_src") < col("_dst")
    ascends = when(col("_src") == col("_dst"), ascends_by_id).otherwise(
        ascends_by_degree
    )
    return edges.withColumn("ascends", ascends).drop("_src", "_dst")
