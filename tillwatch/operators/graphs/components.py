"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from tillwatch.operators.joins import lookup
from tillwatch.sources.workspace import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``, omitting isolated nodes."""
    oriented_edges = edges.filter(col("src") != col("dst")).select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    current = _contract_edges(oriented_edges)
    while current.metrics["moves"]:
        previous = current
        current = _contract_edges(current.rows)
        previous.discard()
    members = current.rows.select(
        col("high").alias("node"), col("low").alias("component")
    )
    return members.union(current.rows.select("low").distinct().select("low", "low"))


def _contract_edges(edges: DataFrame) -> ScratchTable:
    """Run one large-star/small-star round. ``moves`` is 0 once all edges point to component minima."""
    high = col("high")
    low = col("low")
    min_neighbour = col("lowest")
    large_star = lookup(edges, _get_min_neighbours(edges, "low"), ["low"]).select(
        high,
        coalesce(min_neighbour, low).alias("low"),
        min_neighbour.isNotNull().alias("moved"),
    )
    small_star = lookup(
        large_star, _get_min_neighbours(large_star, "high"), ["high"]
    ).select(
        when(low == min_neighbour, high).otherwise(low).alias("high"),
        min_neighbour.alias("low"),
        (col("moved") | (low != min_neighbour)).alias("moved"),
    )
    deduplicated = small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))
    return ScratchTable(deduplicated, moves=count_if("moved"))


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", join_key)
    )
