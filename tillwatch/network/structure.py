"""Structural analysis of the payment graph: connectivity, fund tracing, centrality and communities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
)

from tillwatch.functions.amounts import is_finite, sum_where
from tillwatch.operators.graphs.arrivals import compute_earliest_arrivals
from tillwatch.operators.graphs.communities import detect_communities
from tillwatch.operators.graphs.components import connected_components
from tillwatch.operators.graphs.pagerank import pagerank
from tillwatch.operators.joins import lookup
from tillwatch.sources.workspace import materialize
from tillwatch.transactions.cleaning import drop_null_timestamps
from tillwatch.transactions.rules import DEFAULT_THRESHOLDS, RuleLimits, row_rules
from tillwatch.transactions.statuses import is_successful

_EDGE_COLUMN_MAPPING = {"account_from": "src", "account_to": "dst"}

# Only weight ratios matter. Scaling by a power of two preserves them exactly and prevents overflow.
_WEIGHT_SCALE = 2.0**-64


def find_rings(
    transactions: DataFrame, thresholds: RuleLimits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find rings: connected components over successful high-value or round-amount payments.

    ``transactions`` must already be cleaned. ``ring_id`` is the ring's smallest account id, and
    ``link_count`` is an account's number of direct counterparties in the ring.
    """
    rules = row_rules(thresholds)
    edges = materialize(
        transactions.filter(
            is_successful() & (rules["high_value"] | rules["round_amount"])
        )
        .select(
            least(*_EDGE_COLUMN_MAPPING).alias("src"),
            greatest(*_EDGE_COLUMN_MAPPING).alias("dst"),
        )
        .distinct()
    )
    members = connected_components(edges).toDF("account_id", "ring_id")
    sizes = members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    degrees = (
        edges.select(explode(array("src", "dst")).alias("account_id"))
        .groupBy("account_id")
        .agg(count("*").alias("link_count"))
    )
    return lookup(members, sizes, ["ring_id"]).join(degrees, "account_id")


def trace_funds(
    payments: DataFrame, verdicts: DataFrame, amount_threshold: float = 100_000
) -> DataFrame:
    """Compute the earliest time that funds from confirmed fraud could have reached each account.

    A path starts with a confirmed fraud and continues through payments above ``amount_threshold``
    with strictly increasing timestamps. ``is_direct`` marks direct recipients of a confirmed fraud.
    """
    is_large = col("amount") > amount_threshold
    edges = materialize(
        drop_null_timestamps(payments)
        .join(verdicts.filter("is_fraud"), "transaction_id", "left")
        .filter(col("is_fraud") | is_large)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING | {"txn_timestamp": "time"})
        .select("src", "dst", "time", "amount", "is_fraud")
    )
    seeds = edges.filter("is_fraud").select(col("dst").alias("node"), "time")
    direct_recipients = (
        seeds.select("node").distinct().withColumn("is_direct", lit(True))
    )
    return (
        compute_earliest_arrivals(seeds, edges.filter(is_large))
        .join(direct_recipients, "node", "left")
        .fillna({"is_direct": False})
        .toDF("account_id", "reached_at", "is_direct")
    )


def compute_flow_ranks(
    payments: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Rank accounts by amount-weighted PageRank to identify hubs in the flow of funds."""
    edges = (
        payments.filter(is_finite(col("amount")))
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .groupBy("src", "dst")
        .agg(F.sum(col("amount") * _WEIGHT_SCALE).alias("weight"))
    )
    return pagerank(edges, iterations, damping).toDF("account_id", "flow_rank")


def detect_payment_communities(transactions: DataFrame, seed: int = 0) -> DataFrame:
    """Return one row per account with its community and that community's metrics.

    ``transactions`` has one row per transaction, with ``is_flagged``. Edges are weighted by
    transaction count, and ``community_id`` is the community's smallest account id. ``txn_count``
    counts transactions sent by its accounts; ``internal_share`` is the fraction of those sent
    within the community, and ``flag_rate`` is the percentage flagged.
    """
    edges = materialize(
        transactions.withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"), count_if("is_flagged").alias("flagged"))
    )
    members = materialize(detect_communities(edges, seed=seed))
    sizes = members.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    labelled_edges = lookup(edges, members.toDF("src", "community"), ["src"])
    labelled_edges = lookup(
        labelled_edges, members.toDF("dst", "payee_community"), ["dst"]
    )
    is_internal = col("community") == col("payee_community")
    txn_metrics = labelled_edges.groupBy("community").agg(
        F.sum("weight").alias("txn_count"),
        F.sum("flagged").alias("flagged_count"),
        (sum_where(is_internal, col("weight")) / F.sum("weight")).alias(
            "internal_share"
        ),
        (100 * F.sum("flagged") / F.sum("weight")).alias("flag_rate"),
    )
    metrics = sizes.join(txn_metrics, "community", "left").fillna(
        0, ["txn_count", "flagged_count"]
    )
    return lookup(members.toDF("account_id", "community"), metrics, ["community"]).drop(
        "community"
    )
