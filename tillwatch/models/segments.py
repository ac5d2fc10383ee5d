"""K-means customer segmentation on activity, payment size, off-hours usage and failure rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from tillwatch.functions.amounts import is_finite
from tillwatch.sources.workspace import ScratchTable
from tillwatch.transactions.rules import row_rules
from tillwatch.transactions.statuses import is_failed

# Scaling by a power of two is exact and prevents overflow when summing extremely large amounts.
_OVERFLOW_SCALE = 2.0**64


def build_customer_features(transactions: DataFrame) -> DataFrame:
    """Compute each customer's transaction count, mean amount, off-hours share and failure rate."""
    return (
        transactions.filter(is_finite(col("amount")))
        .groupBy("customer_id")
        .agg(
            count("*").alias("txn_count"),
            (avg(col("amount") / _OVERFLOW_SCALE) * _OVERFLOW_SCALE).alias(
                "avg_amount"
            ),
            avg(row_rules()["off_hours"].cast("int")).alias("night_share"),
            avg(is_failed().cast("int")).alias("failed_share"),
        )
    )


def assign_segments(
    features: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add each customer's ``segment``, numbered from 0 in ascending order of activity.

    Counts and amounts are log-transformed, and all four features are standardised to give them
    equal weight. Zero-variance features are set to 0.
    """
    feature_exprs = {
        "activity": log("txn_count"),
        "size": log("avg_amount"),
        "night": col("night_share"),
        "failures": col("failed_share"),
    }
    feature_stats = {
        name: struct(avg(expr), when(F.min(expr) < F.max(expr), stddev_pop(expr)))
        for name, expr in feature_exprs.items()
    }
    feature_table = ScratchTable(features, **feature_stats)
    if not feature_table.row_count:
        return feature_table.rows.withColumn("segment", lit(0))

    z_scores = []
    for name, expr in feature_exprs.items():
        mean, stddev = feature_table.metrics[name]
        z_scores.append((expr - mean) / stddev if stddev else lit(0.0))
    scaled = feature_table.rows.withColumn(
        "features", array_to_vector(array(*z_scores))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02).fit(scaled)

    activity = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment = array_position(lit(clusters_by_activity), col("prediction")) - 1
    return model.transform(scaled).select(
        *features.columns, segment.cast("int").alias("segment")
    )
