"""The skew threshold and sample-based detection of skewed groups.

These estimates affect only how work is distributed across tasks, never the results.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, greatest, lit, rand

GROUP_ROWS_SETTING = "spark.tillwatch.groupRows"

# Limits the broadcast table of skewed groups to a few megabytes.
MAX_SKEWED_GROUPS = 100_000

_SAMPLES_PER_SPLIT = 20


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is considered skewed and is split."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "100000"))


def estimate_large_groups(
    df: DataFrame, group_hash: Column, rows_per_split: int, weight: Column | int = 1
) -> DataFrame:
    """Estimate from a sample which groups have more than ``rows_per_split`` rows.

    The result has each group's 64-bit ``group_hash`` in ``_group`` and the number of splits it
    needs in ``_shares``. Each input row counts as ``weight`` rows. Only the largest
    ``MAX_SKEWED_GROUPS`` groups are returned; the rest stay unsplit, and none of them can hold more
    than ``1 / MAX_SKEWED_GROUPS`` of all rows.
    """
    sample_interval = max(1.0, rows_per_split / _SAMPLES_PER_SPLIT)
    num_splits = ceil(
        F.sum(greatest(lit(weight), lit(sample_interval))) / rows_per_split
    )
    return (
        df.filter(rand(seed=0) * sample_interval < weight)
        .groupBy(group_hash.alias("_group"))
        .agg(num_splits.alias("_shares"))
        .filter("_shares > 1")
        .orderBy("_shares", ascending=False)
        .limit(MAX_SKEWED_GROUPS)
    )


def find_skewed_groups(
    df: DataFrame, group_hash: Column, rows_per_split: int
) -> DataFrame | None:
    """Collect :func:`estimate_large_groups` into a broadcast DataFrame; return None if empty."""
    skewed_groups = estimate_large_groups(df, group_hash, rows_per_split).collect()
    if not skewed_groups:
        return None
    table = pa.Table.from_pylist([group.asDict() for group in skewed_groups])
    return broadcast(df.sparkSession.createDataFrame(table))
