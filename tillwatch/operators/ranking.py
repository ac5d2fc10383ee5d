"""Top-N selection per group, and upserts built on it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Each task reduces its part of a group to ``n`` rows before the final shuffle. Spark applies this
    optimisation itself up to a configured threshold; above that, a salted first pass does the same.
    """

    def take_top_n(
        candidates_df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    conf = df.sparkSession.conf
    if n > int(conf.get(_GROUP_LIMIT_SETTING)):
        num_buckets = int(conf.get("spark.sql.shuffle.partitions"))
        df = take_top_n(df, [*keys, pmod(xxhash64(*df.columns), num_buckets)])
    return take_top_n(df, keys)


def get_max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top row of each group, sorted descending by ``order_by`` with nulls last."""
    return get_top_n_per_group(
        df, keys, [desc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` merged with ``updates_df``, replacing matches and inserting new keys."""
    old_df = target_df.withColumn("_is_change", lit(False))
    new_df = updates_df.withColumn("_is_change", lit(True))
    return get_max_row_per_group(old_df.unionByName(new_df), keys, ["_is_change"]).drop(
        "_is_change"
    )
