"""Many-to-one lookup joins and filters on hashed transaction IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

# Limits the broadcast in :func:`filter_by_batch_ids` to 64 MB.
MAX_BROADCAST_IDS = 2_000_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    There is no broadcast hint because lookup tables grow with the data. Spark broadcasts
    ``lookup_df`` if it is under the session's threshold; otherwise it shuffles both sides and
    splits skewed partitions. Skew handling requires both sides to be shuffled for the join itself,
    which the null-safe comparison ensures even for a table just aggregated by the same keys.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_by_batch_ids(
    history_df: DataFrame, batch_df: DataFrame, batch_row_count: int, how: str = "semi"
) -> DataFrame:
    """Return the rows of ``history_df`` whose ``transaction_id`` hash appears in ``batch_df``.

    An "anti" join returns the unmatched rows instead. For a typical batch the hashes are broadcast,
    so the history is filtered during the scan without a shuffle. Above ``MAX_BROADCAST_IDS`` rows,
    Spark chooses the join strategy.
    """
    hashes_df = batch_df.select(xxhash64("transaction_id").alias("_id_hash")).distinct()
    return filter_by_id_hashes(history_df, hashes_df, batch_row_count, how)


def find_duplicate_id_hashes(df: DataFrame) -> DataFrame:
    """Return the duplicated ``transaction_id`` hashes, for use with :func:`filter_by_id_hashes`."""
    counts_df = df.groupBy(xxhash64("transaction_id").alias("_id_hash")).count()
    return counts_df.filter(col("count") > 1).drop("count")


def filter_by_id_hashes(
    df: DataFrame, hashes_df: DataFrame, max_hashes: int, how: str = "semi"
) -> DataFrame:
    """Filter like :func:`filter_by_batch_ids`, given at most ``max_hashes`` distinct hashes."""
    if max_hashes <= MAX_BROADCAST_IDS:
        hashes_df = broadcast(hashes_df)
    return df.join(hashes_df, xxhash64("transaction_id") == col("_id_hash"), how)
