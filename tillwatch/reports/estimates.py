"""Approximate aggregations with known error, for metrics that need a full shuffle to be exact."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)
from pyspark.sql.types import BinaryType

from tillwatch.operators.frequent import find_frequent_values
from tillwatch.operators.ranking import upsert
from tillwatch.schemas import BIGINT, DATE, STRING, schema
from tillwatch.sources.snapshots import SnapshotTable
from tillwatch.transactions.cleaning import drop_null_timestamps

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}

# 2**14 registers: a sketch of about 8 kB, with a standard error of 0.8 percent.
_SKETCH_BITS = 14
_CHANNEL_DAY_KEYS = ["channel", "transaction_date"]
_SKETCH_SCHEMA = schema(
    channel=STRING, transaction_date=DATE, txn_count=BIGINT, customers=BinaryType()
)


class ActiveCustomerSketches:
    """Persisted HyperLogLog sketches of customer IDs, one per channel and date."""

    def __init__(self, spark: SparkSession, path: str):
        self.sketches = SnapshotTable(spark, path, _SKETCH_SCHEMA)

    def summarise(self, clean_df: DataFrame) -> None:
        """Upsert daily sketches from ``clean_df``, which must contain all rows for its dates."""
        daily_sketches_df = (
            drop_null_timestamps(clean_df)
            .groupBy(_CHANNEL_DAY_KEYS)
            .agg(
                count("*").alias("txn_count"),
                hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
            )
        )
        self.sketches.commit(
            upsert(self.sketches.read(), daily_sketches_df, _CHANNEL_DAY_KEYS)
        )

    def estimate(self, window_days: Sequence[int] = (1, 7, 28)) -> DataFrame:
        """Estimate distinct customers over each trailing window, using only the stored sketches."""
        channel_window = Window.partitionBy("channel").orderBy(
            unix_date("transaction_date")
        )
        merged_sketch = hll_union_agg("customers")
        estimate_cols = [
            hll_sketch_estimate(
                merged_sketch.over(channel_window.rangeBetween(1 - n, 0))
            ).alias(f"customers_{n}d")
            for n in window_days
        ]
        return self.sketches.read().select(
            *_CHANNEL_DAY_KEYS, "txn_count", *estimate_cols
        )


def estimate_amount_quantiles(
    clean_df: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate amount quantiles per channel and type, within a rank error of ``1 / accuracy``."""
    aggregated_df = clean_df.groupBy("channel", "transaction_type").agg(
        count("*").alias("txn_count"),
        percentile_approx("amount", list(quantiles.values()), accuracy).alias(
            "amounts"
        ),
    )
    quantile_cols = {
        name: col("amounts")[index] for index, name in enumerate(quantiles)
    }
    return aggregated_df.withColumns(quantile_cols).drop("amounts")


def find_heavy_hitter_accounts(
    clean_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find payers and payees in at least ``min_share`` of rows. The counts happen to be exact."""
    roles_df = clean_df.select(
        col("account_from").alias("payer"), col("account_to").alias("payee")
    )
    heavy_hitters_df = find_frequent_values(roles_df, min_share)
    return heavy_hitters_df.toDF(
        "account_role", "account_id", "estimated_count", "total_rows"
    )
