"""Streaming aggregations that maintain tables of running totals."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillwatch.operators.ranking import upsert
from tillwatch.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, TIMESTAMP, schema
from tillwatch.sources.snapshots import SnapshotTable
from tillwatch.streaming.base import LATENESS_SECONDS, StreamJob, is_on_time
from tillwatch.transactions.cleaning import clean, drop_null_timestamps
from tillwatch.transactions.statuses import is_failed, is_successful


class StreamingAggregation(StreamJob):
    """A streaming aggregation whose changed groups are upserted into ``table`` after each batch.

    The upserted rows are totals rather than deltas, so replaying a batch is idempotent.
    """

    columns: StructType
    keys: Sequence[str]

    settings = {
        # Rows are partially aggregated before the shuffle, and key cardinality is low at any volume.
        "spark.sql.shuffle.partitions": "2",
        # Empty micro-batches change no totals, and state eviction can wait for the next batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = SnapshotTable(spark, f"{root}/table", self.columns)

    @abstractmethod
    def aggregate(self, clean_df: DataFrame) -> DataFrame:
        """Aggregate the stream of clean rows into the rows of the output table."""

    def plan(self, source_df: DataFrame) -> DataStreamWriter:
        totals_df = self.aggregate(clean(source_df))
        return totals_df.writeStream.outputMode("update").foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._table.read()

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self._table.commit(
            upsert(self._table.read(), updates_df, self.keys), batch=batch_id
        )


class DailyTotals(StreamingAggregation):
    """Totals per date and channel. Late rows are never dropped; state grows by four rows a day."""

    keys = ("transaction_date", "channel")
    columns = schema(
        transaction_date=DATE,
        channel=STRING,
        txn_count=BIGINT,
        total_volume=DOUBLE,
        max_transaction=DOUBLE,
        successful_count=BIGINT,
        failed_count=BIGINT,
    )

    def aggregate(self, clean_df: DataFrame) -> DataFrame:
        return (
            drop_null_timestamps(clean_df)
            .groupBy(*self.keys)
            .agg(
                count("*").alias("txn_count"),
                F.sum("amount").alias("total_volume"),
                F.max("amount").alias("max_transaction"),
                count_if(is_successful()).alias("successful_count"),
                count_if(is_failed()).alias("failed_count"),
            )
        )


class ChannelFailures(StreamingAggregation):
    """Failure rate of on-time rows per channel, over a one-hour window sliding every 15 minutes.

    An alarm is raised when a window has at least ``min_rows`` rows and more than half of them
    failed. The source must deliver rows in ``landed_at`` order.
    """

    keys = ("channel", "window_start")
    columns = schema(
        channel=STRING,
        window_start=TIMESTAMP,
        txn_count=BIGINT,
        failed_count=BIGINT,
        failed_share=DOUBLE,
        is_alarm=BOOLEAN,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_rows: int = 10,
        lateness_seconds: int = LATENESS_SECONDS,
    ):
        super().__init__(spark, root)
        self._min_rows = min_rows
        self._lateness = lateness_seconds

    def aggregate(self, clean_df: DataFrame) -> DataFrame:
        # Watermark on arrival time so that one producer's clock skew cannot close all windows early.
        # No on-time row has an event time before the watermark, so copy the watermark metadata to
        # txn_timestamp. Spark then evicts a window's state once the watermark reaches its end.
        on_time_df = clean_df.filter(is_on_time(self._lateness))
        on_time_df = on_time_df.withWatermark("landed_at", f"{self._lateness} seconds")
        on_time_df = on_time_df.withMetadata(
            "txn_timestamp", on_time_df.schema["landed_at"].metadata
        )
        txn_count = count("*")
        failed_count = count_if(is_failed())
        return (
            on_time_df.select("channel", "status", "txn_timestamp")
            .groupBy("channel", window("txn_timestamp", "1 hour", "15 minutes"))
            .agg(
                txn_count.alias("txn_count"),
                failed_count.alias("failed_count"),
                (failed_count / txn_count).alias("failed_share"),
                ((txn_count >= self._min_rows) & (2 * failed_count > txn_count)).alias(
                    "is_alarm"
                ),
            )
            .withColumn("window_start", col("window.start"))
            .select(self.columns.names)
        )
