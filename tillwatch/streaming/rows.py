"""Row-level streams that emit each row in the micro-batch it arrives in, regardless of lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.operators.joins import lookup
from tillwatch.operators.layout import repartition_by_date
from tillwatch.schemas import (
    DOUBLE,
    FEED_SCHEMA,
    STORED_CLEAN_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.outbox import Outbox
from tillwatch.streaming.base import StreamJob
from tillwatch.transactions.cleaning import clean, with_processed_at
from tillwatch.transactions.rules import (
    DEFAULT_THRESHOLDS,
    RuleLimits,
    select_flag_reason,
    row_rules,
)

ROW_ALERT_SCHEMA = schema(
    transaction_id=STRING,
    txn_timestamp=TIMESTAMP,
    customer_id=STRING,
    account_from=STRING,
    amount=DOUBLE,
    status=STRING,
    flag_reason=STRING,
    account_type=STRING,
    account_tier=STRING,
)


class CleaningStream(StreamJob):
    """Appends clean rows to the date-partitioned directory ``clean``.

    The output is a plain directory, so it can be compacted whenever the stream is stopped.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.clean = DatePartitionedFolder(spark, f"{root}/clean", STORED_CLEAN_SCHEMA)

    def plan(self, source_df: DataFrame) -> DataStreamWriter:
        clean_df = with_processed_at(clean(source_df)).select(STORED_CLEAN_SCHEMA.names)
        return clean_df.writeStream.foreachBatch(self._append)

    def result(self) -> DataFrame:
        return self.clean.read().select(STORED_CLEAN_SCHEMA.names)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self.clean.append_once(repartition_by_date(batch_df), f"batch {batch_id}")


class RowAlertStream(StreamJob):
    """Appends rows that match a row-level rule to ``alerts``, enriched with master data."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        accounts: DataFrame,
        customers: DataFrame,
        thresholds: RuleLimits = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, root)
        self._types = accounts.select(
            col("account_id").alias("account_from"), "account_type"
        )
        self._tiers = customers.select("customer_id", "account_tier")
        self._limits = thresholds

    def plan(self, source_df: DataFrame) -> DataStreamWriter:
        reason = select_flag_reason(row_rules(self._limits))
        alerts_df = (
            clean(source_df)
            .filter(reason.isNotNull())
            .withColumn("flag_reason", reason)
        )
        alerts_df = lookup(
            lookup(alerts_df, self._types, ["account_from"]),
            self._tiers,
            ["customer_id"],
        )
        writer = alerts_df.select(ROW_ALERT_SCHEMA.names).writeStream.format("parquet")
        return writer.option("path", f"{self.root}/alerts")

    def result(self) -> DataFrame:
        return self.spark.read.schema(ROW_ALERT_SCHEMA).parquet(f"{self.root}/alerts")


class DeduplicationStream(StreamJob):
    """Appends clean rows to ``first_seen``, dropping duplicates of previously delivered rows.

    Duplicates can arrive arbitrarily far apart, so ``dropDuplicates`` would need unbounded state.
    Instead, each batch is compared against the existing output rows with the same IDs.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._seen = Outbox(
            spark, f"{root}/first_seen", schema(FEED_SCHEMA, txn_timestamp=TIMESTAMP)
        )

    def plan(self, source_df: DataFrame) -> DataStreamWriter:
        return clean(source_df).writeStream.foreachBatch(
            lambda batch_df, _: self._seen.offer(batch_df)
        )

    def result(self) -> DataFrame:
        return self._seen.read()
