"""File-based exports of alerts and customer profiles to downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tillwatch.functions.amounts import sum_where
from tillwatch.operators.ranking import upsert
from tillwatch.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, schema
from tillwatch.sources.outbox import Outbox
from tillwatch.sources.snapshots import SnapshotTable

ALERT_SCHEMA = schema(
    transaction_id=STRING,
    txn_timestamp=TIMESTAMP,
    customer_id=STRING,
    account_from=STRING,
    amount=DOUBLE,
    channel=STRING,
    status=STRING,
    flag_reason=STRING,
)

PROFILE_SCHEMA = schema(
    customer_id=STRING,
    txn_count=BIGINT,
    flagged_count=BIGINT,
    flagged_volume=DOUBLE,
    last_txn_at=TIMESTAMP,
)


def get_alert_outbox(spark: SparkSession, path: str) -> Outbox:
    """Return the outbox that the alerting system reads from."""
    return Outbox(spark, path, ALERT_SCHEMA)


def export_alerts(flagged_df: DataFrame, outbox_path: str) -> int:
    """Append the alerts that are not already in the outbox, and return the number added.

    Redelivered rows are deduplicated, but a changed status, amount or reason raises a new alert.
    """
    return get_alert_outbox(flagged_df.sparkSession, outbox_path).offer(
        flagged_df.filter("is_flagged")
    )


def build_customer_profiles(flagged_df: DataFrame) -> DataFrame:
    """Aggregate activity and risk metrics per customer, across all transaction statuses."""
    return flagged_df.groupBy("customer_id").agg(
        count("*").alias("txn_count"),
        count_if("is_flagged").alias("flagged_count"),
        sum_where(col("is_flagged"), col("amount")).alias("flagged_volume"),
        F.max("txn_timestamp").alias("last_txn_at"),
    )


def find_changed_profiles(sent_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Return the profiles that are new or differ from ``sent_df``, with their ``sync_action``."""
    # The volume is not compared: a floating-point sum varies with the order of its terms.
    tracked_fields = struct("txn_count", "flagged_count", "last_txn_at")
    previous = col("before")
    action = when(previous.isNull(), "insert").when(
        previous != tracked_fields, "update"
    )
    return (
        profiles_df.join(
            sent_df.select("customer_id", tracked_fields.alias("before")),
            "customer_id",
            "left",
        )
        .select("customer_id", action.alias("sync_action"), *PROFILE_SCHEMA.names[1:])
        .filter(col("sync_action").isNotNull())
    )


class ProfileSync:
    """Exports only the profiles that changed since the last sync to the CRM system."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self.sent = SnapshotTable(spark, f"{root}/sent", PROFILE_SCHEMA)

    def sync(self, flagged_df: DataFrame) -> DataFrame:
        """Write the changed profiles to ``export/sync=<number>`` under the root, and return them.

        They are marked as sent only after the write, so an interrupted sync is retried under the
        same number.
        """
        sent_df = self.sent.read()
        changes_df = find_changed_profiles(sent_df, build_customer_profiles(flagged_df))
        path = f"{self._root}/export/sync={self.sent.version() + 1}"
        changes_df.write.mode("overwrite").parquet(path)
        exported_df = self._spark.read.schema(changes_df.schema).parquet(path)
        self.sent.commit(
            upsert(sent_df, exported_df.drop("sync_action"), ["customer_id"])
        )
        return exported_df
