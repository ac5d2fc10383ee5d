"""Entry points that run the streaming jobs on historical data from a directory of input tables.

The history is replayed into the stream's input directory in batches. To simulate scheduled runs,
the job starts after each batch, resumes from its checkpoint, processes the new data and stops.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.archive import restore_uploads
from tillwatch.sources.landing import read_landing_zone_stream
from tillwatch.sources.replay import deliver_batches, split_by_position
from tillwatch.sources.tables import read_table
from tillwatch.sources.workspace import new_folder
from tillwatch.streaming.base import StreamJob, read_feed_stream
from tillwatch.streaming.flagging import FlaggingStream
from tillwatch.streaming.rows import CleaningStream, DeduplicationStream, RowAlertStream
from tillwatch.streaming.settlements import SettlementStream
from tillwatch.streaming.totals import ChannelFailures, DailyTotals
from tillwatch.transactions.layers import raw_rows


def stream_clean_files(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Clean CSV uploads as they arrive in the landing zone, in any order."""
    landing_dir = new_folder(spark, "landing")
    job = CleaningStream(spark, new_folder(spark, "stream"))
    archive_df = read_table(spark, data_dir, "landing_files")
    for uploads_df in split_by_position(archive_df, F.hash("file_path"), batches):
        restore_uploads(uploads_df, landing_dir)
        job.catch_up(read_landing_zone_stream(spark, landing_dir))
    return job.result().drop("processed_at")


def stream_row_alerts(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Alert immediately on large, off-hours and round amounts, with account type and customer tier."""
    accounts = read_table(spark, data_dir, "account_master")
    customers = read_table(spark, data_dir, "customer_master")
    job = RowAlertStream(spark, new_folder(spark, "stream"), accounts, customers)
    return _replay_stream(job, data_dir, batches)


def stream_flag_transactions(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Apply all five fraud rules to the transactions that land within two hours."""
    return _replay_stream(
        FlaggingStream(spark, new_folder(spark, "stream")), data_dir, batches
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Deduplicate redelivered rows in the stream, keeping rows whose values changed."""
    return _replay_stream(
        DeduplicationStream(spark, new_folder(spark, "stream")), data_dir, batches
    )


def stream_daily_totals(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Maintain daily totals per channel, updating them when late transactions arrive."""
    return _replay_stream(
        DailyTotals(spark, new_folder(spark, "stream")), data_dir, batches
    )


def stream_channel_failures(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Monitor each channel's failure rate over a one-hour sliding window and alert on outages."""
    return _replay_stream(
        ChannelFailures(spark, new_folder(spark, "stream")), data_dir, batches
    )


def stream_settlement_match(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Match pending transactions with their final status, and report those unsettled for a day."""
    return _replay_stream(
        SettlementStream(spark, new_folder(spark, "stream")), data_dir, batches
    )


def _replay_stream(job: StreamJob, data_dir: str, batches: int) -> DataFrame:
    feed_dir = new_folder(job.spark, "feed")
    for _ in deliver_batches(raw_rows(job.spark, data_dir), feed_dir, batches):
        job.catch_up(read_feed_stream(job.spark, feed_dir))
    return job.result()
