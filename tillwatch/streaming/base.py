"""Source reader, job lifecycle and late-data policy shared by the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.functions.times import HOUR, add_seconds
from tillwatch.schemas import RAW_SCHEMA
from tillwatch.session import configure, overriding
from tillwatch.sources.landing import MAX_FILE_AGE

LATENESS_SECONDS = 2 * HOUR


def read_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw transactions from the Parquet files that arrive under ``folder``."""
    reader = (
        configure(spark)
        .readStream.schema(RAW_SCHEMA)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def is_on_time(lateness_seconds: int) -> Column:
    """Check that a clean row has an event time and landed at most ``lateness_seconds`` after it."""
    deadline = add_seconds(col("txn_timestamp"), lateness_seconds)
    return (col("landed_at") <= deadline).eqNullSafe(True)


class StreamJob(ABC):
    """Base class for resumable jobs that store their checkpoint, state and output under ``root``."""

    settings: Mapping[str, str] = {}
    """Session config overrides that apply only to this job's streaming query."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    @abstractmethod
    def plan(self, source_df: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink for a stream of raw rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all input processed so far."""

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute", or ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.plan(source_df).option(
            "checkpointLocation", f"{self.root}/_progress"
        )
        with overriding(self.spark, self.settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(source_df).awaitTermination()
