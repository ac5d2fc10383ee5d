"""An append-only outbox that deduplicates rows on write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import StructType

from tillwatch.functions.dates import DATE_COLUMN, collect_epoch_days, to_days
from tillwatch.operators.joins import filter_by_batch_ids
from tillwatch.operators.layout import repartition_by_date
from tillwatch.schemas import DATE, schema
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.workspace import ScratchTable


class Outbox:
    """Transactions published to a downstream system, partitioned by ``txn_timestamp`` date.

    A row is appended only if it is not already stored, so retries and replays are idempotent
    however late they occur, and no separate state is needed. Duplicates share a date and ID, so
    only the dates and IDs in the incoming batch are compared.
    """

    def __init__(self, spark: SparkSession, path: str, columns: StructType):
        self._names = columns.names
        self._folder = DatePartitionedFolder(
            spark, path, schema(columns, **{DATE_COLUMN: DATE})
        )

    def read(self) -> DataFrame:
        """Read all rows published so far."""
        return self._folder.read().select(self._names)

    def offer(self, df: DataFrame) -> int:
        """Append the distinct rows of ``df`` that are not yet stored, and return their count."""
        incoming_df = df.select(
            *self._names, to_date("txn_timestamp").alias(DATE_COLUMN)
        )
        with ScratchTable(incoming_df, dates=collect_epoch_days()) as batch:
            existing_df = self._folder.read(to_days(batch.metrics["dates"]))
            new_df = (
                filter_by_batch_ids(existing_df, batch.rows, batch.row_count)
                .withColumn("is_held", lit(True))
                .unionByName(batch.rows.withColumn("is_held", lit(False)))
                .groupBy(incoming_df.columns)
                .agg(F.max("is_held").alias("is_held"))
                .filter(~col("is_held"))
                .drop("is_held")
            )
            return self._folder.append(repartition_by_date(new_df))["row_count"]
