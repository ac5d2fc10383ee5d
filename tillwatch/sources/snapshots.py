"""Parquet tables that can be updated atomically from their own contents.

Both table types are double-buffered. An update overwrites the inactive copy, then commits a
journal entry that makes it active. A failure at any point leaves the previous state intact.
"""

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tillwatch.functions.dates import (
    DATE_COLUMN,
    Day,
    collect_epoch_days,
    is_in_dates,
    to_days,
)
from tillwatch.operators.layout import COMPRESSION_CODEC, repartition_by_date
from tillwatch.sources.folders import partition_name
from tillwatch.sources.journal import Entry, Journal
from tillwatch.sources.measuring import write_with_metrics
from tillwatch.sources.tables import create_empty_df


class SnapshotTable:
    """A table that is fully overwritten by each commit."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._journal = Journal(spark, f"{path}/_commits")

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._journal.count()

    def note(self, version: int | None = None) -> Entry:
        """Return the commit metadata for ``version``, defaulting to the latest."""
        return self._journal.entry(version - 1) if version else self._journal.last()

    def read(self) -> DataFrame:
        """Read the current snapshot. It stays valid through the next commit, but not the one after."""
        version = self.version()
        if not version:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._copy(version))

    def commit(self, rows: DataFrame, **note: Any) -> None:
        """Overwrite the table with ``rows``, which may be derived from the current snapshot."""
        inactive_path = self._copy(self.version() + 1)
        rows.select(self._schema.names).write.mode("overwrite").parquet(inactive_path)
        self._journal.append(**note)

    def _copy(self, version: int) -> str:
        return f"{self._path}/copy={version % 2}"


class DatePartitionedSnapshotTable:
    """A table where each commit atomically overwrites a set of transaction date partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._journal = Journal(spark, f"{path}/_commits")

    def read(self, dates: Collection[Day] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions for ``dates``."""
        manifest = self._journal.last()
        partitions = (
            manifest.keys()
            if dates is None
            else manifest.keys() & set(map(partition_name, dates))
        )
        if not partitions:
            return create_empty_df(self._spark, self._schema)
        paths = [
            f"{self._path}/copy={manifest[name]}/{name}" for name in sorted(partitions)
        ]
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(self._schema.names)

    def commit(self, rows: DataFrame, dates: Collection[Day]) -> None:
        """Overwrite the partitions for ``dates`` with ``rows``; dates with no rows become empty."""
        manifest = self._journal.last()
        target_copies = {day: 1 - manifest.pop(partition_name(day), 1) for day in dates}
        in_second_copy = is_in_dates(
            col(DATE_COLUMN), [day for day, copy_id in target_copies.items() if copy_id]
        )
        copy_id = when(in_second_copy, 1).otherwise(0)
        partitioned_df = repartition_by_date(
            rows.select(self._schema.names)
        ).withColumn("copy", copy_id)
        written_dates = to_days(
            write_with_metrics(partitioned_df, self._save, dates=collect_epoch_days())[
                "dates"
            ]
        )
        self._journal.append(
            **manifest,
            **{partition_name(day): target_copies[day] for day in written_dates},
        )

    def _save(self, writer: DataFrameWriter) -> None:
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self._path, "overwrite", ["copy", DATE_COLUMN], COMPRESSION_CODEC
        )
