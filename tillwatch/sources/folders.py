"""Parquet folders partitioned by transaction date, such as the clean and flagged layers."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from math import ceil
from typing import Any, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, unix_date, xxhash64
from pyspark.sql.types import StructType

from tillwatch.functions.dates import DATE_COLUMN, Day, to_day
from tillwatch.operators.layout import (
    FILE_COLUMN,
    COMPRESSION_CODEC,
    TARGET_FILE_BYTES,
    FileLayout,
)
from tillwatch.session import configure
from tillwatch.sources.files import Location
from tillwatch.sources.journal import Entry, Journal
from tillwatch.sources.measuring import Metrics, write_with_metrics
from tillwatch.sources.tables import create_empty_df

_PARTITION_PREFIX = f"{DATE_COLUMN}="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGING_PREFIXES = ("_temporary", ".spark-staging")


def partition_name(day: Day) -> str:
    """Return Spark's partition folder name for ``day``, or the null partition's name for None."""
    return _PARTITION_PREFIX + (day.isoformat() if day else _NULL_PARTITION)


@dataclass(frozen=True)
class PartitionFiles:
    """The file count and total size of one date partition."""

    count: int
    total_bytes: int

    def needed(self, target_bytes: int) -> int:
        """Return the number of files of the target size needed to hold the partition."""
        return max(1, ceil(self.total_bytes / target_bytes))


class DatePartitionedFolder:
    """A plain Parquet folder partitioned by transaction date. Supports one writer at a time.

    If no ``schema`` is given, the schemas of all files read are merged. Each task writes one file
    per date it holds, so callers repartition rows with ``operators.layout`` before writing.
    Non-idempotent changes go through a staging folder under ``work_path``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = configure(spark)
        self.path = path
        self._schema = schema
        self._location = Location(spark, path)
        self.work_path = f"{path}/_work"
        self._stage = Location(spark, f"{self.work_path}/stage")
        self._changes = Journal(spark, f"{self.work_path}/changes")

    def dates(self) -> set[Day]:
        """Return the partition dates. A folder that has been written to has at least one."""
        names = self._location.names()
        values = [
            name.removeprefix(_PARTITION_PREFIX)
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        ]
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def is_blank(self) -> bool:
        """Return whether the folder exists but has no visible entries, as with an empty table."""
        return self._location.exists() and not self._location.contents()

    def required(self) -> Self:
        """Return self, raising on an unfinished change, no partitions or missing columns."""
        if "staged" in self._changes.last():
            raise RuntimeError(
                f"a change to {self.path} was stopped; run it again first"
            )
        if not (stored_dates := self.dates()):
            raise FileNotFoundError(f"no transaction dates are stored at {self.path}")
        # Spark would silently return nulls for a declared column that is missing from the files.
        actual_columns = self.spark.read.parquet(
            f"{self.path}/{min(map(partition_name, stored_dates))}"
        ).columns
        expected_columns = self._schema.names if self._schema else []
        if missing_columns := [
            name
            for name in expected_columns
            if name not in (*actual_columns, DATE_COLUMN)
        ]:
            raise ValueError(
                f"the files at {self.path} lack {', '.join(missing_columns)}"
            )
        return self

    def read(self, dates: Collection[Day] | None = None) -> DataFrame:
        """Read all partitions, or only ``dates`` without listing the files of other partitions."""
        stored_dates = self.dates()
        selected_dates = (
            stored_dates if dates is None else stored_dates.intersection(dates)
        )
        if self._schema and not selected_dates:
            return create_empty_df(self.spark, self._schema)
        reader = self.spark.read.option("basePath", self.path)
        reader = (
            reader.schema(self._schema)
            if self._schema
            else reader.option("mergeSchema", True)
        )
        partition_paths = sorted(
            f"{self.path}/{partition_name(day)}" for day in selected_dates
        )
        rows = (
            reader.parquet(self.path)
            if selected_dates == stored_dates
            else reader.parquet(*partition_paths)
        )
        # Spark cannot infer the partition column's type when only the null partition exists.
        return rows.withColumn(DATE_COLUMN, col(DATE_COLUMN).cast("date"))

    def files(self, dates: Collection[Day] | None = None) -> dict[Day, PartitionFiles]:
        """Return file statistics for all partitions, or only ``dates``, without opening files."""
        selected_dates = (
            self.dates() if dates is None else self.dates().intersection(dates)
        )
        return {
            day: PartitionFiles(*(self._location / partition_name(day)).usage())
            for day in sorted(selected_dates, key=partition_name)
        }

    def layout(self, dates: Collection[Day] | None = None) -> FileLayout:
        """Return a layout for rewriting data of similar size, in enough files to use every core."""
        partition_sizes = {
            day: files.total_bytes for day, files in self.files(dates).items()
        }
        return FileLayout.for_sizes(self.spark, partition_sizes)

    def replace(self, rows: DataFrame, **metrics: Column) -> Metrics:
        """Overwrite the whole folder with ``rows``; return their ``row_count`` and ``metrics``.

        Raises if the folder contains unrelated entries, so a wrong path cannot cause data loss.
        """
        allowed_prefixes = (_PARTITION_PREFIX, "_SUCCESS", "_work", *_STAGING_PREFIXES)
        if unexpected_names := [
            name
            for name in self._location.names()
            if not name.startswith(allowed_prefixes)
        ]:
            raise FileExistsError(
                f"{self.path} is no folder of dates: it holds {unexpected_names[0]}"
            )
        return self._keep_readable(rows, self._write(rows, "static", **metrics))

    def append(self, rows: DataFrame) -> Metrics:
        """Append ``rows`` as new files and return their ``row_count``."""
        self.recover()
        return self._keep_readable(rows, self._write(rows, None))

    def append_once(
        self, rows: DataFrame, idempotency_key: str, **metrics: Column
    ) -> Metrics:
        """Append ``rows`` unless the last call had the same key; return the batch's metrics.

        An interrupted writer can therefore safely retry its last batch, even after a compaction.
        """
        self.recover()
        last_append = self._changes.last().get("added", {})
        if last_append.get("key") != idempotency_key:

            def save(writer: DataFrameWriter) -> None:
                writer.parquet(
                    self._stage.path, "overwrite", DATE_COLUMN, COMPRESSION_CODEC
                )

            last_append = {
                "key": idempotency_key,
                "metrics": write_with_metrics(rows, save, **metrics),
            }
            self._publish_own(staged="addition", added=last_append)
        return self._keep_readable(rows, last_append["metrics"])

    def replace_dates(self, rows: DataFrame, **metrics: Column) -> Metrics:
        """Overwrite the partitions in ``rows``, which must be recomputable after a failure."""
        self.recover()
        return self._write(rows, "dynamic", **metrics)

    def rewrite_dates(
        self,
        rows: DataFrame,
        layout: FileLayout,
        retained_rows: DataFrame | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the partitions in ``layout`` with ``rows`` derived from those same partitions.

        The folder may hold the only copy of the data, so rows are staged first and their counts
        validated against ``retained_rows`` (by default, all rows in those partitions). After that,
        :meth:`recover` can finish the rewrite. A partition left without rows gets one empty file.

        Set ``gather`` to False to skip repartitioning rows that are still grouped by date as read.
        """
        if gather:
            # Salted file assignments are staged before the shuffle, so a retry cannot change them.
            salt = xxhash64(monotonically_increasing_id())
            rows = layout.number(rows, col(DATE_COLUMN), salt)
        rows.write.parquet(self._stage.path, "overwrite", compression=COMPRESSION_CODEC)
        staged_counts = _count_rows_by_date(self.spark.read.parquet(self._stage.path))
        if staged_counts != _count_rows_by_date(
            self.read(layout.counts) if retained_rows is None else retained_rows
        ):
            raise RuntimeError(
                f"row counts differ in the stage; {self.path} is left as it was"
            )
        empty_partitions = sorted(
            map(partition_name, layout.counts.keys() - staged_counts.keys())
        )
        last_append = self._changes.last().get("added", {})
        file_count = layout.total if gather else None
        self._publish_own(
            staged="rewrite",
            files=file_count,
            emptied=empty_partitions,
            added=last_append,
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> set[Day]:
        """Compact partitions that fit in fewer files of ``target_bytes``; return their dates."""
        self.recover()
        file_counts = {
            day: files.needed(target_bytes)
            for day, files in self.files().items()
            if files.needed(target_bytes) < files.count
        }
        if file_counts:
            self.rewrite_dates(self.read(file_counts), FileLayout(file_counts))
        return set(file_counts)

    def recover(self) -> None:
        """Finish a change that was interrupted after its rows were staged."""
        if "staged" in (change := self._changes.last()):
            self._publish(change)

    def abandoned_writes(self) -> list[str]:
        """List the orphaned staging folders left by killed Spark jobs. Readers ignore them."""
        return [
            name
            for name in self._location.names()
            if name.startswith(_STAGING_PREFIXES)
        ]

    def _publish_own(self, **change: Any) -> None:
        """Journal and publish the change the caller just staged, then delete the staging folder."""
        self._publish(self._changes.append(**change))
        self._stage.file_system.delete(self._stage.hadoop_path, True)

    def _publish(self, change: Entry) -> None:
        if change["staged"] == "addition":
            for name in self._stage.contents():
                source = self._stage / name
                target = self._location / name
                target.make_folder()
                for file in source.contents():
                    (source / file).move_to(target / file)
        else:
            staged_df = self.spark.read.parquet(self._stage.path)
            output_df = (
                staged_df.repartitionById(change["files"], FILE_COLUMN)
                if change["files"]
                else staged_df
            )
            self._write(output_df.drop(FILE_COLUMN), "dynamic")
            for name in change["emptied"]:
                self._write_empty(staged_df.drop(FILE_COLUMN), name)
        self._changes.append(added=change["added"])

    def _write(
        self, rows: DataFrame, overwrite: str | None, **metrics: Column
    ) -> Metrics:
        def save(writer: DataFrameWriter) -> None:
            writer = writer.partitionBy(DATE_COLUMN).mode("append")
            if overwrite:
                writer = writer.option("partitionOverwriteMode", overwrite).mode(
                    "overwrite"
                )
            writer.parquet(self.path, compression=COMPRESSION_CODEC)

        return write_with_metrics(rows, save, **metrics)

    def _keep_readable(self, rows: DataFrame, write_metrics: Metrics) -> Metrics:
        """Write one empty file if the folder has no data, so readers can infer its schema."""
        if not write_metrics["row_count"] and not self.dates():
            self._write_empty(rows, partition_name(None))
        return write_metrics

    def _write_empty(self, template_df: DataFrame, partition: str) -> None:
        writer = template_df.limit(0).drop(DATE_COLUMN).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(f"{self.path}/{partition}", "overwrite")


def _count_rows_by_date(rows: DataFrame) -> dict[Day, int]:
    counts = rows.groupBy(unix_date(DATE_COLUMN)).count().collect()
    return {to_day(epoch_day): count for epoch_day, count in counts}
