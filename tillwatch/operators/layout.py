"""Repartitioning for date-partitioned writes, so that no task writes a file for every date."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    zeroifnull,
)

from tillwatch.functions.dates import DATE_COLUMN, Day
from tillwatch.operators.joins import lookup
from tillwatch.sources.tables import create_per_date_df

FILE_COLUMN = "_file"

TARGET_FILE_BYTES = 128 * 2**20
_MIN_TARGET_BYTES = 2 * 2**20

# Random IDs make up most of a stored transaction, and Snappy does not compress them.
COMPRESSION_CODEC = "zstd"

# At or above this average row count per file, compaction is not worth a shuffle.
MIN_ROWS_PER_FILE = 10_000


def repartition_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by date for writing; Spark splits large partitions and coalesces small ones."""
    return df.hint("rebalance", DATE_COLUMN)


def is_clustered_by_date(df: DataFrame) -> bool:
    """Return whether ``df`` would produce large enough files without :func:`repartition_by_date`.

    This scans the date column once, which is cheap for columnar sources.
    """
    file_rows_df = df.groupBy(spark_partition_id(), DATE_COLUMN).count()
    return (file_rows_df.agg(avg("count")).first()[0] or 0) >= MIN_ROWS_PER_FILE


@dataclass(frozen=True)
class FileLayout:
    """The number of output files per date, for partitions whose sizes are known in advance.

    Unlike :func:`repartition_by_date`, a layout can colocate groups of rows. A job that shuffles
    for a window can then write from the same tasks instead of shuffling again.
    """

    counts: Mapping[Day, int]

    @classmethod
    def for_sizes(cls, spark: SparkSession, bytes_by_date: Mapping[Day, int]) -> Self:
        """Build a layout with files of the target size, or smaller if needed to use every core."""
        bytes_per_core = (
            sum(bytes_by_date.values()) // spark.sparkContext.defaultParallelism
        )
        target_bytes = min(TARGET_FILE_BYTES, max(bytes_per_core, _MIN_TARGET_BYTES))
        return cls(
            {
                day: max(1, ceil(size / target_bytes))
                for day, size in bytes_by_date.items()
            }
        )

    @property
    def total(self) -> int:
        return max(1, sum(self.counts.values()))

    def number(self, df: DataFrame, day: Column, group_hash: Column) -> DataFrame:
        """Add ``FILE_COLUMN``, using ``group_hash`` to pick one of the file IDs for ``day``."""
        offsets = dict(zip(self.counts, accumulate(self.counts.values(), initial=0)))
        ranges_df = create_per_date_df(
            df.sparkSession, "_day", _first=offsets, _count=self.counts
        )
        # One row per date keeps the broadcast small. Rows of an unlisted date may go to any task.
        joined_df = lookup(df.withColumn("_day", day), broadcast(ranges_df), ["_day"])
        file_id = zeroifnull("_first") + pmod(
            group_hash, coalesce("_count", lit(self.total))
        )
        return joined_df.select(*df.columns, file_id.cast("int").alias(FILE_COLUMN))

    def gather(self, df: DataFrame, day: Column, group_hash: Column) -> DataFrame:
        """Repartition rows to their write tasks, with the partition ID in ``FILE_COLUMN``.

        A task may write several files, but never two for one date, as they would merge into one.
        """
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_tasks = min(self.total, max([shuffle_partitions, *self.counts.values()]))
        assigned_df = self.number(df, day, group_hash).withColumn(
            FILE_COLUMN, col(FILE_COLUMN) % num_tasks
        )
        return assigned_df.repartitionById(num_tasks, FILE_COLUMN)


# Tells a job that already counts its rows by date to derive the layout from those counts.
MEASURED = "measured"

Layout = FileLayout | Literal["measured"] | None
