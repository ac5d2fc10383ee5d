"""Incremental sources that read a range of landing hours without scanning other files."""

import logging
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple, Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, substring_index, to_timestamp

from tillwatch.schemas import RAW_SCHEMA, STRING, TIMESTAMP, schema
from tillwatch.sources.files import Location
from tillwatch.sources.landing import HOUR_PARTITION_FORMATS, read_uploads_with_path
from tillwatch.sources.snapshots import SnapshotTable
from tillwatch.sources.tables import create_empty_df, read_feed

log = logging.getLogger(__name__)

# The folder name at each partition level: a plain number, or the landing job's Hive-style name.
_PARTITION_PATTERNS = [
    re.compile(f"(?:{name}=)?([0-9]{{{len(fmt)}}})")
    for name, fmt in HOUR_PARTITION_FORMATS.items()
]


class Arrivals(NamedTuple):
    """Raw rows with their ``landed_at``, and the skipped paths outside any valid hour partition."""

    rows: DataFrame
    strays: list[str]


class Source(Protocol):
    """The input source of a scheduled run."""

    def between(self, since: datetime | None, until: datetime) -> Arrivals:
        """Return arrivals in ``[since, until)``. ``since`` is hour-aligned, or None if unbounded."""


class DataFrameSource(NamedTuple):
    """A source backed by any DataFrame of raw rows. Scan size depends on predicate pushdown."""

    raw: DataFrame

    def between(self, since: datetime | None, until: datetime) -> Arrivals:
        df = self.raw.filter(col("landed_at") < until)
        return Arrivals(df.filter(col("landed_at") >= since) if since else df, [])


class ParquetFolderSource:
    """A source backed by an append-only folder of immutable Parquet files of raw rows.

    An index at ``index_path`` records each file's min and max arrival time when it is first seen.
    """

    def __init__(self, spark: SparkSession, path: str, index_path: str):
        self._spark = spark
        self._path = path
        index_schema = schema(file=STRING, first=TIMESTAMP, last=TIMESTAMP)
        self._index = SnapshotTable(spark, index_path, index_schema)

    def between(self, since: datetime | None, until: datetime) -> Arrivals:
        existing_files = set(
            map(_normalise_path, read_feed(self._spark, self._path).inputFiles())
        )
        if unindexed_files := existing_files - self._files(self._index.read()):
            by_file = read_feed(self._spark, *unindexed_files).groupBy(
                "_metadata.file_path"
            )
            time_ranges_df = by_file.agg(F.min("landed_at"), F.max("landed_at"))
            self._index.commit(
                self._index.read().union(time_ranges_df).hint("rebalance")
            )
        candidates_df = self._index.read().filter(col("first") < until)
        files = existing_files & self._files(
            candidates_df.filter(col("last") >= since) if since else candidates_df
        )
        raw_df = (
            read_feed(self._spark, *files)
            if files
            else create_empty_df(self._spark, RAW_SCHEMA)
        )
        return DataFrameSource(raw_df).between(since, until)

    @staticmethod
    def _files(index_df: DataFrame) -> set[str]:
        # This collects no more paths than Spark itself holds when it lists the folder.
        return {_normalise_path(row.file) for row in index_df.select("file").collect()}


class LandingZone:
    """CSV uploads in hour partitions, named ``2025/01/31/23`` or ``year=2025/month=01/...``.

    Any path outside a valid hour partition fails the run before it reads data. With
    ``allow_strays``, such paths are reported and skipped instead.
    """

    def __init__(self, spark: SparkSession, path: str, allow_strays: bool = False):
        self._zone = Location(spark, path)
        self._allow_strays = allow_strays

    def hours(self) -> list[datetime]:
        """Return the hours that have a partition, in ascending order."""
        return sorted({hour for _, hour in self._walk(None) if hour})

    def between(self, since: datetime | None, until: datetime) -> Arrivals:
        spark, path = self._zone.spark, self._zone.path
        if not self._zone.exists():
            raise FileNotFoundError(f"there is no landing zone at {path}")
        hour_by_path = dict(self._walk(since))
        if invalid_paths := [name for name, hour in hour_by_path.items() if not hour]:
            message = f"{len(invalid_paths)} paths in {path} lie under no real hour, such as {invalid_paths[0]}"
            if not self._allow_strays:
                raise ValueError(message)
            log.warning(message)
        if not (
            partition_paths := [
                name for name, hour in hour_by_path.items() if hour and hour < until
            ]
        ):
            return Arrivals(create_empty_df(spark, RAW_SCHEMA), invalid_paths)
        digits = regexp_replace(
            substring_index("file_path", "/", len(_PARTITION_PATTERNS)), "[^0-9]", ""
        )
        landed_at = to_timestamp(digits, "".join(HOUR_PARTITION_FORMATS.values()))
        raw_df = read_uploads_with_path(spark, path, partition_paths).withColumn(
            "landed_at", landed_at
        )
        return Arrivals(raw_df, invalid_paths)

    def _walk(
        self,
        since: datetime | None,
        parent_segments: tuple[str, ...] = (),
        parent_values: tuple[int, ...] = (),
    ) -> Iterator[tuple[str, datetime | None]]:
        """Yield ``(path, hour)`` pairs, with None for invalid paths. Prune those before ``since``."""
        for name, is_folder in (
            (self._zone / "/".join(parent_segments)).contents().items()
        ):
            match = is_folder and _PARTITION_PATTERNS[len(parent_segments)].fullmatch(
                name
            )
            partition_values = (*parent_values, int(match[1])) if match else ()
            period_start = _get_period_start(partition_values)
            if (
                period_start
                and since
                and partition_values < since.timetuple()[: len(partition_values)]
            ):
                continue
            if period_start and len(partition_values) < len(_PARTITION_PATTERNS):
                yield from self._walk(since, (*parent_segments, name), partition_values)
            else:
                yield "/".join([*parent_segments, name]), period_start


def _get_period_start(partition_values: tuple[int, ...]) -> datetime | None:
    """Return the start of the partition's year, month, day or hour, or None if it is invalid."""
    try:
        return datetime(
            *partition_values, *(0, 1, 1)[len(partition_values) :], tzinfo=UTC
        )
    except ValueError:
        return None


def _normalise_path(uri: str) -> str:
    """Return the canonical form of a file URI, with glob characters escaped."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri).replace(":///", ":/", 1))
