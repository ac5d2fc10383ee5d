"""Working directories and intermediate tables under the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tillwatch.session import preferring
from tillwatch.sources.files import Location
from tillwatch.sources.measuring import write_with_metrics

# Parent of all working directories created by this process. The name is unique per process.
_RUN_FOLDER = f"tillwatch-{uuid4().hex}"

# Upstream shuffle files are no longer needed once a result is written. By default they would stay
# on the executors until the JVM runs garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path that is accessible to all executors."""
    if not _get_shared_folder(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return f"{_get_shared_folder(spark)}/{_RUN_FOLDER}/{prefix}-{uuid4().hex[:12]}"


def discard_workspace(spark: SparkSession) -> None:
    """Delete this process's working directories, including any results stored in them."""
    if shared_dir := _get_shared_folder(spark):
        run_dir = Location(spark, f"{shared_dir}/{_RUN_FOLDER}")
        run_dir.file_system.delete(run_dir.hadoop_path, True)


def _get_shared_folder(spark: SparkSession) -> str | None:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return folder and folder.rstrip("/")


class ScratchTable:
    """A temporary table materialized once to shared storage and then read from there.

    This truncates lineage, survives executor loss and gives the planner accurate size statistics.
    ``row_count`` and the aggregates passed as ``metrics`` are collected during the write. The table
    is deleted on exit when used as a context manager or created within :func:`freeing_scratch`.
    """

    def __init__(self, rows: DataFrame, **metrics: Column):
        spark = rows.sparkSession
        path = new_folder(spark, "table")
        self._folder = Location(spark, path)
        if (scope := _scope.get()) is not None:
            scope.push(self)
        with preferring(spark, _SHUFFLE_CLEANUP_SETTINGS):
            self.metrics = write_with_metrics(
                rows, lambda writer: writer.parquet(path, "error"), **metrics
            )
        self.row_count: int = self.metrics["row_count"]
        self.rows = spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete this table's directory. ``rows`` cannot be read afterwards."""
        self._folder.file_system.delete(self._folder.hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table for reuse by several downstream steps."""
    return ScratchTable(rows).rows


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """Delete all scratch tables created in a block or decorated function when it exits."""
    with ExitStack() as scope, _use_scratch_scope(scope):
        yield


def materialize_scoped(
    build: Callable[[], DataFrame], **metrics: Column
) -> ScratchTable:
    """Materialize the result of ``build``, then delete the scratch tables that ``build`` created."""
    with ExitStack() as scope:
        with _use_scratch_scope(scope):
            rows = build()
        return ScratchTable(rows, **metrics)


@contextmanager
def _use_scratch_scope(scope: ExitStack) -> Iterator[None]:
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
