"""Framework for stateful streams, where the output for a row depends on rows that arrive later.

State is a Parquet table of the rows that are still needed, and each micro-batch is added to it.
Unlike a per-key state function, this keeps the work in native operators and lets a skewed account
be spread over many tasks. The source must deliver rows in ``landed_at`` order.
"""

from abc import abstractmethod
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillwatch.sources.snapshots import SnapshotTable
from tillwatch.sources.tables import create_empty_df
from tillwatch.sources.workspace import ScratchTable, freeing_scratch
from tillwatch.streaming.base import StreamJob
from tillwatch.transactions.cleaning import clean


@dataclass(frozen=True)
class BatchClock:
    """A micro-batch ID and the stream clock (max ``landed_at`` so far) before and after the batch."""

    batch: int = -1
    before_micros: int | None = None
    now_micros: int | None = None

    @property
    def batches(self) -> range:
        """The IDs of all batches up to and including this one."""
        return range(self.batch + 1)

    @property
    def before(self) -> Column:
        """The stream clock before the batch, or null if no rows had arrived yet."""
        return timestamp_micros(lit(self.before_micros).cast("long"))

    @property
    def now(self) -> Column:
        """The stream clock after the batch."""
        return timestamp_micros(lit(self.now_micros).cast("long"))


class StatefulStream(StreamJob):
    """A stream that retains clean rows, with the schema ``columns``, as state between batches.

    State is committed last, together with the :class:`BatchClock`. A batch that fails before the
    commit is retried from the same state, and a batch replayed after the commit is skipped.
    """

    def __init__(self, spark: SparkSession, root: str, columns: StructType):
        super().__init__(spark, root)
        self.carried = SnapshotTable(spark, f"{root}/carried", columns)
        self._columns = columns

    @abstractmethod
    def advance(self, batch_df: DataFrame, clock: BatchClock) -> None:
        """Write the results finalized by this batch, then commit the new state with :meth:`carry`."""

    def carry(self, state_df: DataFrame, clock: BatchClock) -> None:
        """Commit ``state_df`` as the state for the next batch, marking this batch complete."""
        self.carried.commit(state_df, **asdict(clock))

    def last_tick(self) -> BatchClock:
        """Return the clock of the last committed batch."""
        return BatchClock(**self.carried.note())

    def plan(self, source_df: DataFrame) -> DataStreamWriter:
        return (
            clean(source_df)
            .select(self._columns.names)
            .writeStream.foreachBatch(self._process)
        )

    @freeing_scratch()
    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        last_clock = self.last_tick()
        if batch_id > last_clock.batch:
            clock_micros = unix_micros(greatest(F.max("landed_at"), last_clock.now))
            staged = ScratchTable(batch_df, clock=clock_micros)
            self.advance(
                staged.rows,
                BatchClock(batch_id, last_clock.now_micros, staged.metrics["clock"]),
            )


class BatchFolder:
    """An idempotent sink with one subdirectory per batch, which is overwritten on replay."""

    def __init__(self, spark: SparkSession, path: str, columns: StructType):
        self._spark = spark
        self._path = path
        self._columns = columns

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the output for ``batch_id`` with ``df``."""
        df.select(self._columns.names).write.parquet(
            f"{self._path}/batch={batch_id}", "overwrite"
        )

    def read(self, batch_ids: range) -> DataFrame:
        """Read the output for ``batch_ids``, which must be complete, without listing other batches."""
        if not batch_ids:
            return create_empty_df(self._spark, self._columns)
        paths = [f"{self._path}/batch={batch_id}" for batch_id in batch_ids]
        return self._spark.read.schema(self._columns).parquet(*paths)
