"""Streaming job that tracks pending transactions until they settle or expire."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_date, when

from tillwatch.functions.dates import DATE_COLUMN
from tillwatch.functions.times import DAY, add_seconds
from tillwatch.operators.joins import lookup, filter_by_batch_ids
from tillwatch.operators.layout import repartition_by_date
from tillwatch.schemas import DATE, INT, STRING, TIMESTAMP, schema
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.workspace import ScratchTable, materialize
from tillwatch.streaming.carrying import BatchFolder, StatefulStream, BatchClock
from tillwatch.transactions.statuses import is_failed, is_pending

SETTLEMENT_SCHEMA = schema(
    transaction_id=STRING, pending_at=TIMESTAMP, outcome=STRING, settled_at=TIMESTAMP
)
_STATUS_EVENT_SCHEMA = schema(transaction_id=STRING, status=STRING, landed_at=TIMESTAMP)
_CLOSED_CASE_SCHEMA = schema(transaction_id=STRING, batch=INT, **{DATE_COLUMN: DATE})

BATCHES_PER_COMPACTION = 24


class SettlementStream(StatefulStream):
    """Matches each pending transaction to the first final status landing within ``wait_seconds``.

    Matched and expired cases are written to ``outcomes`` once the stream clock has passed them.
    Their IDs are retained indefinitely in the narrow ``closed`` table, so a redelivered pending row
    never reopens a case, however late it arrives.
    """

    def __init__(self, spark: SparkSession, root: str, wait_seconds: int = DAY):
        super().__init__(spark, root, _STATUS_EVENT_SCHEMA)
        self._outcomes = BatchFolder(spark, f"{root}/outcomes", SETTLEMENT_SCHEMA)
        self._closed = DatePartitionedFolder(
            spark, f"{root}/closed", _CLOSED_CASE_SCHEMA
        )
        self._wait = wait_seconds

    def advance(self, batch_df: DataFrame, clock: BatchClock) -> None:
        pending_at = col("pending_at")
        events_df = self.carried.read().unionByName(batch_df)
        cases_df = self._still_open(self._match(events_df), clock)
        is_finalized = (
            coalesce("settled_at", add_seconds(pending_at, self._wait)) < clock.now
        )
        self._close(cases_df.filter(is_finalized), clock)
        # The next batch may contain more rows with the same landed_at, including a pending one.
        boundary_events_df = events_df.filter(
            ~is_pending() & (col("landed_at") >= clock.now)
        )
        pending_df = cases_df.filter(~is_finalized).select(
            "transaction_id", lit("pending"), pending_at
        )
        self.carry(boundary_events_df.union(pending_df), clock)

    def result(self) -> DataFrame:
        """Return the finalized cases, plus the open cases resolved as if the stream ended now."""
        finalized_df = self._outcomes.read(self.last_tick().batches)
        return finalized_df.unionByName(self._match(self.carried.read()))

    def _still_open(self, cases_df: DataFrame, clock: BatchClock) -> DataFrame:
        """Exclude cases closed by earlier batches, ignoring any failed attempt at this batch."""
        self._closed.recover()
        staged = ScratchTable(cases_df)
        closed_df = self._closed.read().filter(col("batch") < clock.batch)
        already_closed_df = filter_by_batch_ids(
            closed_df, staged.rows, staged.row_count
        )
        return materialize(
            staged.rows.join(already_closed_df, "transaction_id", "anti")
        )

    def _close(self, cases_df: DataFrame, clock: BatchClock) -> None:
        self._outcomes.write(cases_df, clock.batch)
        ids_df = cases_df.select(
            "transaction_id", lit(clock.batch), to_date("pending_at")
        )
        self._closed.append_once(
            repartition_by_date(ids_df.toDF(*_CLOSED_CASE_SCHEMA.names)),
            f"batch {clock.batch}",
        )
        if (clock.batch + 1) % BATCHES_PER_COMPACTION == 0:
            self._closed.compact()

    def _match(self, events_df: DataFrame) -> DataFrame:
        pending_at = col("pending_at")
        pending_df = (
            events_df.filter(is_pending())
            .groupBy("transaction_id")
            .agg(F.min("landed_at").alias("pending_at"))
        )
        final_status_df = lookup(
            events_df.filter(~is_pending()), pending_df, ["transaction_id"], "inner"
        )
        is_in_window = col("landed_at").between(
            pending_at, add_seconds(pending_at, self._wait)
        )
        settlement = struct("landed_at", is_failed().alias("loses_tie"), "status")
        first_settlement = F.min(when(is_in_window, settlement))
        return (
            pending_df.unionByName(final_status_df, allowMissingColumns=True)
            .groupBy("transaction_id")
            .agg(
                F.min(pending_at).alias("pending_at"),
                coalesce(first_settlement["status"], lit("unmatched")).alias("outcome"),
                first_settlement["landed_at"].alias("settled_at"),
            )
        )
