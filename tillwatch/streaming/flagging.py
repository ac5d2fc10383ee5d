"""Streaming job that applies all five fraud rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.times import add_seconds
from tillwatch.schemas import CLEAN_SCHEMA, CURRENT_SCHEMA, FLAGGED_SCHEMA
from tillwatch.streaming.base import LATENESS_SECONDS, is_on_time
from tillwatch.streaming.carrying import BatchFolder, StatefulStream, BatchClock
from tillwatch.transactions.rules import DEFAULT_THRESHOLDS, RuleLimits, flag


class FlaggingStream(StatefulStream):
    """Applies all five rules to on-time rows and routes the remaining rows to ``late``.

    A row is finalized and written to ``flagged`` once no more on-time rows can enter its windows.
    It is evicted from state once it can no longer fall in the windows of any unfinalized row.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        thresholds: RuleLimits = DEFAULT_THRESHOLDS,
        lateness_seconds: int = LATENESS_SECONDS,
    ):
        super().__init__(spark, root, CURRENT_SCHEMA)
        self._flagged = BatchFolder(spark, f"{root}/flagged", FLAGGED_SCHEMA)
        self._late = BatchFolder(spark, f"{root}/late", CURRENT_SCHEMA)
        self._limits = thresholds
        self._lateness = lateness_seconds

    def advance(self, batch_df: DataFrame, clock: BatchClock) -> None:
        was_finalized = self._is_decided(clock.before)
        is_accepted = is_on_time(self._lateness) & ~was_finalized
        self._late.write(batch_df.filter(~is_accepted), clock.batch)
        state_df = self.carried.read().unionByName(batch_df.filter(is_accepted))
        finalized_df = flag(state_df.filter(self._is_decided(clock.now)), self._limits)
        self._flagged.write(finalized_df.filter(~was_finalized), clock.batch)
        is_expired = self._is_decided(
            add_seconds(clock.now, -self._limits.lookback_seconds)
        )
        self.carry(state_df.filter(~is_expired), clock)

    def result(self) -> DataFrame:
        """Return the finalized rows, plus the unfinalized rows with their provisional flags."""
        last_clock = self.last_tick()
        flagged_state_df = flag(
            self.carried.read().select(CLEAN_SCHEMA.names), self._limits
        )
        provisional_df = flagged_state_df.filter(~self._is_decided(last_clock.now))
        return self._flagged.read(last_clock.batches).unionByName(provisional_df)

    def late_rows(self) -> DataFrame:
        """Return the clean rows excluded for arriving late or having a null event time."""
        return self._late.read(self.last_tick().batches)

    def _is_decided(self, as_of: Column) -> Column:
        return (col("txn_timestamp") < add_seconds(as_of, -self._lateness)).eqNullSafe(
            True
        )
