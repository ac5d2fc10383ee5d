"""A merge-on-read table that stores each transaction's current state."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.dates import Day, get_distinct_dates
from tillwatch.operators.joins import (
    filter_by_id_hashes,
    find_duplicate_id_hashes,
    filter_by_batch_ids,
)
from tillwatch.operators.layout import COMPRESSION_CODEC
from tillwatch.schemas import CURRENT_SCHEMA
from tillwatch.sources.journal import Entry, Journal
from tillwatch.sources.measuring import write_with_metrics
from tillwatch.sources.snapshots import DatePartitionedSnapshotTable
from tillwatch.sources.workspace import ScratchTable
from tillwatch.transactions.state import current_state

# Compact when the deltas reach this many batches or exceed this fraction of the rows compacted so far.
MAX_DELTA_BATCHES = 168
MAX_DELTA_FRACTION = 0.25


class CurrentTransactions:
    """A table with one row per ``transaction_id``, so payments are not double-counted.

    Each merge writes a delta batch alongside the date-partitioned base table. Deltas are merged
    with the base rows on read and periodically compacted into the base table. Reapplying a row
    has no effect, so every step is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._dates = DatePartitionedSnapshotTable(spark, path, CURRENT_SCHEMA)
        self._merges = Journal(spark, f"{path}/_merges")

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        state, base_df = self._state(), self._dates.read()
        return self._challenged(base_df, state) if state["batches"] else base_df

    def merge(self, batch_df: DataFrame) -> set[Day]:
        """Upsert a batch by ``transaction_id``; return any dates rewritten by compaction."""
        state = self._state()
        delta_path = self._slot(state["batches"])
        deduplicated_df = current_state(batch_df.select(CURRENT_SCHEMA.names))
        metrics = write_with_metrics(
            deduplicated_df,
            lambda writer: writer.parquet(
                delta_path, "overwrite", compression=COMPRESSION_CODEC
            ),
        )
        num_batches = state["batches"] + 1
        num_rows = state["rows"] + metrics["row_count"]
        self._merges.append(**state | {"batches": num_batches, "rows": num_rows})
        should_compact = (
            num_batches >= MAX_DELTA_BATCHES
            or num_rows > MAX_DELTA_FRACTION * state["folded_rows"]
        )
        return self.fold() if should_compact else set()

    def fold(self) -> set[Day]:
        """Compact the delta batches into the base table and return the rewritten dates.

        An updated transaction may have moved to another date, so the delta IDs are first looked up
        in the base table. Only partitions that contain one of those IDs or gain a row are rewritten.
        Only rows with duplicate IDs are ranked; the rest are written unchanged.
        """
        state = self._state()
        if not state["batches"]:
            return set()
        delta_df = self._waiting(state)
        affected_dates = get_distinct_dates(
            filter_by_batch_ids(self._dates.read(), delta_df, state["rows"]).union(
                delta_df
            )
        )
        if affected_dates:
            combined_df = self._dates.read(affected_dates).union(delta_df)
            with ScratchTable(
                find_duplicate_id_hashes(combined_df)
            ) as duplicate_hashes:
                duplicates_df = filter_by_id_hashes(
                    combined_df, duplicate_hashes.rows, duplicate_hashes.row_count
                )
                unique_df = filter_by_id_hashes(
                    combined_df,
                    duplicate_hashes.rows,
                    duplicate_hashes.row_count,
                    "anti",
                )
                self._dates.commit(
                    unique_df.union(current_state(duplicates_df)), affected_dates
                )
        self._merges.append(
            batches=0, rows=0, folded_rows=state["folded_rows"] + state["rows"]
        )
        return affected_dates

    def _challenged(self, base_df: DataFrame, state: Entry) -> DataFrame:
        """Merge the delta rows into ``base_df``, ranking only rows whose IDs appear in the deltas."""
        delta_df = self._waiting(state)
        candidates_df = filter_by_batch_ids(base_df, delta_df, state["rows"]).union(
            delta_df
        )
        return filter_by_batch_ids(base_df, delta_df, state["rows"], "anti").union(
            current_state(candidates_df)
        )

    def _state(self) -> Entry:
        return self._merges.last() or {"batches": 0, "rows": 0, "folded_rows": 0}

    def _slot(self, batch: int) -> str:
        return f"{self._path}/waiting/{batch}"

    def _waiting(self, state: Entry) -> DataFrame:
        return self._spark.read.schema(CURRENT_SCHEMA).parquet(
            *map(self._slot, range(state["batches"]))
        )
