"""Jobs that correct stored layers: replaying rejects, withdrawing uploads, erasing customers.

Each job rewrites only the affected date partitions, preserves any extra columns in the stored rows,
and can be rerun to finish after an interruption.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct, when

from tillwatch.functions.dates import (
    DATE_COLUMN,
    Day,
    get_distinct_dates,
    is_in_dates,
    to_days,
)
from tillwatch.operators.joins import lookup
from tillwatch.operators.layout import repartition_by_date
from tillwatch.operators.ranking import upsert
from tillwatch.schemas import STORED_CLEAN_SCHEMA, STRING, schema
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.journal import Entry, Journal
from tillwatch.sources.measuring import write_with_metrics
from tillwatch.sources.snapshots import SnapshotTable
from tillwatch.sources.tables import get_latest_run_path
from tillwatch.sources.workspace import ScratchTable, freeing_scratch
from tillwatch.transactions.cleaning import (
    Repairs,
    clean,
    is_clean,
    apply_repairs,
    with_processed_at,
)
from tillwatch.transactions.reflagging import (
    get_affected_dates,
    affected_day_numbers,
    flag_dates,
    reflag_into,
    include_previous_days,
)
from tillwatch.transactions.rules import DEFAULT_THRESHOLDS, RuleLimits

log = logging.getLogger(__name__)

# Maps known invalid values in each categorical column to their canonical values.
DEFAULT_REPAIRS = {"status": {"timeout": "failed"}, "channel": {"ussd": "mobile"}}

# Columns that are set to null when a customer is erased.
PII_COLUMNS = ("customer_id", "city")

# Customer lists up to this size are broadcast, so that erasure does not shuffle the stored rows.
MAX_BROADCAST_CUSTOMERS = 1_000_000


@dataclass(frozen=True)
class ReplayReport:
    """Counts of replayed rows and rows that remain quarantined."""

    replayed: int
    quarantined: int

    def __str__(self) -> str:
        return f"{self.replayed} rows replayed, {self.quarantined} stay quarantined"


class QuarantineReplay:
    """Moves repairable rows from the latest quarantine run into the clean and flagged folders.

    Replayed rows are marked with ``is_replayed``, a column that other rows lack. The quarantined
    rows are first staged and labelled as valid or still invalid after repair. Once that is recorded
    in the journal, each later step can be retried from the staged data.
    """

    def __init__(
        self,
        spark: SparkSession,
        quarantine_path: str,
        clean_path: str,
        flagged_path: str,
    ):
        self._spark = spark
        self._quarantine_path = quarantine_path
        self._clean = DatePartitionedFolder(spark, clean_path)
        self._flagged = DatePartitionedFolder(spark, flagged_path)
        self._parts = f"{quarantine_path}/_replay/parts"
        self._replays = Journal(spark, f"{quarantine_path}/_replay/journal")

    def run(
        self,
        repairs: Repairs = DEFAULT_REPAIRS,
        limits: RuleLimits = DEFAULT_THRESHOLDS,
    ) -> ReplayReport:
        """Resume an interrupted replay, or start a new one with ``repairs``."""
        last_entry = self._replays.last()
        entry = last_entry if "key" in last_entry else self._divide(repairs)
        report = self._move(entry, limits)
        self._replays.append(replayed=report.replayed, quarantined=report.quarantined)
        log.info("replayed from %s: %s", entry["source"], report)
        return report

    def _divide(self, repairs: Repairs) -> Entry:
        source_path = get_latest_run_path(self._spark, self._quarantine_path)
        quarantined_df = self._spark.read.parquet(source_path)
        repaired_df = apply_repairs(
            quarantined_df.withColumn("original", struct("*")), repairs
        )
        staged_df = repaired_df.withColumn("leaves", is_clean().eqNullSafe(True))
        staged_df.write.parquet(self._parts, "overwrite")
        return self._replays.append(key=uuid4().hex, source=source_path)

    @freeing_scratch()
    def _move(self, entry: Entry, limits: RuleLimits) -> ReplayReport:
        staged_df = self._spark.read.parquet(self._parts)
        if "added" not in entry:
            valid_df = with_processed_at(clean(staged_df)).select(
                *STORED_CLEAN_SCHEMA.names, "leaves"
            )
            valid_df = repartition_by_date(
                valid_df.withColumnRenamed("leaves", "is_replayed")
            )
            append_metrics = self._clean.append_once(
                valid_df, entry["key"], days=affected_day_numbers(limits)
            )
            entry = self._replays.append(**entry, added=append_metrics)
        reflag_into(self._flagged, self._clean, to_days(entry["added"]["days"]), limits)
        invalid_df = staged_df.filter("NOT leaves").select("original.*")
        quarantine_metrics = write_with_metrics(
            invalid_df, lambda writer: writer.parquet(entry["source"], "overwrite")
        )
        return ReplayReport(
            entry["added"]["row_count"], quarantine_metrics["row_count"]
        )


def get_withdrawn_uploads_table(spark: SparkSession, clean_path: str) -> SnapshotTable:
    """Return the table listing each ``file_path`` withdrawn from a clean folder and its reason."""
    path = f"{DatePartitionedFolder(spark, clean_path).work_path}/withdrawn"
    return SnapshotTable(spark, path, schema(file_path=STRING, reason=STRING))


@freeing_scratch()
def withdraw_uploads(
    uploads: DataFrame,
    clean_path: str,
    flagged_path: str,
    limits: RuleLimits = DEFAULT_THRESHOLDS,
) -> set[Day]:
    """Delete the rows of ``uploads`` from both folders, and return the dates that were reflagged.

    ``uploads`` must have ``file_path`` and ``reason`` columns; stored rows are matched on
    ``file_path``. Reflagged rows keep their former flag in ``previous_reason``. Files in the
    landing zone are not modified.
    """
    spark = uploads.sparkSession
    clean_folder = DatePartitionedFolder(spark, clean_path)
    flagged_folder = DatePartitionedFolder(spark, flagged_path)
    for folder in (clean_folder, flagged_folder):
        folder.recover()
        folder.required()
    withdrawals = get_withdrawn_uploads_table(spark, clean_path)
    withdrawals.commit(
        upsert(withdrawals.read(), uploads.select("file_path", "reason"), ["file_path"])
    )

    def join_withdrawals(
        folder: DatePartitionedFolder, how: str, dates: set[Day] | None = None
    ) -> DataFrame:
        return folder.read(dates).join(withdrawals.read(), "file_path", how)

    if dates := get_distinct_dates(join_withdrawals(clean_folder, "semi")):
        retained_df = join_withdrawals(clean_folder, "anti", dates)
        clean_folder.rewrite_dates(retained_df, clean_folder.layout(dates), retained_df)

    dates = (
        get_affected_dates(join_withdrawals(flagged_folder, "semi"), limits)
        & flagged_folder.dates()
    )
    if dates:
        context_df = join_withdrawals(
            flagged_folder, "anti", include_previous_days(dates)
        )
        reflagged_df = flag_dates(
            context_df.withColumn("previous_reason", col("flag_reason")), dates, limits
        )
        retained_df = context_df.filter(is_in_dates(col(DATE_COLUMN), dates))
        flagged_folder.rewrite_dates(
            reflagged_df, flagged_folder.layout(dates), retained_df
        )
    return dates


@freeing_scratch()
def erase_customers(
    customers: DataFrame, layers: Sequence[DatePartitionedFolder]
) -> Mapping[str, set[Day]]:
    """Set ``PII_COLUMNS`` to null for ``customers``, and return the rewritten dates per layer.

    No rows are deleted and no other values change. Each rewritten layer is scanned again to verify
    that none of these customers remain.
    """
    ids_table = ScratchTable(customers.select("customer_id").dropna().distinct())
    can_broadcast = ids_table.row_count <= MAX_BROADCAST_CUSTOMERS
    ids_df = broadcast(ids_table.rows) if can_broadcast else ids_table.rows

    def find_customer_dates(layer: DatePartitionedFolder) -> set[Day]:
        if layer.is_blank():
            return set()
        return get_distinct_dates(
            layer.required().read().join(ids_df, "customer_id", "semi")
        )

    rewritten_dates = {}
    for layer in layers:
        layer.recover()
        rewritten_dates[layer.path] = dates = find_customer_dates(layer)
        if dates:
            stored_df = layer.read(dates)
            marked_df = lookup(
                stored_df, ids_df.withColumn("_erased", lit(True)), ["customer_id"]
            )
            pii_cols = [name for name in PII_COLUMNS if name in stored_df.columns]
            redacted_cols = {
                name: when(col("_erased").isNull(), col(name)) for name in pii_cols
            }
            redacted_df = marked_df.withColumns(redacted_cols).drop("_erased")
            layer.rewrite_dates(
                redacted_df, layer.layout(dates), gather=not can_broadcast
            )
            if find_customer_dates(layer):
                raise RuntimeError(
                    f"{layer.path} still holds customers who were to be erased"
                )
        for name in layer.abandoned_writes():
            log.warning(
                "a killed job left %s/%s, which may hold erased values",
                layer.path,
                name,
            )
    return rewritten_dates
