"""Full-load cleaning and flagging jobs, which write the clean and flagged folders."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillwatch.fraud.summaries import first_flagged
from tillwatch.operators.layout import repartition_by_date
from tillwatch.schemas import CLEAN_SCHEMA, STORED_CLEAN_SCHEMA, STORED_FLAGGED_SCHEMA
from tillwatch.sources.files import Location
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.landing import read_landing_zone
from tillwatch.sources.tables import store_run
from tillwatch.sources.workspace import freeing_scratch
from tillwatch.transactions.cleaning import (
    cleaning_steps,
    is_clean,
    normalise,
    get_rejected_rows,
    with_processed_at,
)
from tillwatch.transactions.rules import REASONS, DEFAULT_THRESHOLDS, RuleLimits, flag

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Row counts at each stage of a cleaning run."""

    read: int
    after_null_check: int
    after_validation: int

    def __str__(self) -> str:
        return (
            f"{self.read} rows read, {self.after_null_check} left after the null check, "
            f"{self.after_validation} after validation"
        )


@dataclass(frozen=True)
class FlaggingReport:
    """Row counts from a flagging run, with a small sample of flagged rows."""

    total: int
    by_reason: dict[str, int]
    """Flagged rows per reported reason, most frequent first."""
    sample: list[Row]

    @property
    def flagged(self) -> int:
        return sum(self.by_reason.values())

    @property
    def unflagged(self) -> int:
        return self.total - self.flagged

    @property
    def flag_rate(self) -> float | None:
        """The percentage of rows that are flagged, or None if there are no rows."""
        return round(100 * self.flagged / self.total, 2) if self.total else None

    def __str__(self) -> str:
        rate = "" if self.flag_rate is None else f" ({self.flag_rate}%)"
        lines = [
            f"{self.total} rows, {self.flagged} flagged{rate}, {self.unflagged} unflagged"
        ]
        lines += [f"  {reason}: {count}" for reason, count in self.by_reason.items()]
        lines += [f"  e.g. {' '.join(map(str, row))}" for row in self.sample]
        return "\n".join(lines)


def get_clean_folder(spark: SparkSession, path: str) -> DatePartitionedFolder:
    """Return the cleaning job's output folder."""
    return DatePartitionedFolder(spark, path, STORED_CLEAN_SCHEMA)


def get_flagged_folder(spark: SparkSession, path: str) -> DatePartitionedFolder:
    """Return the flagging job's output folder, which holds both flagged and unflagged rows."""
    return DatePartitionedFolder(spark, path, STORED_FLAGGED_SCHEMA)


def run_cleaning(
    raw_df: DataFrame, clean_path: str, gather: bool = True
) -> CleaningReport:
    """Overwrite the clean folder with the valid input rows, keeping ``file_path`` if present.

    The input is read once. Invalid rows are counted and dropped in the write tasks, where Spark
    counts each task once regardless of retries. If the input is already clustered by date, pass
    ``gather=False`` to write it without a shuffle.
    """
    checks = {
        "is_complete": cleaning_steps()["required_fields"].passes,
        "is_clean": is_clean(),
    }
    columns = [
        *CLEAN_SCHEMA.names,
        *{"file_path"}.intersection(raw_df.columns),
        *checks,
    ]
    checked_df = normalise(raw_df.withColumns(checks)).select(columns)
    checked_df = repartition_by_date(checked_df) if gather else checked_df
    observation = Observation()
    metrics = F.count("*").alias("read"), count_if("is_complete").alias("complete")
    clean_df = with_processed_at(
        checked_df.observe(observation, *metrics).filter("is_clean").drop(*checks)
    )
    write_metrics = get_clean_folder(raw_df.sparkSession, clean_path).replace(clean_df)
    counts = observation.get
    report = CleaningReport(
        counts["read"], counts["complete"], write_metrics["row_count"]
    )
    log.info("cleaned into %s: %s", clean_path, report)
    return report


def run_file_cleaning(
    spark: SparkSession, landing_path: str, clean_path: str, gather: bool = True
) -> CleaningReport:
    """Overwrite the clean folder with the valid rows of all CSV files under ``landing_path``."""
    return run_cleaning(read_landing_zone(spark, landing_path), clean_path, gather)


@freeing_scratch()
def run_flagging(
    spark: SparkSession,
    clean_path: str,
    flagged_path: str,
    limits: RuleLimits = DEFAULT_THRESHOLDS,
    further_columns: bool = False,
) -> FlaggingReport:
    """Overwrite the flagged folder with all rows of the clean folder and their flags.

    The rule windows and the write share one shuffle, and the report's counts are collected during
    the write. With ``further_columns``, the schemas of all input files are merged to keep extra
    columns such as ``file_path``.
    """
    if Location(spark, clean_path).is_same(Location(spark, flagged_path)):
        raise ValueError(
            "the flagged folder cannot replace the clean folder that it is made from"
        )
    source = get_clean_folder(spark, clean_path).required()
    target = get_flagged_folder(spark, flagged_path)
    if further_columns:
        source = DatePartitionedFolder(spark, clean_path)
    reason_metrics = {
        reason: count_if(col("flag_reason") == reason) for reason in REASONS.values()
    }
    counts = target.replace(
        flag(source.read(), limits, source.layout()), **reason_metrics
    )
    sorted_reasons = sorted(
        reason_metrics, key=lambda reason: (-counts[reason], reason)
    )
    report = FlaggingReport(
        total=counts["row_count"],
        by_reason={
            reason: counts[reason] for reason in sorted_reasons if counts[reason]
        },
        sample=first_flagged(target.read()).collect(),
    )
    log.info("flagged into %s: %s", flagged_path, report)
    return report


def run_quarantine(raw_df: DataFrame, path: str) -> DataFrame:
    """Write the rejected rows as a new run in the quarantine folder, and return them."""
    return store_run(get_rejected_rows(raw_df).hint("rebalance"), path)
