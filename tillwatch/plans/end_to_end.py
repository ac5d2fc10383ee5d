"""Resumable full-load and hourly pipelines from the landing zone to the warehouse."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from tillwatch.functions.dates import Day
from tillwatch.plans.batch import get_flagged_folder, run_file_cleaning, run_flagging
from tillwatch.plans.incremental import IncrementalPipeline
from tillwatch.sources.arrivals import LandingZone, Source
from tillwatch.sources.journal import Journal
from tillwatch.sources.landing import land
from tillwatch.transactions.rules import DEFAULT_THRESHOLDS, RuleLimits
from tillwatch.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

STAGES = ("land", "clean", "flag", "load_facts", "load_summary")


def run_pipeline(
    raw_df: DataFrame,
    root: str,
    database: str,
    limits: RuleLimits = DEFAULT_THRESHOLDS,
    stop_after: str = STAGES[-1],
) -> dict[str, int]:
    """Run ``STAGES`` on ``raw_df`` under ``root``, and return each completed stage's row count.

    Each stage reads an earlier stage's output, overwrites its own, and is recorded in the journal
    only once that output is complete. A rerun with the same ``root`` therefore skips completed
    stages and redoes a partially written one before anything reads it.
    """
    spark = raw_df.sparkSession
    landing_path, clean_path, flagged_path = (
        f"{root}/{name}" for name in ("landing", "clean", "flagged")
    )
    warehouse = Warehouse(spark, database, f"{root}/warehouse")
    flagged_folder = get_flagged_folder(spark, flagged_path)
    stage_runners = {
        "land": lambda: land(raw_df, landing_path),
        # Landed rows are already partitioned by hour, so each file holds few dates.
        "clean": lambda: run_file_cleaning(
            spark, landing_path, clean_path, gather=False
        ).after_validation,
        "flag": lambda: run_flagging(spark, clean_path, flagged_path, limits).total,
        "load_facts": lambda: warehouse.load_facts(flagged_folder.read()).count(),
        "load_summary": lambda: warehouse.load_summary(flagged_folder.read()).count(),
    }
    journal = Journal(spark, f"{root}/_stages")
    completed = {entry["stage"]: entry["rows"] for entry in journal.entries()}
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        if stage in completed:
            log.info("stage %s was finished earlier", stage)
            continue
        completed[stage] = stage_runners[stage]()
        journal.append(stage=stage, rows=completed[stage])
        log.info("stage %s finished with %d rows", stage, completed[stage])
    return completed


def run_hourly(
    source: str | Source,
    root: str,
    cutoff: datetime,
    database: str,
    holidays_df: DataFrame,
    limits: RuleLimits = DEFAULT_THRESHOLDS,
) -> set[Day]:
    """Load new landing hours before ``cutoff`` into the folders and warehouse under ``root``.

    ``source`` is a landing zone path or any ``Source``. Only the dates that the new rows can affect
    are reloaded, and those dates are returned.
    """
    spark = holidays_df.sparkSession
    warehouse = Warehouse(spark, database, f"{root}/warehouse")
    pipeline = IncrementalPipeline(
        spark,
        root,
        limits,
        publish=lambda flagged_df: warehouse.reload_dates(flagged_df, holidays_df),
    )
    return pipeline.run(
        LandingZone(spark, source) if isinstance(source, str) else source, cutoff
    )
