"""Scheduled incremental pipeline that processes only new landing hours."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.dates import Day, to_days
from tillwatch.functions.times import as_utc, hour_start
from tillwatch.operators.layout import repartition_by_date
from tillwatch.schemas import (
    STORED_CLEAN_SCHEMA,
    STORED_FLAGGED_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from tillwatch.sources.arrivals import DataFrameSource, Source
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.journal import Journal
from tillwatch.sources.workspace import freeing_scratch
from tillwatch.transactions.cleaning import clean, with_processed_at
from tillwatch.transactions.reflagging import affected_day_numbers, reflag_into
from tillwatch.transactions.rules import DEFAULT_THRESHOLDS, RuleLimits

log = logging.getLogger(__name__)

# Rows from a landing zone also record their source file, so an upload can be withdrawn later.
_LINEAGE_FIELDS = {"landing_hour": TIMESTAMP, "file_path": STRING}
_CLEAN_WITH_LINEAGE_SCHEMA = schema(STORED_CLEAN_SCHEMA, **_LINEAGE_FIELDS)
_FLAGGED_WITH_LINEAGE_SCHEMA = schema(STORED_FLAGGED_SCHEMA, **_LINEAGE_FIELDS)


class IncrementalPipeline:
    """Incrementally updates the flagged folder under ``root`` to match a full recompute.

    Each run first records its range of landing hours in the journal. It appends their rows to the
    clean folder exactly once and reflags the affected dates. The run is marked finished only after
    the flagged folder's rows for those dates have been passed to ``publish``, so it is safe to
    retry after a failure at any step.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        thresholds: RuleLimits = DEFAULT_THRESHOLDS,
        publish: Callable[[DataFrame], None] | None = None,
    ):
        self.clean = DatePartitionedFolder(
            spark, f"{root}/clean", _CLEAN_WITH_LINEAGE_SCHEMA
        )
        self.flagged = DatePartitionedFolder(
            spark, f"{root}/flagged", _FLAGGED_WITH_LINEAGE_SCHEMA
        )
        self._runs = Journal(spark, f"{root}/_runs")
        self._limits = thresholds
        self._publish = publish

    def run(self, source: Source | DataFrame, cutoff: datetime) -> set[Day]:
        """Process the complete landing hours before ``cutoff`` and return the rewritten dates."""
        source = DataFrameSource(source) if isinstance(source, DataFrame) else source
        until = as_utc(cutoff).replace(minute=0, second=0, microsecond=0).isoformat()
        last_run = self._runs.last()
        rewritten_dates = set()
        if last_run and not last_run["finished"]:
            rewritten_dates |= self._process(
                source, last_run["since"], last_run["until"]
            )
        if until > last_run.get("until", ""):
            rewritten_dates |= self._process(source, last_run.get("until"), until)
        return rewritten_dates

    def strays(self) -> list[str]:
        """Return the paths the last run skipped because they had no valid landing hour."""
        return self._runs.last().get("strays", [])

    @freeing_scratch()
    def _process(self, source: Source, since: str | None, until: str) -> set[Day]:
        start = since and datetime.fromisoformat(since)
        end = datetime.fromisoformat(until)
        raw_df, skipped_paths = source.between(start, end)
        run_entry = self._runs.append(
            since=since, until=until, strays=skipped_paths, finished=False
        )
        clean_df = with_processed_at(clean(raw_df)).withColumn(
            "landing_hour", hour_start("landed_at")
        )
        affected_days = affected_day_numbers(self._limits)
        commit = self.clean.append_once(
            repartition_by_date(clean_df.to(_CLEAN_WITH_LINEAGE_SCHEMA)),
            until,
            days=affected_days,
        )
        dates = to_days(commit["days"])
        reflag_into(self.flagged, self.clean, dates, self._limits)
        if self._publish:
            self._publish(self.flagged.read(dates))
        self._runs.append(**run_entry | {"finished": True})
        log.info("processed arrivals before %s and rewrote %d dates", until, len(dates))
        return dates
