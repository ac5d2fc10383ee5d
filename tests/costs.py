"""Helpers to measure Spark input and shuffle write record counts."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class CostMetrics:
    read: int = 0
    shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[CostMetrics]:
    """Yield metrics for all stages run inside the block. Values are populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = CostMetrics()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {job_stage_id for job in jobs for job_stage_id in job.stageIds}:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
