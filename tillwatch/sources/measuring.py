"""Collect metrics during a write to avoid a second pass over the data."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import count

Metrics = dict[str, Any]


def write_with_metrics(
    rows: DataFrame, save: Callable[[DataFrameWriter], None], /, **metrics: Column
) -> Metrics:
    """Write ``rows`` using ``save``; return their ``row_count`` and the values of ``metrics``.

    Metrics are collected in the write tasks, which Spark counts once each, even when retried.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    save(rows.observe(observation, count("*").alias("row_count"), *metric_cols).write)
    return observation.get
