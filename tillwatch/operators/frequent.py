"""Exact detection of frequent values (heavy hitters) in each column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tillwatch.sources.workspace import ScratchTable, materialize


def find_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Find the values in each string column that occur in at least ``min_share`` of the rows.

    The result has ``column_name``, ``value``, ``count`` and ``total_rows``. Counts are exact.
    """
    count = col("count")
    grouped = df.unpivot([], df.columns, "column_name", "value").groupBy(
        "column_name", "value"
    )
    with ScratchTable(grouped.count(), cells=zeroifnull(F.sum(count))) as value_counts:
        total_rows = lit(value_counts.metrics["cells"] // len(df.columns)).cast("long")
        is_frequent = col("value").isNotNull() & (count / total_rows >= min_share)
        return materialize(
            value_counts.rows.filter(is_frequent).withColumn("total_rows", total_rows)
        )
