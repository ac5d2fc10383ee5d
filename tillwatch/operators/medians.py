"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, percentile_approx, when

from tillwatch.operators.joins import lookup
from tillwatch.operators.sequences import with_window_measures, sum_before

# The sketch's relative rank error is at most 1/accuracy; the bounds allow ten times that margin.
_ACCURACY = 2_000
_BRACKET_QUANTILES = [0.5 - 10 / _ACCURACY, 0.5 + 10 / _ACCURACY]


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of ``value_col`` per group, averaging the middle two for even counts.

    Spark's built-in ``median`` collects a group's distinct values in one task. Here, approximate
    percentiles first bound the median of each large group. Values are clamped to those bounds,
    which preserves the median and lets partial aggregation combine them before the shuffle. The
    median is then located using cumulative counts of the remaining values.
    """
    values_df = df.select(*keys, col(value_col).alias("_value")).filter(
        col("_value").isNotNull()
    )
    size = col("_size")
    value = col("_value")
    bounds = col("_bracket")
    group_stats_df = values_df.groupBy(*keys).agg(
        count("*").alias("_size"),
        percentile_approx(value, _BRACKET_QUANTILES, _ACCURACY).alias("_bracket"),
    )
    clamped = least(greatest(value, bounds[0]), bounds[1])
    counts_df = (
        lookup(values_df, group_stats_df, keys)
        .groupBy(
            *keys,
            size,
            when(size > _ACCURACY, clamped).otherwise(value).alias("_value"),
        )
        .agg(count("*").alias("_copies"))
    )
    ranked_df = with_window_measures(
        counts_df, keys, ["_value"], _below=sum_before(col("_copies"))
    )
    doubled_rank = 2 * (col("_below") + col("_copies"))
    lower = F.min(when(doubled_rank >= size, value))
    upper = F.min(when(doubled_rank > size, value))
    return ranked_df.groupBy(*keys).agg((lower / 2 + upper / 2).alias(output_col))
