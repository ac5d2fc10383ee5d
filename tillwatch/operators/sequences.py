"""Skew-tolerant lag, lead and running aggregates over ordered sequences.

``Window.partitionBy(key)`` sorts each key in one task. :func:`with_window_measures` gives the same
results, but range-partitions skewed keys into slices. Each slice is windowed independently, and a
small table of per-slice summaries propagates results across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillwatch.operators.joins import lookup
from tillwatch.operators.skew import find_skewed_groups, get_skew_threshold
from tillwatch.sources.workspace import materialize

# Together with the number of skewed keys, this limits the size of the broadcast slice summaries.
MAX_SLICES = 50_000


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over the rows preceding or following each row of a sequence."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    """Computes the measure over an ordered window of rows or slice summaries."""
    summarise: Callable[[Column, Column], Column]
    """Aggregates a whole slice, given the value and sort key of its rows."""
    combine: Callable[[Column, Column], Column]
    """Merges the result from a row's own slice with the result from the other slices."""


def last_before(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null ``value`` in the preceding rows."""
    return WindowMeasure(
        value,
        lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda column, sort_key: max_by(column, when(column.isNotNull(), sort_key)),
        coalesce,
    )


def next_value(value: Column) -> WindowMeasure:
    """Build a measure for the next row's ``value``, which must never be null."""
    return WindowMeasure(
        value, lambda column, window: lead(column).over(window), min_by, coalesce
    )


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the sum of ``value`` over the preceding rows, or 0 if there are none."""
    return WindowMeasure(
        value,
        lambda column, window: coalesce(
            F.sum(column).over(_preceding_frame(window)), lit(0)
        ),
        lambda column, _: F.sum(column),
        lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0)),
    )


def min_before(value: Column) -> WindowMeasure:
    """Build a measure for the minimum ``value`` in the preceding rows."""
    return WindowMeasure(
        value,
        lambda column, window: F.min(column).over(_preceding_frame(window)),
        lambda column, _: F.min(column),
        least,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioning by ``keys`` and sorting ascending by ``order_by``.

    Ties are ordered arbitrarily. This call eagerly materializes the input and samples it to detect
    skewed keys.
    """
    # A materialized row ID breaks ties, so even identical rows can be split across slices.
    indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
    order_by = [*order_by, "_row"]
    key_hash = xxhash64(*keys)
    output_cols = [*df.columns, *measures]
    skewed_keys_df = find_skewed_groups(
        indexed_df, key_hash, get_skew_threshold(df.sparkSession)
    )
    if skewed_keys_df is None:
        return _apply_within_groups(indexed_df, keys, order_by, measures).select(
            output_cols
        )

    is_skewed = key_hash == col("_group")
    regular_df = _apply_within_groups(
        indexed_df.join(skewed_keys_df, is_skewed, "anti"), keys, order_by, measures
    )
    skewed_df = _apply_across_slices(
        indexed_df.join(skewed_keys_df, is_skewed, "semi"), keys, order_by, measures
    )
    return regular_df.select(output_cols).union(skewed_df.select(output_cols))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _apply_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: m.over(m.value, window) for name, m in measures.items()}
    )


def _apply_across_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    num_slices = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SLICES
    )
    partitioned_df = df.repartitionByRange(num_slices, *keys, *order_by)
    # Materialize the slices because range boundaries are resampled on every evaluation.
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))

    slice_keys = [*keys, "_slice"]
    sort_key = struct(*order_by)
    slice_aggs = [
        m.summarise(m.value, sort_key).alias(name) for name, m in measures.items()
    ]
    window = Window.partitionBy(*keys).orderBy("_slice")
    carry_cols = [
        m.over(col(name), window).alias(f"_other_{name}")
        for name, m in measures.items()
    ]
    carry_df = (
        sliced_df.groupBy(slice_keys).agg(*slice_aggs).select(*slice_keys, *carry_cols)
    )

    joined_df = lookup(
        _apply_within_groups(sliced_df, slice_keys, order_by, measures),
        broadcast(carry_df),
        slice_keys,
    )
    return joined_df.withColumns(
        {
            name: m.combine(col(name), col(f"_other_{name}"))
            for name, m in measures.items()
        }
    )
