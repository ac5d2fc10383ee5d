"""Detect distribution drift in otherwise valid amounts, such as when a sender changes units."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, log, unix_date

from tillwatch.transactions.cleaning import drop_null_timestamps

# Amounts are binned by order of magnitude: below 10, below 100, and so on up to a million or more.
_BIN_EDGES = [10**power for power in range(1, 7)]
_BINS = range(len(_BIN_EDGES) + 1)


def compute_amount_psi(
    clean_df: DataFrame,
    baseline_days: int = 28,
    min_rows: int = 100,
    psi_threshold: float = 0.25,
) -> DataFrame:
    """Compare each channel's daily amount distribution with the preceding ``baseline_days``.

    ``stability_index`` is the population stability index (PSI) over the bins: 0 for identical
    distributions, increasing as they diverge. ``is_drifting`` requires a PSI above
    ``psi_threshold`` and at least ``min_rows`` in both samples. Dates with no baseline are omitted.
    """
    bin_index = sum((col("amount") >= edge).cast("int") for edge in _BIN_EDGES)
    current_cols = [f"today_{n}" for n in _BINS]
    baseline_cols = [f"earlier_{n}" for n in _BINS]
    daily_df = (
        drop_null_timestamps(clean_df)
        .withColumn("band", bin_index)
        .groupBy("channel", "transaction_date")
        .agg(*(count_if(col("band") == n).alias(current_cols[n]) for n in _BINS))
        .withColumn("day_no", unix_date("transaction_date"))
    )
    baseline_window = (
        Window.partitionBy("channel").orderBy("day_no").rangeBetween(-baseline_days, -1)
    )
    with_baseline_df = daily_df.withColumns(
        {baseline_cols[n]: F.sum(current_cols[n]).over(baseline_window) for n in _BINS}
    )
    sample_sizes = {
        "txn_count": sum(map(col, current_cols)),
        "baseline_count": sum(map(col, baseline_cols)),
    }
    shares = [
        (
            _share(current_cols[n], "txn_count"),
            _share(baseline_cols[n], "baseline_count"),
        )
        for n in _BINS
    ]
    psi = sum(
        (actual - expected) * log(actual / expected) for actual, expected in shares
    )
    is_drifting = (col("stability_index") > psi_threshold) & (
        least(*sample_sizes) >= min_rows
    )
    return (
        with_baseline_df.withColumns(sample_sizes)
        .filter(col("baseline_count") > 0)
        .select(
            "channel", "transaction_date", *sample_sizes, psi.alias("stability_index")
        )
        .withColumn("is_drifting", is_drifting)
    )


def _share(count_col: str, total_col: str) -> Column:
    """Return a bin's share of rows, with add-0.5 smoothing to keep PSI finite for empty bins."""
    return (col(count_col) + 0.5) / (col(total_col) + len(_BINS) / 2)
