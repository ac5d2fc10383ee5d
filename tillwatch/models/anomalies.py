"""Unsupervised anomaly scoring for transactions.

Normal behaviour is modelled as one histogram per feature and peer group, such as amounts for
business accounts or transaction velocity for accounts with similar activity. The score is the sum
of the rarities, in bits, of the bins a transaction falls into. This extends Goldstein and Dengel's
histogram-based outlier score (HBOS, 2012), and also reports the top contributing feature.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    log2,
    when,
    width_bucket,
    zeroifnull,
)

from tillwatch.models.behaviour import ACCOUNT_TYPES
from tillwatch.transactions.cleaning import CHANNELS, TRANSACTION_TYPES

# Number of peer groups per feature and of bins per peer group, independent of the data.
_NUM_BINS = 16

# For ordinal features, the weight a row adds to adjacent bins, so near-typical values score low.
_SMOOTHING_WEIGHT = 1 / 16

RarityScores = dict[str, list[float]]


@dataclass(frozen=True)
class _HistogramFeature:
    peer_group: Column
    band: Column
    is_scale: bool = True

    @property
    def cell(self) -> Column:
        """The row's flattened (peer group, bin) index in the histograms, or null if unknown."""
        return self.peer_group * _NUM_BINS + self.band


def fit_rarity_scores(behaviour: DataFrame) -> RarityScores:
    """Compute each feature's cell rarities, relative to the most frequent cell per peer group."""
    cells = [
        feature.cell.alias(name)
        for name, feature in _build_histogram_features().items()
    ]
    binned = behaviour.unpivot([], cells, "aspect", "cell").dropna()
    counts = {
        name: np.zeros((_NUM_BINS, _NUM_BINS)) for name in _build_histogram_features()
    }
    for name, cell, count in binned.groupBy("aspect", "cell").count().collect():
        counts[name].flat[cell] = count
    return {
        name: _bits(counts[name], feature.is_scale)
        for name, feature in _build_histogram_features().items()
    }


def score_anomalies(behaviour: DataFrame, rarity_scores: RarityScores) -> DataFrame:
    """Return each transaction's non-negative ``anomaly_score`` and top contributing feature."""
    rarity_cols = {
        f"{name}_bits": coalesce(
            get(_array_literal(rarity_scores[name]), feature.cell), lit(0.0)
        )
        for name, feature in _build_histogram_features().items()
    }
    feature_scores = {name: col(f"{name}_bits") for name in _build_histogram_features()}
    max_score = greatest(*feature_scores.values())
    top_feature = coalesce(
        *(when(score == max_score, name) for name, score in feature_scores.items())
    )
    return behaviour.withColumns(rarity_cols).select(
        "transaction_id",
        "account_from",
        "txn_timestamp",
        "amount",
        sum(feature_scores.values()).alias("anomaly_score"),
        when(max_score > 0, top_feature).alias("top_aspect"),
    )


@cache
def _build_histogram_features() -> dict[str, _HistogramFeature]:
    """Build the histogram features over the output columns of ``with_behaviour_features``."""
    global_group = lit(0)
    account_type = _category_index("account_type", ACCOUNT_TYPES)
    transaction_type = _category_index("transaction_type", TRANSACTION_TYPES)
    payer_activity = _to_bin(log2(col("week_count") + 1) / 2)
    return {
        "amount": _HistogramFeature(account_type, _to_bin(col("log_amount"))),
        "amount_for_payer": _HistogramFeature(
            global_group, _to_bin(col("log_excess") + (_NUM_BINS + 1) / 2)
        ),
        "hour": _HistogramFeature(global_group, _to_bin(col("transaction_hour") / 2)),
        "pace": _HistogramFeature(payer_activity, _to_bin(log2("burst_count"))),
        "failures": _HistogramFeature(
            payer_activity, _to_bin(log2(col("burst_failures") + 1))
        ),
        "channel": _HistogramFeature(
            transaction_type, _category_index("channel", CHANNELS), is_scale=False
        ),
        "new_payee": _HistogramFeature(
            payer_activity, col("is_new_payee").cast("int"), is_scale=False
        ),
        "not_owner": _HistogramFeature(
            account_type, col("by_other").cast("int"), is_scale=False
        ),
    }


def _bits(counts: np.ndarray, is_ordinal: bool) -> list[float]:
    """Return each cell's rarity in bits, given one row of counts per peer group."""
    if is_ordinal:
        bins = np.arange(_NUM_BINS)
        counts = counts @ _SMOOTHING_WEIGHT ** np.abs(bins - bins[:, None])
    # Laplace (add-one) smoothing keeps the score of an empty bin finite.
    counts = counts + 1
    return np.log2(counts.max(axis=1, keepdims=True) / counts).ravel().tolist()


def _array_literal(values: Sequence[float]) -> Column:
    """Build an array literal with a single JVM call instead of one per value."""
    return from_json(lit(json.dumps(values)), "array<double>")


def _to_bin(value: Column) -> Column:
    """Floor ``value`` to a bin index; the first and last bins are open-ended."""
    return width_bucket(value, lit(1), lit(_NUM_BINS - 1), _NUM_BINS - 2).cast("int")


def _category_index(col_name: str, categories: Sequence[str]) -> Column:
    """Return the 1-based index of the column's value in ``categories``, or 0 if it is not found."""
    return zeroifnull(array_position(lit(list(categories)), col(col_name))).cast("int")
