"""Tests for writing the clean and flagged layers used as input to corrections."""

from tests.builders import at, cleaned, raw, make_txn
from tests.costs import measured
from tillwatch.functions.times import DAY
from tillwatch.operators.layout import MIN_ROWS_PER_FILE, is_clustered_by_date
from tillwatch.plans.queries import _write_layers


def test_date_clustered_feed_is_shuffled_only_for_flagging(spark):
    feed_df = raw(spark, [make_txn()] * MIN_ROWS_PER_FILE).coalesce(1)
    with measured(spark) as metrics:
        paths = _write_layers(feed_df)
    assert metrics.shuffled < 1.1 * MIN_ROWS_PER_FILE
    assert [spark.read.parquet(path).count() for path in paths] == [
        MIN_ROWS_PER_FILE
    ] * 2


def test_interleaved_dates_and_empty_input_are_not_clustered_by_date(spark):
    rows = [make_txn(at(i % 50 * DAY)) for i in range(MIN_ROWS_PER_FILE)]
    assert not is_clustered_by_date(cleaned(spark, rows).coalesce(1))
    assert not is_clustered_by_date(cleaned(spark, []))
