"""Tests for lookup joins, top-N per group, upserts and frequent values."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, desc, when, xxhash64

from tests.builders import make_df
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows
from tillwatch.operators.frequent import find_frequent_values
from tillwatch.operators.joins import lookup
from tillwatch.operators.ranking import get_top_n_per_group, upsert
from tillwatch.session import overriding

SCHEMA = "key string, value long"


def test_lookup_matches_null_keys_and_keeps_unmatched_rows(spark):
    df = make_df(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    lookup_df = make_df(spark, [("a", 1), (None, 2), ("c", 3)], SCHEMA)
    expected = [("a", 1), ("a", 1), ("b", None), (None, 2)]
    assert_same_rows(collect_sorted_rows(lookup(df, lookup_df, ["key"])), expected)


def test_lookup_against_own_aggregate_uses_skew_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_key = when(col("id") % 4 > 0, 0).otherwise(col("id"))
    df = spark.range(100_000, numPartitions=8).select(
        skewed_key.alias("key"), xxhash64("id")
    )
    with overriding(spark, settings):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 100_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("count", [2, 1200])
def test_returns_top_n_rows_per_group(spark, count):
    rows = [("hot", value // 2) for value in range(3000)] + [(None, 5)]
    top_df = get_top_n_per_group(
        make_df(spark, rows, SCHEMA), ["key"], [desc("value")], count, "place"
    )
    expected = [("hot", 1499 - i // 2, i + 1) for i in range(count)] + [(None, 5, 1)]
    assert_same_rows(collect_sorted_rows(top_df), expected)


def test_upsert_replaces_entire_rows(spark):
    target_df = make_df(spark, [("kept", 1), ("changed", 2), (None, 3)], SCHEMA)
    updates_df = make_df(spark, [("changed", None), ("new", 4), (None, 0)], SCHEMA)
    expected = [("kept", 1), ("changed", None), ("new", 4), (None, 0)]
    assert_same_rows(
        collect_sorted_rows(upsert(target_df, updates_df, ["key"])), expected
    )


@pytest.mark.parametrize("arrange", [list, sorted], ids=["mixed", "clustered"])
def test_frequent_values_are_counted_exactly(spark, arrange):
    rng = Random(0)
    values = (
        arrange(str(int(rng.paretovariate(0.4))) for _ in range(30_000)) + [None] * 900
    )
    df = make_df(spark, [(value,) for value in values], "account string")
    counts = Counter(filter(None, values))
    total = len(values)
    expected = [
        ("account", value, n, total) for value, n in counts.items() if n >= 0.01 * total
    ]
    assert_same_rows(
        collect_sorted_rows(find_frequent_values(df, min_share=0.01)), expected
    )
