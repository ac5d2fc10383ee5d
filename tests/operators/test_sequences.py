"""Tests for window measures, as-of joins and medians against Python references."""

from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import at, make_df
from tests.comparison import assert_same_rows, get_max_task_share, collect_sorted_rows
from tillwatch.operators.asof import join_as_of
from tillwatch.operators.medians import compute_exact_medians
from tillwatch.operators.sequences import (
    with_window_measures,
    next_value,
    last_before,
    min_before,
    sum_before,
)


def test_window_measures_match_brute_force(spark, whole_and_divided):
    rng = Random(0)
    keys = ["hot"] * 40 + [None] * 15 + [f"rare {i}" for i in range(30)]
    rows = [
        (rng.choice(keys), position, rng.randint(-9, 9) if rng.random() < 0.1 else None)
        for position in range(400)
    ]
    expected = []
    for key, position, value in rows:
        prior_values = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        later_positions = [p for k, p, _ in rows if k == key and p > position]
        aggregates = (
            prior_values[-1] if prior_values else None,
            sum(prior_values),
            min(prior_values, default=None),
        )
        expected.append(
            (key, position, value, *aggregates, min(later_positions, default=None))
        )

    value = col("value")
    result = with_window_measures(
        make_df(
            spark, rng.sample(rows, len(rows)), "key string, place long, value long"
        ),
        ["key"],
        ["place"],
        last=last_before(value),
        total=sum_before(value),
        least=min_before(value),
        next=next_value(col("place")),
    )
    assert_same_rows(collect_sorted_rows(result), expected)


def test_duplicate_rows_are_numbered_consecutively_across_tasks(spark, divided):
    duplicates_df = make_df(spark, [("hot", 0)] * 2000, "key string, place long")
    numbered_df = with_window_measures(
        duplicates_df, ["key"], ["place"], number=sum_before(lit(1))
    )
    assert sorted(number for *_, number in collect_sorted_rows(numbered_df)) == list(
        range(2000)
    )
    assert get_max_task_share(numbered_df) < 0.6


def test_as_of_join_uses_latest_change_at_or_before_row_time(spark, whole_and_divided):
    rng = Random(0)
    changes = [("hot", None, "first"), ("unused", at(0), "never")]
    changes += [("hot", at(n), rng.choice([None, str(n)])) for n in range(5, 60, 5)]
    changes += [("new", at(30), "created")]
    keys = ["hot", "hot", "new", "none"]
    times = [None, *map(at, range(70))]
    rows = [(rng.choice(keys), rng.choice(times)) for _ in range(300)]

    def get_state_as_of(key, time):
        history = [
            (since, state)
            for change_key, since, state in changes
            if change_key == key and time
        ]
        return [
            None,
            *(state for since, state in history if since is None or since <= time),
        ][-1]

    joined_df = join_as_of(
        make_df(spark, rows, "key string, time timestamp"),
        make_df(spark, changes, "key string, since timestamp, state string"),
        ["key"],
        "time",
        "since",
    )
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(key, time, get_state_as_of(key, time)) for key, time in rows],
    )


def test_medians_are_exact_across_group_sizes_and_distributions(
    spark, whole_and_divided
):
    rng = Random(0)
    groups = {
        "even": [rng.lognormvariate(0, 3) for _ in range(20_000)],
        "odd": [rng.random() for _ in range(5001)],
        "two values": [1.0, 9.0] * 3000,
        "copies": [4.0] * 3000,
        "infinite": [1.0, float("inf")],
        None: [3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = compute_exact_medians(
        make_df(spark, rows, "key string, value double"), ["key"], "value", "mid"
    )
    expected = {key: median(values) for key, values in groups.items()}
    assert dict(collect_sorted_rows(medians_df)) == pytest.approx(expected, rel=1e-15)
