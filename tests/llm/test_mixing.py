"""Tests that the sampling exponent meets the mix targets and each source fills its token budget."""

import math
import random
from collections import Counter, defaultdict
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.llm.corpora import (
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tillwatch.llm.mixing import MixTargets, mix_sources, solve_exponent
from tillwatch.llm.queries import source_mix

SIZES = [1_000_000, 50_000, 50_000, 1_000]


def compute_weights(sizes, exponent):
    total = sum(size**exponent for size in sizes)
    return [size**exponent / total for size in sizes]


def entropy(weights):
    return -sum(weight * math.log(weight) for weight in weights) / math.log(
        len(weights)
    )


def test_exponent_meets_entropy_target():
    exponent = solve_exponent(Counter(SIZES), MixTargets(entropy=0.8, max_epochs=1000))
    assert entropy(compute_weights(SIZES, exponent)) == pytest.approx(0.8)


def test_max_epochs_takes_precedence_over_entropy_target():
    weights = compute_weights(
        SIZES, solve_exponent(Counter(SIZES), MixTargets(entropy=0.8, max_epochs=3))
    )
    assert weights[-1] * sum(SIZES) / SIZES[-1] == pytest.approx(3)
    assert entropy(weights) < 0.8


def test_extreme_targets():
    assert solve_exponent(Counter(SIZES), MixTargets(entropy=0.1)) == 1
    assert (
        solve_exponent({70: 1}, MixTargets())
        == solve_exponent({70: 3}, MixTargets())
        == 1
    )
    assert solve_exponent(Counter(SIZES), MixTargets(1, 1000)) == pytest.approx(
        0, abs=1e-6
    )
    with pytest.raises(ValueError, match="epochs"):
        solve_exponent({100: 1}, MixTargets(max_epochs=2, tokens=201))


def test_each_source_fills_token_budget_epoch_by_epoch(spark):
    rng = random.Random(1)
    sources = ["large"] * 900 + ["small"] * 60 + [None] * 40
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in sources]
    sizes = Counter()
    for source, text in zip(sources, texts):
        sizes[source] += len(split_words(text))
    targets = MixTargets(entropy=0.9, max_epochs=3.5, tokens=15_000)
    weights = compute_weights(
        sizes.values(), solve_exponent(Counter(sizes.values()), targets)
    )
    docs_df = documents(spark, texts, source=sources)

    mixed_df = mix_sources(docs_df, targets)
    rows = mixed_df.collect()

    assert "Python" not in mixed_df._jdf.queryExecution().sparkPlan().toString()
    for (source, size), weight in zip(sizes.items(), weights):
        sampled_rows = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.progress
        )
        token_budget, tokens_used, ids_by_epoch = (
            round(weight * 15_000),
            0,
            defaultdict(list),
        )
        for row in sampled_rows:
            assert (row.weight, row.progress) == pytest.approx(
                (weight, tokens_used / token_budget)
            )
            assert (row.epoch, row.text) == (tokens_used // size, texts[row.doc_id])
            ids_by_epoch[row.epoch].append(row.doc_id)
            tokens_used += len(split_words(row.text))
        assert tokens_used - sampled_rows[-1].n_tokens < token_budget <= tokens_used
        assert all(len(ids) == len(set(ids)) for ids in ids_by_epoch.values())
        assert (
            source == "large"
            or ids_by_epoch[0] != ids_by_epoch[1]
            and set(ids_by_epoch[0]) == set(ids_by_epoch[1])
        )
    assert set(mix_sources(docs_df.repartition(5), targets).collect()) == set(rows)
    assert set(mix_sources(docs_df, targets, seed=1).collect()) != set(rows)


def test_handles_edge_case_rows_without_reweighting(spark):
    texts = [None, "", " \n", "long " * 300_000, "same row", "same row", "no id"]
    docs_df = documents(
        spark, texts, [0, 1, 2, 3, 4, 4, None], source=["a", "b", "c", *"dddd"]
    )
    docs_df = add_conflicting_columns(
        docs_df, "weight", "epoch", "n_tokens", "progress", "size", "tokens", "_block"
    )
    rows = (
        mix_sources(docs_df)
        .select("doc_id", "n_tokens", "weight", "epoch", "size")
        .collect()
    )
    expected = [(3, 300_000), (4, 2), (4, 2), (None, 2)]
    assert Counter(rows) == Counter((*row, 1.0, 0, "unrelated") for row in expected)


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_rows_are_distributed_across_tasks(spark, divided, hot_id):
    ids = [*range(1000, 2000), *[hot_id] * 1000]
    notes = ["plain"] * 1900 + [None] * 60 + ["null"] * 40
    docs_df = documents(
        spark, ["same words"] * 2000, ids, source=["a"] * 2000, note=notes
    )
    docs_df = add_conflicting_columns(docs_df, "row", "count", "copy").withColumn(
        "tags", expr("map(1, 2)")
    )
    targets = MixTargets(tokens=6000)

    def collect_mixed_rows(df):
        columns = (
            "doc_id",
            "note",
            "epoch",
            "progress",
            spark_partition_id().alias("task"),
        )
        return sorted(
            mix_sources(df, targets).select(*columns).collect(), key=itemgetter(3)
        )

    rows = collect_mixed_rows(docs_df)

    assert [row.progress for row in rows] == pytest.approx(
        [n / 3000 for n in range(3000)]
    )
    assert Counter(row[:2] for row in rows if row.epoch == 0) == Counter(
        zip(ids, notes)
    )
    rows_per_task = Counter(row.task for row in rows if row.doc_id == hot_id)
    assert max(rows_per_task.values()) < rows_per_task.total() / 3
    assert [row[:4] for row in collect_mixed_rows(docs_df.repartition(5))] == [
        row[:4] for row in rows
    ]


def test_accepts_custom_token_counts(spark):
    docs_df = documents(spark, [None] * 3, source=["a"] * 3)
    mixed_df = mix_sources(docs_df, tokens=col("doc_id") * 10)
    assert sorted(mixed_df.select("doc_id", "n_tokens").collect()) == [(1, 10), (2, 20)]


def test_empty_input(spark):
    assert mix_sources(documents(spark, [], source=[])).collect() == []


def test_sample_corpus_mix_preserves_size_and_balances_sources(
    spark, sample_folder, sample_docs
):
    tokens_by_source = dict(
        source_mix(spark, sample_folder).groupBy("source").sum("n_tokens").collect()
    )
    total_tokens = sum(len(split_words(doc["text"])) for doc in sample_docs)
    assert sum(tokens_by_source.values()) == pytest.approx(total_tokens, rel=0.05)
    assert entropy(compute_weights(tokens_by_source.values(), 1)) >= 0.945
