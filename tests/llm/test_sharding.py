"""Tests that the shard lookup table is balanced and stable, and determines shard assignment."""

from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    add_conflicting_columns,
)
from tillwatch.llm.queries import sharded_documents
from tillwatch.llm.sharding import (
    ShardTable,
    _iter_preferred_slots,
    moves,
    make_shard_names,
    place,
    write_shards,
)


def test_slots_are_assigned_round_robin_by_preference():
    names, shard_by_slot = ["a", "b", "c"], {}
    preferences = {name: list(_iter_preferred_slots(name, 13)) for name in names}
    assert all(sorted(order) == list(range(13)) for order in preferences.values())
    for name in (names * 5)[:13]:
        shard_by_slot[
            min(set(range(13)) - set(shard_by_slot), key=preferences[name].index)
        ] = name
    assert ShardTable(["c", "a", "b"], 13).owners == [
        shard_by_slot[slot] for slot in range(13)
    ]


def test_slot_counts_are_proportional_to_weights():
    assert set(Counter(ShardTable(make_shard_names(64)).owners).values()) == {
        1024,
        1025,
    }
    assert Counter(ShardTable({"a": 3, "b": 1}, 401).owners) == {"a": 301, "b": 100}


@pytest.mark.parametrize(
    "shards, slots", [([], 7), (["a"], 9), ({"a": 0}, 7), ({"a": 8}, 7)]
)
def test_rejects_invalid_shard_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_adding_shard_causes_near_minimal_reassignment(spark):
    docs = spark.range(50_000).toDF("doc_id")
    old_table = ShardTable(make_shard_names(19))
    new_table = ShardTable(make_shard_names(20))
    move_counts = dict(
        moves(docs, old_table, new_table).groupBy("shard").count().collect()
    )
    assert move_counts.pop("shard-00019") == pytest.approx(2500, rel=0.1)
    assert sum(move_counts.values()) < 500


def test_shard_assignment_uses_broadcast_join(spark):
    table = ShardTable(make_shard_names(5), 101)
    sharded_df = place(spark.range(1000).toDF("doc_id"), table).withColumn(
        "hash", xxhash64("doc_id")
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "RDD" not in plan
    )
    rows = sharded_df.collect()
    assert len(rows) == 1000 and all(
        row.shard == table.owners[row.hash % 101] for row in rows
    )


def test_round_trip_preserves_edge_case_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000, "same row", "same row", "no id"]
    ids = [*range(len(texts) - 2), len(texts) - 3, None]
    docs = add_conflicting_columns(documents(spark, texts, ids), "slot", "Shard")
    table = ShardTable(["1", "2"])
    rows = collect_sorted_by_id(write_shards(docs, table, str(tmp_path / "shards")))
    assert [(row.doc_id, row.text) for row in rows] == list(zip(ids, texts))
    assert all(
        row.shard == table.owners[row.slot] and row.extra == "unrelated" for row in rows
    )
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        "shard=1",
        "shard=2",
    }
    assert (
        write_shards(documents(spark, []), table, str(tmp_path / "empty")).collect()
        == []
    )


def test_sample_corpus_is_sharded_without_data_loss(spark, sample_folder, sample_docs):
    rows = collect_sorted_by_id(sharded_documents(spark, sample_folder))
    expected_sizes = [
        (doc["doc_id"], len((doc["text"] or "").encode())) for doc in sample_docs
    ]
    assert [(row.doc_id, row.n_bytes) for row in rows] == expected_sizes
    assert len({row.shard for row in rows}) == 64
