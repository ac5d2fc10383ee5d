"""Tests for nearest-neighbour search: recall, exact scores and early pruning of candidates."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import add_conflicting_columns
from tillwatch.llm.dimension_scan import (
    to_column_blocks,
    paired_distances,
    random_rotation,
    find_candidate_pairs,
)
from tillwatch.llm.neighbours import build_index, measure_recall, search
from tillwatch.llm.queries import nearest_embeddings


def table(spark, vectors, ids=None, kind=pa.float32()):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    columns = {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(kind))}
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_neighbours(result_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return dict(neighbours_by_query)


def compute_recall(result_df, vectors, query_ids):
    """Return recall@10 for ``result_df``, asserting that its scores and ordering are exact."""
    neighbours_by_query = collect_neighbours(result_df)
    hits = 0
    assert list(neighbours_by_query) == list(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        ids = [vec_id for vec_id, _ in neighbours]
        assert [score for _, score in neighbours] == pytest.approx(
            distances[ids].tolist(), rel=1e-12
        )
        assert len(set(ids)) == 10 and neighbours == sorted(
            neighbours, key=lambda pair: pair[::-1]
        )
        hits += len(set(ids) & set(distances.argsort(kind="stable")[:10].tolist()))
    return hits / (10 * len(neighbours_by_query))


def test_scan_prunes_distant_pairs_in_first_block_and_keeps_near_pairs():
    rng = np.random.default_rng(1)
    rotation = random_rotation(100, 0)
    vectors = rng.normal(size=(2000, 100)) * np.repeat([1, 4], 1000)[:, None]
    query = np.zeros((1, 100))
    radius = np.array([10.0])
    query_blocks = to_column_blocks(query, rotation)
    vector_blocks = to_column_blocks(vectors, rotation)
    within_radius = set(np.flatnonzero(paired_distances(query, vectors) <= radius))
    assert (
        set(find_candidate_pairs(query_blocks, vector_blocks, radius, math.inf)[1])
        == within_radius
    )
    assert len(
        within_radius
        - set(find_candidate_pairs(query_blocks, vector_blocks, radius, 2.1)[1])
    ) < 0.01 * len(within_radius)

    vector_blocks[1:] = 0
    assert (
        np.sum(
            find_candidate_pairs(query_blocks, vector_blocks, radius, 2.1)[1] >= 1000
        )
        < 10
    )


def test_recall_on_clustered_vectors_with_one_third_duplicates(spark):
    rng = np.random.default_rng(2)
    centroids = 4 * rng.normal(size=(40, 40))
    vectors = (
        centroids[rng.integers(40, size=6000)] + rng.normal(size=(6000, 40))
    ).astype("f4")
    vectors[::3] = vectors[0]
    vectors_df = add_conflicting_columns(
        table(spark, vectors), "list", "share", "score", "rank", "query_id", "home"
    )
    index = build_index(vectors_df, sample_size=3000)
    queries_df = vectors_df.filter("vec_id % 50 = 0")

    recall = compute_recall(search(index, queries_df), vectors, range(0, 6000, 50))

    assert recall >= 0.93 and measure_recall(index, queries_df) == pytest.approx(recall)
    assert (
        index.lists.probes <= len(index.lists.centres) / 5
        and index.lists.shares.max() > 5
    )


def test_search_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
        [1, 1],
    ]
    valid_vectors = [[1, 0], [0, 1], [2, 1], [2, 1], [3e38, 3e38]]
    vectors_df = table(
        spark, invalid_vectors + valid_vectors, [*range(7), None, 10, 12, 11, 11, 13]
    )
    neighbours_by_query = collect_neighbours(
        search(build_index(vectors_df), vectors_df)
    )
    assert {
        query_id: [vec_id for vec_id, _ in neighbours]
        for query_id, neighbours in neighbours_by_query.items()
    } == {
        10: [11, 11, 12, 13],
        11: [10, 12, 13],
        12: [10, 11, 11, 13],
        13: [10, 11, 11, 12],
    }


def test_search_preserves_double_precision(spark):
    vectors_df = table(spark, [[1.0], [1 + 3e-12], [1 + 1e-12]], kind=pa.float64())
    neighbours_by_query = collect_neighbours(
        search(build_index(vectors_df), vectors_df.filter("vec_id = 0"), k=1)
    )
    assert neighbours_by_query == {0: [(2, (1 + 1e-12) - 1)]}


def test_empty_and_single_vector_indexes(spark):
    empty_df = table(spark, [])
    single_vector_df = table(spark, [[1.0]])
    assert search(build_index(empty_df), single_vector_df).collect() == []
    assert (
        measure_recall(build_index(single_vector_df), single_vector_df.union(empty_df))
        == 1
    )


def test_recall_on_sample_embeddings(spark, test_data):
    folder = test_data / "sf0.1"
    embeddings_table = pq.read_table(folder / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings_table["embedding"].to_pylist())
    result_df = nearest_embeddings(spark, str(folder))
    assert compute_recall(result_df, vectors, range(0, len(vectors), 100)) >= 0.9
