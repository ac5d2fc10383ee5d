"""Approximate nearest neighbours by Euclidean distance, with inverted lists and adaptive scans.

The index is a table of blocks. Each holds some vectors of one list, as given and also rotated and
laid out by dimension. A search first scans each query's own list, which gives it a distance to
beat. It then scans the other probed lists, where tests on partial distances abandon most candidates
(see ``dimension_scan``). Queries reach the blocks through a join, in parcels; none is broadcast.

Tables have the columns ``vec_id`` and ``embedding``, and others are ignored. A row takes no part if
its id is null, or if its vector is null, zero, holds a null or non-finite component, or has another
length than most indexed vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from tillwatch.llm.blocks import annotate_batches, blocks
from tillwatch.llm.dimension_scan import (
    COLUMN_BLOCK_WIDTH,
    to_column_blocks,
    paired_distances,
    random_rotation,
    squared_distances,
    find_candidate_pairs,
)
from tillwatch.llm.inverted_lists import InvertedLists, fit_inverted_lists
from tillwatch.sources.workspace import ScratchTable, materialize

SIGNIFICANCE = 2.1

_BLOCK_BYTES = 1 << 18
_PAIR_BATCH_SIZE = 1 << 16
_BLOCK_SCHEMA = "list long, share long, ids binary, columns binary, originals binary"
_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """The stored blocks, the lists that they belong to, and how their vectors are kept."""

    blocks: DataFrame
    lists: InvertedLists
    rotation: np.ndarray
    precision: type


def build_index(
    vectors: DataFrame, recall: float = 0.97, sample_size: int = 20_000, seed: int = 0
) -> VectorIndex:
    """Index every usable row, with lists fitted for ``recall`` on at most ``sample_size`` rows."""
    is_single = (
        vectors.select("embedding").schema[0].dataType.elementType == FloatType()
    )
    precision = np.float32 if is_single else np.float64
    usable = _filter_valid_vectors(vectors, "float" if is_single else "double")
    lengths = usable.groupBy(F.size("embedding").alias("length")).count()
    dimension, n_vectors = lengths.orderBy(desc("count"), "length").first() or (1, 0)
    usable = usable.filter(F.size("embedding") == dimension)

    draw = xxhash64(lit(seed), "vec_id", "embedding")
    drawn = usable.filter(pmod(draw, lit(max(n_vectors, 1))) < sample_size)
    sample = _to_matrix(
        drawn.orderBy(draw).limit(sample_size).toArrow()["embedding"], dimension
    )
    points = sample.astype(np.float64) if len(sample) else np.zeros((1, dimension))
    lists = fit_inverted_lists(points, max(n_vectors, 1), recall)
    rotation = random_rotation(dimension, seed)

    def assign(embeddings: pa.Array) -> list:
        homes = lists.nearest(_to_matrix(embeddings, dimension))
        return [homes, lists.shares[homes]]

    def lay_out(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            members = _to_matrix(block["embedding"], dimension)
            row = {
                "list": key[0].as_py(),
                "share": key[1].as_py(),
                "ids": block["vec_id"].to_numpy().tobytes(),
                "columns": to_column_blocks(members, rotation)
                .astype(precision)
                .tobytes(),
                "originals": members.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])

    laid_out = (
        annotate_batches(usable, "embedding", "list long, shares long", lambda: assign)
        .select(
            "vec_id", "embedding", "list", pmod(xxhash64(draw), "shares").alias("share")
        )
        .groupBy("list", "share")
        .applyInArrow(lay_out, _BLOCK_SCHEMA)
    )
    return VectorIndex(materialize(laid_out), lists, rotation, precision)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    probes: int | None = None,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact distance of the original vectors, and ties go to the smaller id. Rows
    with the query's own id are no candidates. A query gets fewer than ``k`` only if the index has
    no more, and so none from an empty one. A repeated indexed row is a candidate each time. Queries
    that share an id are asked once, with the least of their vectors.
    """
    asked = (
        _filter_valid_vectors(queries, "double")
        .filter(F.size("embedding") == len(index.rotation))
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.min("embedding").alias("embedding"))
    )
    lists = index.lists
    dimension = len(index.rotation)

    def homes(embeddings: pa.Array) -> list:
        return [lists.nearest(_to_matrix(embeddings, dimension))]

    with ScratchTable(
        annotate_batches(asked, "embedding", "home long", lambda: homes)
    ) as placed:
        at_home = placed.rows.withColumns({"radius": lit(math.inf), "further": lit(0)})
        with ScratchTable(
            _select_top_k(_scan_index(index, at_home, k, significance), k)
        ) as first:
            radii = first.rows.filter(col("rank") == k).select("query_id", "score")
            # A query whose own list is too short goes to all others, to get its full count.
            further = when(col("score").isNull(), len(lists.centres))
            away = placed.rows.join(radii, "query_id", "left").withColumns(
                {
                    "radius": coalesce("score", lit(math.inf)),
                    "further": further.otherwise((probes or lists.probes) - 1),
                }
            )
            hits = _scan_index(index, away.filter("further > 0"), k, significance)
            return materialize(
                _select_top_k(hits.unionByName(first.rows.drop("rank")), k)
            )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """The share of the true neighbours that ``search`` finds; 1 if there are none."""
    pair = ["query_id", "vec_id"]
    exact = search(index, queries, k, len(index.lists.centres), math.inf).select(pair)
    missed = exact.exceptAll(search(index, queries, k).select(pair))
    return 1 - missed.count() / max(exact.count(), 1)


def _filter_valid_vectors(vectors: DataFrame, kind: str) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast(f"array<{kind}>").alias("embedding"),
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().reshape(-1, dimension)


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _scan_index(
    index: VectorIndex, queries: DataFrame, k: int, significance: float
) -> DataFrame:
    """Up to ``k`` hits a block within each query's ``radius``.

    A query goes to the ``further`` nearest lists other than its ``home``, or there if that is 0.
    """
    lists = index.lists
    rotation = index.rotation
    precision = index.precision
    dimension = len(rotation)

    def parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            vectors = _to_matrix(block["embedding"], dimension)
            ids, radii, homes, further = (
                block[name].to_numpy()
                for name in ("query_id", "radius", "home", "further")
            )
            turns = lists.turns(vectors, homes)
            is_probed = (turns <= further[:, None]) & (
                (turns > 0) == (further > 0)[:, None]
            )
            for number in np.flatnonzero(is_probed.any(axis=0)):
                chosen = is_probed[:, number]
                row = {
                    "list": number,
                    "shares": lists.shares[number],
                    "query_ids": ids[chosen].tobytes(),
                    "queries": vectors[chosen].tobytes(),
                    "radii": radii[chosen].tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row])

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meetings in blocks(batches):
            hits = [
                found
                for meeting in meetings.to_pylist()
                for found in _IndexBlock(meeting, rotation, precision).hits(
                    meeting, k, significance
                )
            ]
            yield pa.record_batch(
                list(map(np.concatenate, zip(*hits))), _HITS_SCHEMA.split()[::2]
            )

    return (
        queries.mapInArrow(
            parcels,
            "list long, shares long, query_ids binary, queries binary, radii binary",
        )
        .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
        .join(index.blocks, ["list", "share"])
        .mapInArrow(scan_blocks, _HITS_SCHEMA)
    )


class _IndexBlock:
    """A block of the index, unpacked in a task."""

    def __init__(self, row: dict, rotation: np.ndarray, precision: type):
        self._rotation = rotation
        self._ids = np.frombuffer(row["ids"], np.int64)
        size = len(self._ids)
        self._columns = np.frombuffer(row["columns"], precision).reshape(
            -1, size, COLUMN_BLOCK_WIDTH
        )
        self._originals = np.frombuffer(row["originals"], precision).reshape(size, -1)

    def hits(
        self, parcel: dict, k: int, significance: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """The query ids, member ids and distances of the best survivors of a parcel of queries."""
        all_ids = np.frombuffer(parcel["query_ids"], np.int64)
        all_queries = np.frombuffer(parcel["queries"]).reshape(len(all_ids), -1)
        all_radii = np.frombuffer(parcel["radii"])
        step = max(1, _PAIR_BATCH_SIZE // len(self._ids))
        for start in range(0, len(all_ids), step):
            ids = all_ids[start : start + step]
            queries = all_queries[start : start + step]
            columns = to_column_blocks(queries, self._rotation)
            radii = all_radii[start : start + step]
            if np.isinf(radii).any():
                radii = np.minimum(radii, self._first_radii(ids, queries, columns, k))
            query, member = find_candidate_pairs(
                columns, self._columns, radii, significance
            )
            is_other = ids[query] != self._ids[member]
            query, member = query[is_other], member[is_other]
            scores = paired_distances(queries[query], self._originals[member])
            order = np.lexsort((self._ids[member], scores, query))
            best = order[np.arange(len(order)) - query.searchsorted(query) < k]
            yield ids[query[best]], self._ids[member[best]], scores[best]

    def _first_radii(
        self, ids: np.ndarray, queries: np.ndarray, columns: np.ndarray, k: int
    ) -> np.ndarray:
        """A distance that ``k`` members are within: those nearest in the first dimensions."""
        if len(self._ids) <= k:
            return np.full(len(ids), np.inf)
        partial = squared_distances(columns[0], self._columns[0].astype(np.float64))
        partial[ids[:, None] == self._ids] = np.inf
        likely = partial.argpartition(k, axis=1)[:, :k]
        exact = paired_distances(queries[:, None], self._originals[likely])
        return np.where(self._ids[likely] == ids[:, None], np.inf, exact).max(axis=1)
