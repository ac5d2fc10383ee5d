"""SentencePiece encoding through a table of distinct chunks, and decoding.

SentencePiece writes spaces as the marker ``▁``. If no piece has a marker after another character,
no piece reaches across the start of a word. A text then falls into chunks, each a run of markers
and the word after it, whose ids do not depend on their neighbours. So a distinct chunk is segmented
once, and its ids are joined back to every position where it stands.

The chunks that recur most are segmented once for the whole corpus and broadcast. The long tail is
segmented once per block of texts, which is far cheaper than shuffling a row for every word.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2
from sentencepiece import SentencePieceProcessor

from tillwatch.llm.blocks import Annotator, annotate_batches, blocks, concat_text_bytes
from tillwatch.sources.workspace import ScratchTable

WORD_BOUNDARY_MARKER = "▁"

# Longer chunks stay out of the broadcast table, so that none of its rows exceeds 170 bytes.
MAX_SHARED_CHUNK_BYTES = 32

# A serialised normaliser that, appended to a model, overrides the model's own: it has no character
# map, adds no leading marker and trims no spaces. Chunks are normalised already.
_NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")


def encode(docs: DataFrame, model_path: str, shared_chunks: int = 250_000) -> DataFrame:
    """Add ``ids``: the pieces of the whole ``text``, exactly as the library gives them.

    There are no begin or end ids. A null or empty text has no ids. Every row is encoded, also a
    repeated one, and other columns pass through; one named ``ids`` is replaced. ``shared_chunks``
    bounds the rows of the broadcast table and never changes a result. A model with a piece that
    reaches across the start of a word is refused.
    """
    model = Path(model_path).read_bytes()
    _Segmenter(model).check_pieces()
    table = docs.sparkSession.sparkContext.broadcast(
        _build_chunk_cache(docs, model, shared_chunks)
    )

    def prepare() -> Annotator:
        segmenter = _Segmenter(model)
        return lambda texts: [segmenter.encode(texts, *table.value)]

    return annotate_batches(docs, "text", "ids array<int>", prepare)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``decoded``, the text that ``ids`` stand for. Null ids give an empty text."""
    model = Path(model_path).read_bytes()

    def prepare() -> Annotator:
        processor = SentencePieceProcessor(model_proto=model)

        def texts_of(ids: pa.Array) -> list:
            rows = ids.fill_null([]).to_numpy(zero_copy_only=False)
            return [
                [processor.decode(row.tolist()) if len(row) else "" for row in rows]
            ]

        return texts_of

    return annotate_batches(encoded, "ids", "decoded string", prepare)


def _build_chunk_cache(
    docs: DataFrame, model: bytes, size: int
) -> tuple[pa.Array, pa.Array]:
    """At most ``size`` of the chunks that recur most, and the ids of each."""

    def recurring_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _Segmenter(model)
        for block in blocks(batches):
            chunks, uses = segmenter.chunks(block["text"])[0].value_counts().flatten()
            is_short = pc.less_equal(pc.binary_length(chunks), MAX_SHARED_CHUNK_BYTES)
            counted = pa.record_batch({"chunk": chunks.cast(pa.string()), "uses": uses})
            yield counted.filter(pc.and_(is_short, pc.greater(uses, 1)))

    def prepare() -> Annotator:
        segmenter = _Segmenter(model)
        return lambda chunks: [segmenter.segment(chunks)]

    graded = (
        docs.select(col("text").alias("text"))
        .mapInArrow(recurring_chunks, "chunk string, uses long")
        .groupBy("chunk")
        .agg(floor(4 * log2(F.sum("uses"))).alias("grade"))
    )
    with ScratchTable(graded) as stored:
        admitted = []
        for grade, n_chunks in sorted(
            stored.rows.groupBy("grade").count().collect(), reverse=True
        ):
            size -= n_chunks
            if size >= 0:
                admitted.append(grade)
        shared = stored.rows.filter(col("grade").isin(admitted)).select("chunk")
        table = annotate_batches(shared, "chunk", "ids array<int>", prepare).toArrow()
    return (
        table["chunk"].combine_chunks().cast(pa.large_string()),
        table["ids"].combine_chunks(),
    )


class _Segmenter:
    """A model loaded in a task."""

    def __init__(self, model: bytes):
        self._whole = SentencePieceProcessor(model_proto=model)
        self._verbatim = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)

    def check_pieces(self) -> None:
        crossing = re.compile(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}")
        for piece in self._whole.id_to_piece(list(range(self._whole.vocab_size()))):
            if crossing.search(piece):
                raise ValueError(
                    f"the piece {piece!r} reaches across the start of a word"
                )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The chunks of all texts in a row, and the offsets that bound each text's."""
        marked = [self._whole.normalize(text or "") for text in texts.to_pylist()]
        data, bounds = concat_text_bytes(pa.array(marked, pa.large_string()))
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        is_marker = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[: len(is_marker)] = is_marker
        is_cut[3:] &= ~is_marker
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        buffers = pa.py_buffer(cuts), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(
            len(cuts) - 1, *buffers
        ), cuts.searchsorted(bounds)

    def segment(self, chunks: pa.Array) -> pa.Array:
        ids = self._verbatim.encode(
            chunks.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        return pa.array(ids, pa.list_(pa.int32()))

    def encode(
        self, texts: pa.Array, shared_chunks: pa.Array, shared_ids: pa.Array
    ) -> pa.Array:
        chunks, bounds = self.chunks(texts)
        # The shared chunks come first and are distinct, so they keep their numbers.
        coded = pa.concat_arrays([shared_chunks, chunks]).dictionary_encode()
        own_ids = self.segment(coded.dictionary[len(shared_chunks) :])
        table = pa.concat_arrays([shared_ids.cast(own_ids.type), own_ids])
        placed = table.take(coded.indices[len(shared_chunks) :])
        return pa.ListArray.from_arrays(placed.offsets.take(bounds), placed.values)
