"""Running array code in tasks, on blocks of whole rows that are bounded in bytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 21

Annotator = Callable[[pa.Array], Sequence]


def blocks(batches: Iterable, limit: int = BLOCK_BYTES) -> Iterator:
    """Halve Arrow arrays or batches until each has at most ``limit`` bytes, or a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > limit:
            half = len(batch) // 2
            yield from blocks([batch.slice(0, half), batch.slice(half)], limit)
        elif len(batch):
            yield batch


def annotate_batches(
    rows: DataFrame, source: Column | str, added: str, prepare: Callable[[], Annotator]
) -> DataFrame:
    """Add the columns declared in ``added``, replacing any of the same names.

    Each task calls ``prepare`` once. The function that it returns takes a block of the values of
    ``source`` and gives one sequence per added column. All other columns stay in the JVM.
    """
    schema = StructType.fromDDL(added)
    fields = list(to_arrow_type(schema))

    def annotations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = prepare()
        for block in blocks(batches):
            columns = zip(annotator(block), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in columns]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # The generator keeps a later filter on an added column from running the function again.
    result = explode(array(arrow_udf(annotations, schema)(source)))
    unpacked = {name: col("_annotations")[name] for name in schema.names}
    return (
        rows.withColumn("_annotations", result)
        .withColumns(unpacked)
        .drop("_annotations")
    )


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets that bound each. Null counts as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pack_arrays(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The numbers between consecutive ``bounds``, each run as one binary value."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_arrays(runs: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ``packed`` runs in a row, and the offsets that bound each run."""
    data, bounds = concat_text_bytes(runs)
    return data.view(kind), bounds // np.dtype(kind).itemsize


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes from each start to its end."""
    raw = data.tobytes()
    return [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets that bound consecutive groups of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_group_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of consecutive groups of the given sizes, its group and its place in it."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]
