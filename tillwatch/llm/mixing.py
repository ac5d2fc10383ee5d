"""Temperature-based source mixing, using only built-in Spark functions.

A source's weight is its fraction of all tokens raised to an exponent, then normalised. An exponent
of 1 keeps the natural distribution and 0 makes it uniform. The weight sets the source's token
budget, which is filled by reading its blocks of documents in a different order each epoch.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tillwatch.sources.workspace import ScratchTable, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTargets:
    """Targets and constraints for a source mix.

    ``entropy`` is the target entropy of the weights, as a fraction of that of uniform weights. No
    source is read more than ``max_epochs`` times, even if the entropy target is missed as a result,
    so an entropy of 1 gives the most uniform mix within that limit. ``tokens`` is the total token
    budget and defaults to the size of the corpus.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    tokens: int | None = None

    def __post_init__(self):
        if not 0 <= self.entropy <= 1:
            raise ValueError("the entropy is a share from 0 to 1")
        if self.tokens is not None and self.tokens <= 0:
            raise ValueError("a mix needs at least one token")


def mix_sources(
    docs: DataFrame,
    targets: MixTargets = MixTargets(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` to meet ``targets``, returning one row each time a document is sampled.

    Adds or replaces ``n_tokens``, the source's ``weight``, the zero-based ``epoch``, and
    ``progress``, the fraction of the source's budget consumed before this row. Ordering by progress
    interleaves the sources by weight. A source exceeds its budget by less than one document.

    ``tokens`` gives each row's token count and defaults to the word count of ``text``. Rows with no
    tokens are never sampled, so a table with no tokens gives an empty result. A null ``source`` is
    treated as a separate source. Duplicate rows, however many, and rows with a null ``doc_id`` are
    treated as ordinary documents.
    """
    if tokens is None:
        docs = docs.filter(col("text").rlike(WORD_PATTERN))
        tokens = regexp_count("text", lit(WORD_PATTERN))
    else:
        docs = docs.filter(tokens > 0)
    sampling_hash = xxhash64(lit(seed), "doc_id", "text")
    assigned_docs, blocks = _assign_blocks(
        docs.withColumns({"n_tokens": tokens.cast("long"), "_draw": sampling_hash})
    )
    with blocks:
        read_plan = materialize(_plan_block_reads(blocks.rows, targets, seed))

    block_window = Window.partitionBy("_block").orderBy("_draw", "n_tokens")
    token_offset = col("_block_start") + col("_row_start")
    return (
        assigned_docs.drop("weight", "epoch", "_block_start", "_budget")
        .withColumn("_row_start", _exclusive_running_sum("n_tokens", block_window))
        .join(read_plan, "_block")
        .filter(token_offset < col("_budget"))
        .withColumn("progress", token_offset / col("_budget"))
        .drop("_draw", "_block", "_row_start", "_block_start", "_budget")
    )


def solve_exponent(size_counts: Mapping[int, int], targets: MixTargets) -> float:
    """Return the exponent closest to 1 that meets the entropy target, subject to the epoch limit.

    ``size_counts`` maps each source size, in tokens, to the number of sources of that size.
    """
    if not size_counts:
        return 1.0
    budget = _budget(size_counts, targets)
    min_size = min(size_counts)
    if budget > targets.max_epochs * _power_sum(size_counts, 1):
        raise ValueError(f"{budget} tokens need more than {targets.max_epochs} epochs")

    def meets_entropy_target(exponent: float) -> bool:
        total = _power_sum(size_counts, exponent)
        weights = ((size**exponent / total, n) for size, n in size_counts.items())
        entropy = -math.fsum(n * weight * math.log(weight) for weight, n in weights)
        return entropy >= targets.entropy * math.log(sum(size_counts.values()))

    def is_within_epoch_limit(exponent: float) -> bool:
        sampled_tokens = budget * min_size**exponent / _power_sum(size_counts, exponent)
        return sampled_tokens <= targets.max_epochs * min_size

    return max(
        _bisect(meets_entropy_target, 0.0, 1.0),
        _bisect(is_within_epoch_limit, 1.0, 0.0),
    )


def _assign_blocks(docs: DataFrame) -> tuple[DataFrame, ScratchTable]:
    """Assign each row a ``_block`` by sampling hash; return the rows and per-block token totals.

    Duplicate rows share a hash and can cause skew, so rows in oversized blocks are rehashed.
    """
    # About sqrt(N) blocks per source lets one task handle a source's blocks or a block's rows.
    blocks_per_source = math.isqrt(docs.count()) + 1
    block_id = xxhash64("source", pmod("_draw", lit(blocks_per_source)))
    row_limit = 4 * blocks_per_source

    def build_blocks(df: DataFrame) -> tuple[DataFrame, ScratchTable]:
        assigned_docs = df.withColumn("_block", block_id)
        aggregates = F.sum("n_tokens").alias("tokens"), count("*").alias("n_rows")
        block_sizes = assigned_docs.groupBy("source", "_block").agg(*aggregates)
        return assigned_docs, ScratchTable(
            block_sizes, crowded=count_if(col("n_rows") > row_limit)
        )

    assigned_docs, blocks = build_blocks(docs)
    if not blocks.metrics["crowded"]:
        return assigned_docs, blocks
    with blocks:
        skewed_blocks = materialize(
            blocks.rows.filter(col("n_rows") > row_limit).select("_block")
        )
    # Safe to broadcast: N rows give fewer than sqrt(N) / 4 skewed blocks, 2 MB for a trillion rows.
    skewed_blocks = broadcast(skewed_blocks)
    rehashed_docs = _rehash_duplicates(
        assigned_docs.join(skewed_blocks, "_block", "semi"), blocks_per_source
    )
    return build_blocks(
        assigned_docs.join(skewed_blocks, "_block", "anti").unionByName(rehashed_docs)
    )


def _rehash_duplicates(df: DataFrame, chunk_size: int) -> DataFrame:
    """Return the same rows with a distinct ``_draw`` hash for each duplicate.

    Duplicates are counted map-side and regenerated in chunks, so no single task processes them all.
    """
    row = col("row")
    chunk_start = col("first")
    n_copies = col("copies")
    # Hash both forms: JSON separates values that cast to the same string, while the string cast
    # preserves timestamp microseconds.
    content_hash = xxhash64(to_json(row), row.cast("string"))
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.select(struct("*").alias("row"))
        .groupBy(content_hash.alias("content"))
        .agg(first(row).alias("row"), count("*").alias("copies"))
        .withColumn("first", explode(sequence(lit(1), n_copies, lit(chunk_size))))
        .repartition(n_partitions, "content", chunk_start)
        .withColumn(
            "copy",
            explode(
                sequence(chunk_start, least(chunk_start + chunk_size - 1, n_copies))
            ),
        )
        .select(row.withField("_draw", xxhash64("content", "copy")).alias("row"))
        .select("row.*")
    )


def _plan_block_reads(blocks: DataFrame, targets: MixTargets, seed: int) -> DataFrame:
    """Return one row per (block, epoch) read that starts within its source's token budget."""
    # Safe to collect: T tokens allow fewer than sqrt(2 T) distinct sizes, for any number of sources.
    source_sizes = blocks.groupBy("source").agg(F.sum("tokens").alias("size"))
    size_counts = dict(source_sizes.groupBy("size").count().collect())
    exponent = solve_exponent(size_counts, targets)

    size = col("size")
    epoch = col("epoch")
    budget = col("_budget")
    weight = F.pow(size, exponent) / (_power_sum(size_counts, exponent) or 1.0)
    source_budget = greatest(
        F.round(weight * _budget(size_counts, targets)).cast("long"), lit(1)
    )
    epoch_window = Window.partitionBy("source", epoch).orderBy(
        xxhash64(lit(seed), epoch, "_block")
    )
    return (
        blocks.withColumn("size", F.sum("tokens").over(Window.partitionBy("source")))
        .withColumns({"weight": weight, "_budget": source_budget})
        .withColumn(
            "epoch", explode(sequence(lit(0), ceil(budget / size).cast("int") - 1))
        )
        .withColumn(
            "_block_start",
            epoch * size + _exclusive_running_sum("tokens", epoch_window),
        )
        .filter(col("_block_start") < budget)
        .select("_block", "weight", "epoch", "_block_start", "_budget")
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _budget(size_counts: Mapping[int, int], targets: MixTargets) -> int:
    return targets.tokens or sum(size * n for size, n in size_counts.items())


def _power_sum(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(n * size**exponent for size, n in size_counts.items())


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Return the value closest to ``target`` that satisfies ``predicate``, given ``feasible`` does."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible
