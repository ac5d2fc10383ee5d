"""Assign documents to shards with a consistent-hashing lookup table, using only built-in functions.

Based on Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Each
shard has its own preference order over the slots of a prime-sized table, and shards claim their
first free slot in round-robin order. Slot counts then differ by at most one, and few slots are
reassigned among the other shards when a shard is added or removed.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

# Caps the lookup table because it is broadcast. Its size does not depend on the data.
MAX_SLOTS = 1_100_000


class ShardTable:
    """Maglev lookup table that maps each slot to a shard.

    ``shards`` is a list of names, or a mapping from name to weight (slots claimed per round).
    ``n_slots`` must be prime; 100 or more slots per shard keep the imbalance within one percent.
    """

    def __init__(
        self, shards: Sequence[str] | Mapping[str, int], n_slots: int = 65_537
    ):
        weights = shards if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
        if not weights or min(weights.values()) < 1:
            raise ValueError(
                "there must be shards, and each must claim a slot in its turn"
            )
        if not (sum(weights.values()) <= n_slots <= MAX_SLOTS and _is_prime(n_slots)):
            raise ValueError(
                f"slots must be a prime from one turn's claims to {MAX_SLOTS}"
            )
        round_robin = [name for name in sorted(weights) for _ in range(weights[name])]
        preferences = {name: _iter_preferred_slots(name, n_slots) for name in weights}
        self.owners: list[str | None] = [None] * n_slots
        for i in range(n_slots):
            name = round_robin[i % len(round_robin)]
            free_slot = next(
                slot for slot in preferences[name] if self.owners[slot] is None
            )
            self.owners[free_slot] = name

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
        shard_names = from_json(lit(json.dumps(self.owners)), "array<string>")
        return spark.range(1, numPartitions=1).select(
            posexplode(shard_names).alias("slot", "shard")
        )


def make_shard_names(count: int) -> list[str]:
    """Return ``count`` shard names that remain stable when more shards are added."""
    return [f"shard-{number:05d}" for number in range(count)]


def place(
    docs: DataFrame, table: ShardTable, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace ``slot`` and ``shard`` based on the hash of ``keys``, without a shuffle.

    Every row is assigned. Rows with equal keys share a slot, and null is treated as a normal value.
    """
    slot = pmod(xxhash64(*keys), lit(len(table.owners))).cast("int")
    shard_lookup = broadcast(table.rows(docs.sparkSession))
    return (
        docs.withColumn("slot", slot).drop("shard").join(shard_lookup, "slot", "left")
    )


def moves(
    docs: DataFrame,
    old_table: ShardTable,
    new_table: ShardTable,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the rows that the new table reassigns from ``old_shard`` to a different ``shard``."""
    old_assignments = place(docs, old_table, keys).withColumn("old_shard", col("shard"))
    return place(old_assignments, new_table, keys).filter(
        col("shard") != col("old_shard")
    )


def write_shards(
    docs: DataFrame, table: ShardTable, path: str, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write rows to ``shard=<name>`` partitions in the new directory ``path`` and read them back.

    Large shards are written by multiple tasks. Empty input leaves an empty directory.
    """
    sharded = place(docs, table, keys)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _iter_preferred_slots(name: str, n_slots: int) -> Iterator[int]:
    """Yield slots in preference order, each once because any stride is coprime to a prime size."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8])
    stride = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
    return ((offset + step * stride) % n_slots for step in range(n_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
