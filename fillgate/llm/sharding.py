"""Consistent sharding with a Maglev-style lookup table (Eisenbud et al., 2016).

Each shard has a preference list, a permutation of the slots of a prime-sized table, and shards take
turns claiming their first unassigned slot. This allocates slots in proportion to shard weights, and
adding or removing a shard moves few rows between the others. Each row's key is hashed to a slot.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgate.llm.frames import AliasedTable, columns_by_name

Shards = Sequence[str] | Mapping[str, float]

TABLE_SIZE = 65_537
# The table is built on the driver and broadcast. Its size is independent of the data.
MAX_TABLE_SIZE = 1 << 22


def numbered_shards(num_shards: int) -> list[str]:
    """Return numbered shard names that are stable when the shard count changes."""
    return [f"shard-{i:05d}" for i in range(num_shards)]


def lookup_table(shards: Shards, size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard table. It depends on shard names and weights, not their order."""
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "There must be at least one shard, and all weights must be positive."
        )
    if not len(weights) <= size <= MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(
            f"The size must be a prime from the number of shards to {MAX_TABLE_SIZE}."
        )

    preferences = {name: _preferences(name, size) for name in weights}
    # The shard with the lowest ratio of assigned slots to weight picks next.
    heap = sorted((0.0, name, 0) for name in weights)
    slot_to_shard: list[str | None] = [None] * size
    for _ in range(size):
        _, name, num_assigned = heap[0]
        slot_to_shard[
            next(slot for slot in preferences[name] if slot_to_shard[slot] is None)
        ] = name
        heapq.heapreplace(
            heap, ((num_assigned + 1) / weights[name], name, num_assigned + 1)
        )
    return slot_to_shard


def assign_shards(
    df: DataFrame, key: Sequence[str], shards: Shards, *, table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle.

    No rows are dropped. Rows with the same key, including duplicates and null keys, share a shard.
    Other columns pass through unless an output column has the same name.
    """
    if not key:
        raise ValueError("Sharding needs at least one key column.")
    table = AliasedTable(df, *key)
    slot_to_shard = pa.table(
        {"slot": range(table_size), "shard": lookup_table(shards, table_size)}
    )
    slot = F.pmod(F.xxhash64(*(table[name] for name in key)), F.lit(table_size))
    lookup = F.broadcast(df.sparkSession.createDataFrame(slot_to_shard))
    sharded = table.rows.withColumn("slot", slot).join(lookup, "slot", "left")
    return table.restore(sharded, columns_by_name("slot", "shard"))


def write_shards(df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows to a new directory as Parquet partitioned by `shard`, then read them back.

    Rebalancing keeps the file count per shard low, while splitting oversized shards across tasks.
    Empty shards get no partition directory.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def _preferences(shard_name: str, size: int) -> Iterator[int]:
    """Return a shard's slot permutation. `size` is prime, so any stride visits every slot once."""
    digest = sha256(shard_name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
