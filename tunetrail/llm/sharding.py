"""Assign rows to shards by consistent hashing, so few rows move when shards are added or removed.

The lookup table is populated as in Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer". Its
size is independent of the data, so it is broadcast, and assigning a row takes one hash and one probe in the JVM.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

LOOKUP_TABLE_SIZE = 65_537
MAX_LOOKUP_TABLE_SIZE = 2_000_000


def build_lookup_table(
    shards: Iterable[int], size: int = LOOKUP_TABLE_SIZE
) -> list[int]:
    """Return the shard for each slot. Shards are assigned round-robin to the first free slot in their permutation.

    Slot counts per shard differ by at most one. About 100 slots per shard keeps the imbalance within 1%.
    """
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_LOOKUP_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_LOOKUP_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(shards) <= size:
        raise ValueError(
            f"a table of {size} slots takes 1 to {size} shards, not {len(shards)}"
        )

    shard_by_slot: dict[int, int] = {}
    round_robin = cycle([(shard, _slot_permutation(shard, size)) for shard in shards])
    for shard, permutation in islice(round_robin, size):
        shard_by_slot[
            next(slot for slot in permutation if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return a slot permutation seeded only by the shard id. ``size`` is prime, so any stride visits every slot."""
    seed = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    offset = seed % size
    stride = seed // size % (size - 1) + 1
    return ((offset + rank * stride) % size for rank in range(size))


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    size: int = LOOKUP_TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Only ``key`` is read. Rows with equal keys go to the same shard, as do all rows with a null key.
    """
    shard_by_slot = split(
        lit(",".join(map(str, build_lookup_table(shards, size)))), ","
    ).cast("array<int>")
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot).alias("slot", "shard")
    )
    slotted_df = df.withColumn("slot", pmod(xxhash64(key), lit(size)).cast("int")).drop(
        "shard"
    )
    return slotted_df.join(broadcast(lookup_df), "slot")


def write_shards(assigned_df: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new folder, partitioned as ``<folder>/shard=<n>``, and read them back.

    The rebalance hint lets Spark split a large shard across several tasks and files.
    """
    assigned_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(folder)
