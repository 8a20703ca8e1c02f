"""Shard assignment with Maglev consistent hashing (Eisenbud et al., 2016), using only Spark SQL.

Lookup table slots are divided evenly among shards, to within one slot, and adding or removing a shard
reassigns very few of the other rows. A row's shard depends only on its key and the list of shards.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537

# Limits the size of the broadcast lookup table, which holds two integers per slot.
MAX_TABLE_SIZE = 2**22


def build_lookup_table(
    shards: Sequence[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard table. In round-robin order, each shard takes its most preferred free slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("name at least one shard, and each only once")
    if not len(shards) <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(
            f"table_size must be a prime from {len(shards)} to {MAX_TABLE_SIZE}, not {table_size}"
        )
    shard_by_slot: dict[int, int] = {}
    preferences = [
        (shard, _iter_preferred_slots(shard, table_size)) for shard in sorted(shards)
    ]
    for shard, slots in islice(cycle(preferences), table_size):
        shard_by_slot[next(slot for slot in slots if slot not in shard_by_slot)] = shard
    return [shard_by_slot[slot] for slot in range(table_size)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[int] = range(256),
    key_cols: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a ``shard`` column by joining to a broadcast lookup table, which avoids a shuffle.

    Rows with equal keys, including null keys, go to the same shard; if many rows share an id, add a
    column to ``key_cols`` to avoid skew. An existing ``shard`` column is replaced, and all other columns
    are preserved regardless of their names or values. Empty input produces empty output.
    """
    lookup_array = F.from_json(
        F.lit(json.dumps(build_lookup_table(shards, table_size))), "array<int>"
    )
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(lookup_array).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(*key_cols), F.lit(table_size)).cast("int")
    passthrough_cols = [
        F.col("`{}`".format(name.replace("`", "``")))
        for name in df.drop("shard").columns
    ]
    slotted_df = df.select(slot.alias("slot"), F.struct(*passthrough_cols).alias("row"))
    return slotted_df.join(F.broadcast(lookup_df), "slot").select("row.*", "shard")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write the rows as Parquet partitioned by ``shard``. The output path must not already exist.

    The rebalance hint lets multiple tasks write a skewed shard.
    """
    writer = sharded_df.hint("rebalance", "shard").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.parquet(path, partitionBy="shard")


def _iter_preferred_slots(shard: int, table_size: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. The table size is prime, so any stride visits them all."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + i * stride) % table_size for i in range(table_size))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
