"""Prefilter wide rows with a Bloom filter to avoid a full shuffle when only a few keys need one."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.operators.ranking import first_per_group
from revscope.operators.sizing import MAX_BROADCAST_ROWS, limit
from revscope.session import session_settings

# Callback that appends rows to a single table, partitioned by the named column, and returns the full table.
Store = Callable[[DataFrame, str], DataFrame]

_IS_DEFINITE_MISS = "_is_clear"


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], store: Store | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into definite misses and candidate matches for the keys in ``lookup_df``.

    The lookup keys, whose types must match those in ``df``, are hashed into a bounded-size Bloom filter that is
    broadcast. A fuller filter yields more false positives among the candidates. Rows with the same key stay together.
    Each output rescans ``df`` unless a ``store`` is provided to write both in one pass.
    """
    n_words = max(limit(df.sparkSession, MAX_BROADCAST_ROWS), 1)
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(n_words))
    bit_offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    is_definite_miss = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != mask
    flagged = joined.withColumn(_IS_DEFINITE_MISS, is_definite_miss).drop(
        "_word", "_bits"
    )
    return _split_by_flag(store(flagged, _IS_DEFINITE_MISS) if store else flagged)


def _split_by_flag(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.where(F.col(_IS_DEFINITE_MISS)).drop(_IS_DEFINITE_MISS), df.where(
        ~F.col(_IS_DEFINITE_MISS)
    ).drop(_IS_DEFINITE_MISS)


def anti_join_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join wide rows. Counts ``lookup_df``, then scans ``df`` once if the lookup can be broadcast, else twice."""
    if lookup_df.count() <= limit(df.sparkSession, MAX_BROADCAST_ROWS):
        return df.join(F.broadcast(lookup_df), list(keys), "left_anti").select(
            df.columns
        )
    definite_misses, candidates = prefilter_by_keys(df, lookup_df, keys)
    return definite_misses.unionByName(
        candidates.join(lookup_df, list(keys), "left_anti")
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys that occur in more than one row, with optional aggregates over those rows."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_n"), *aggregates)
        .where("_n > 1")
        .drop("_n")
    )


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    repeated: DataFrame | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Keep the first row per key, like ``first_per_group`` but optimized for wide rows with few duplicates.

    Scans the keys once and the full rows twice. With a ``store``, the rows are scanned once and the result is
    a plain scan of the stored table. Pass precomputed duplicate keys as ``repeated`` to skip the key scan.
    """
    unique_rows, candidates = prefilter_by_keys(
        df, find_duplicate_keys(df, keys) if repeated is None else repeated, keys, store
    )
    first_rows = first_per_group(candidates, keys, order_by)
    if store is None:
        return unique_rows.unionByName(first_rows)
    # Use one task per candidate file. Duplicates compress so well that a task would otherwise get many files to sort.
    max_partition_bytes = df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
    with session_settings(
        df.sparkSession, {"spark.sql.files.openCostInBytes": max_partition_bytes}
    ):
        deduplicated, _ = _split_by_flag(
            store(
                first_rows.withColumn(_IS_DEFINITE_MISS, F.lit(True)), _IS_DEFINITE_MISS
            )
        )
    return deduplicated
