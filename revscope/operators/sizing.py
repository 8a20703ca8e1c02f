"""Size thresholds that operators use to choose an execution plan. None of them affects results."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.session import shuffle_partitions

MIN_HOT_KEY_ROWS = "spark.revscope.minHotKeyRows"
MAX_BROADCAST_ROWS = "spark.revscope.maxBroadcastRows"
TILE_ROWS = "spark.revscope.tileRows"
MAX_INLINE_TERMS = "spark.revscope.maxInlineTerms"
BLOCK_ROWS = "spark.revscope.blockRows"
MIN_PREFILTER_BYTES = "spark.revscope.minSiftedBytes"

_DEFAULTS = {
    MIN_HOT_KEY_ROWS: 20_000,
    MAX_BROADCAST_ROWS: 500_000,
    TILE_ROWS: 500,
    MAX_INLINE_TERMS: 200,
    BLOCK_ROWS: 2_000_000,
    MIN_PREFILTER_BYTES: 8 * 2**20,
}

# A key at the hot-key threshold is split into this many chunks, so hash partitioning distributes them evenly.
CHUNKS_PER_PARTITION = 8


def limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's value for one of the thresholds above, or its default."""
    return int(spark.conf.get(config_key, str(_DEFAULTS[config_key])))


def hot_key_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return the row count at which a key is hot: at least the average shuffle partition size for ``n_rows``.

    This ensures there are never more hot keys than partitions, regardless of data size.
    """
    return max(
        limit(spark, MIN_HOT_KEY_ROWS), math.ceil(n_rows / shuffle_partitions(spark))
    )


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count for repeatedly scanned data, where the overhead of idle tasks adds up."""
    return min(shuffle_partitions(spark), 1 + n_rows // limit(spark, MIN_HOT_KEY_ROWS))


def choose_block_count(spark: SparkSession, n_rows: int) -> int:
    """Choose the fewest blocks of narrow rows that keep the cores busy while each fits in a task's memory."""
    parallelism = min(
        choose_partition_count(spark, n_rows), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(n_rows / limit(spark, BLOCK_ROWS)))


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``n_rows`` is within the limit; otherwise leave it to shuffle."""
    return (
        F.broadcast(df) if n_rows <= limit(df.sparkSession, MAX_BROADCAST_ROWS) else df
    )
