"""An edge list partitioned and cached for iterative message passing."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.sizing import (
    MAX_BROADCAST_ROWS,
    CHUNKS_PER_PARTITION,
    hot_key_threshold,
    limit,
    choose_partition_count,
)
from revscope.session import shuffle_partitions


class EdgeList:
    """Distinct edges with ``source`` and ``target`` columns, shuffled once and cached for reuse.

    Each iteration transfers only node values. If the source count is within the broadcast limit, the
    values are broadcast and edges are partitioned by target, so an iteration needs no shuffle.
    Otherwise edges are partitioned and sorted by source. To mitigate skew, the edges of a hub
    (high-degree source) are salted into shards, and its value is replicated to each shard.

    Use as a context manager. The input should be checkpointed: it is scanned more than once during
    setup, and again whenever a cached block is lost.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        degrees = edges.groupBy("source").agg(F.count("*").alias("degree"))
        n_sources, n_edges, max_degree = degrees.agg(
            F.count("*"), F.sum("degree"), F.max("degree")
        ).first()
        self._broadcasts = n_sources <= limit(spark, MAX_BROADCAST_ROWS)
        self._key = ["source"]
        self._hubs: DataFrame | None = None
        if self._broadcasts:
            self._edges = edges.repartition(
                choose_partition_count(spark, n_edges or 0), "target"
            )
            return
        if max_degree >= (hub_threshold := hot_key_threshold(spark, n_edges)):
            self._hubs = _hubs(degrees, hub_threshold)
            self._key.append("shard")
            shard = F.pmod(F.xxhash64("target"), F.col("n_shards"))
            edges = (
                self._with_shard_count(edges)
                .withColumn("shard", shard)
                .drop("n_shards")
            )
        self._edges = edges.repartition(
            shuffle_partitions(spark), *self._key
        ).sortWithinPartitions(*self._key)

    def __enter__(self) -> Self:
        # Spark uses a cache's partitioning and sort order only after it is materialized.
        self._edges.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._edges.unpersist()

    def send(self, values: DataFrame) -> DataFrame:
        """Propagate ``(node, value)`` rows, at most one per source, along the edges.

        Returns one row per outgoing edge of those nodes, with the target as ``node``, the source's
        ``value`` and any other edge columns.
        """
        senders = values.select(F.col("node").alias("source"), "value")
        if self._hubs is not None:
            shards = F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
            senders = (
                self._with_shard_count(senders)
                .withColumn("shard", shards)
                .drop("n_shards")
            )
        messages = self._edges.join(
            senders.hint("broadcast" if self._broadcasts else "merge"), self._key
        )
        return messages.drop(*self._key).withColumnRenamed("target", "node")

    def _with_shard_count(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self._hubs), "source", "left").fillna(
            {"n_shards": 1}
        )


def _hubs(degrees: DataFrame, hub_threshold: int) -> DataFrame:
    """Return ``(source, n_shards)`` per hub, collected once. There is at most one hub per shuffle partition."""
    n_shards = F.ceil(F.col("degree") * CHUNKS_PER_PARTITION / hub_threshold)
    hubs = degrees.where(F.col("degree") >= hub_threshold).select(
        "source", n_shards.alias("n_shards")
    )
    return degrees.sparkSession.createDataFrame(hubs.toArrow(), hubs.schema)


def to_directed_edges(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Select two columns as ``source`` and ``target``."""
    return pairs.select(
        F.col(source_col).alias("source"), F.col(target_col).alias("target")
    )
