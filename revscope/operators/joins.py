"""Skew-aware joins that distribute hot keys across many tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.operators.sizing import TILE_ROWS, limit
from revscope.session import shuffle_partitions


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and
    nothing downstream relies on its partitioning. Aggregating by the join key, before or after, prevents
    that. The join therefore gets its own shuffles, or a broadcast if the summary turns out to be small.
    """
    return _reset_partitioning(
        _reset_partitioning(rows).join(_reset_partitioning(summary), on, how)
    )


def _reset_partitioning(df: DataFrame) -> DataFrame:
    # Coalescing to more than the current number of partitions moves no data.
    return df.coalesce(2**31 - 1)


def tiled_self_join(
    rows: DataFrame, key: str, *, left: Column | None = None
) -> DataFrame:
    """Self-join on ``key`` and return ``(key, a, b)``, with one struct for each side.

    Only rows that satisfy the ``left`` condition appear as ``a``. Callers should prefilter the input
    to rows that can contribute, then filter the result on ``a`` and ``b``. Spark pushes that filter
    into the join.

    AQE detects skew from a join's input size, but the work here is quadratic in that size. A hot
    key is therefore salted: its rows are hashed into bands, and each pair of bands (a tile) becomes
    a separate join key with a bounded amount of work.
    """
    spark = rows.sparkSession
    tile_rows = limit(spark, TILE_ROWS)
    hot_keys = (
        rows.groupBy(key)
        .agg(F.ceil(F.count("*") / tile_rows).alias("_n_bands"))
        .where("_n_bands > 1")
    )
    n_bands = F.coalesce("_n_bands", F.lit(1))
    payload = F.struct(*[name for name in rows.columns if name != key])
    with_band_counts = join_summary(rows, hot_keys, key, "left")
    join_keys = [key, "_band_a", "_band_b"]

    def salt_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            key,
            payload.alias(side),
            F.pmod(F.xxhash64(payload), n_bands).alias(f"_band_{side}"),
            F.explode(F.sequence(F.lit(0), n_bands - 1)).alias(f"_band_{other_side}"),
        ).repartition(shuffle_partitions(spark), *join_keys)

    salted_left = salt_side(
        with_band_counts if left is None else with_band_counts.where(left), "a", "b"
    )
    return salted_left.join(salt_side(with_band_counts, "b", "a"), join_keys).select(
        key, "a", "b"
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join many-to-many on ``key`` and return ``(key, a, b)``, with each side's non-key columns in a struct.

    For each key, each side is hashed into as many bands as its own row count requires, and each pair
    of bands becomes a separate join key. When a few rows match many, only the few are replicated.
    Both inputs are read twice and should be materialized.
    """
    spark = left.sparkSession
    tagged_keys = left.select(key, F.lit(True).alias("_is_a")).union(
        right.select(key, F.lit(False))
    )
    sizes = [
        F.count_if(on_side) / limit(spark, TILE_ROWS)
        for on_side in (F.col("_is_a"), ~F.col("_is_a"))
    ]
    band_counts = (
        tagged_keys.groupBy(key)
        .agg(*map(F.ceil, sizes))
        .toDF(key, "_n_a", "_n_b")
        .where("_n_a > 0 AND _n_b > 0")
    )
    join_keys = [key, "_band_a", "_band_b"]

    def salt_side(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        payload = F.struct(*[name for name in rows.columns if name != key])
        return (
            join_summary(rows, band_counts, key)
            .select(
                key,
                payload.alias(side),
                F.pmod(F.xxhash64(payload), F.col(f"_n_{side}")).alias(f"_band_{side}"),
                F.explode(F.sequence(F.lit(0), F.col(f"_n_{other_side}") - 1)).alias(
                    f"_band_{other_side}"
                ),
            )
            .repartition(shuffle_partitions(spark), *join_keys)
        )

    return (
        salt_side(left, "a", "b")
        .join(salt_side(right, "b", "a"), join_keys)
        .select(key, "a", "b")
    )
