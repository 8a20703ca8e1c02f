"""Ranking operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 20


def top_rows(
    df: DataFrame, metric_col: str, name_col: str, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` rows by descending metric, breaking ties by ascending name."""
    return df.orderBy(F.desc(metric_col), name_col).limit(k)


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark applies the limit within each task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even a huge group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_by, order_by, 1).drop("rank")


def count_frequencies(
    counts: DataFrame, count_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """For each distinct count, return the number of rows with that count (``n_tied``) and a higher one (``n_above``).

    Counts that sum to N have at most sqrt(2N) distinct values, or 1.5 million for a trillion edits.
    The result therefore fits in one task and can be broadcast even when the input is too large.
    """
    higher_counts = (
        Window.partitionBy(*group_by)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    frequencies = counts.groupBy(*group_by, count_col).agg(F.count("*").alias("n_tied"))
    return frequencies.withColumn(
        "n_above", F.coalesce(F.sum("n_tied").over(higher_counts), F.lit(0))
    )


def with_count_rank(counts: DataFrame, count_col: str) -> DataFrame:
    """Add ``rank``, defined as 1 plus the number of rows with a higher count, so ties share a rank."""
    ranks = count_frequencies(counts, count_col).select(
        count_col, (F.col("n_above") + 1).alias("rank")
    )
    return counts.join(F.broadcast(ranks), count_col).select(*counts.columns, "rank")


def most_frequent(name_col: Column | str, count_col: str) -> Column:
    """Aggregate to the non-null name with the highest count, breaking ties by ascending name."""
    name_col = F.col(name_col) if isinstance(name_col, str) else name_col
    sort_key = F.struct((-F.col(count_col)).alias("fewer"), name_col.alias("name"))
    return F.min(F.when(name_col.isNotNull(), sort_key)).getField("name")
