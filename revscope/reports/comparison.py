"""Compare computed edit counts with an external ranking.

Counts are ``(name, n_edits)`` and rankings are ``(name, external_count)``. Either may cover the entire
encyclopedia, so neither gets a broadcast hint: Spark picks the join strategy from their actual sizes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.operators.joins import join_summary
from revscope.operators.ranking import TOP_K, top_rows
from revscope.operators.sequences import Sequences
from revscope.sources.rankings import parse_external_count
from revscope.workspace import checkpoint

_SIDES = ("n_edits", "n_external")


def match_counts(counts: DataFrame, ranking: DataFrame) -> DataFrame:
    """Inner join counts to a ranking and return ``(name, external_count, n_edits)`` for manual comparison.

    Unmatched names are dropped, and a name listed twice produces two rows.
    """
    return ranking.join(counts, "name").select("name", "external_count", "n_edits")


def reconcile_counts(counts: DataFrame, ranking: DataFrame) -> DataFrame:
    """Full outer join counts to a ranking and return both counts, their difference and a ``status`` per name."""
    computed, external = map(F.col, _SIDES)
    status = (
        F.when(external.isNull(), "only_computed")
        .when(computed.isNull(), "only_external")
        .when(computed == external, "equal")
        .otherwise("different")
    )
    return _align_counts(counts, ranking).withColumns(
        {"difference": computed - external, "status": status}
    )


def ranking_agreement(
    counts: DataFrame, ranking: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return one row with the number of common names and equal counts, Spearman correlation and top-``k`` overlap."""
    aligned = checkpoint(_align_counts(counts, ranking))
    common = aligned.dropna(subset=list(_SIDES))
    n_common = common.count()
    pair_counts = common.groupBy(*_SIDES).agg(F.count("*").alias("n_names"))

    ranks = _centred_ranks(pair_counts, n_common)
    for side, axis in zip(_SIDES, ("x", "y")):
        side_ranks = ranks.where(F.col("side") == side).select(
            F.col("value").alias(side), F.col("rank").alias(axis)
        )
        pair_counts = join_summary(pair_counts, side_ranks, side)

    def sum_product(left: str, right: str) -> Column:
        return F.sum(F.col("n_names") * F.col(left) * F.col(right))

    computed, external = (
        top_rows(aligned.dropna(subset=[side]), side, "name", k).select("name")
        for side in _SIDES
    )
    n_equal = F.sum(F.when(F.col("n_edits") == F.col("n_external"), F.col("n_names")))
    return pair_counts.agg(
        F.lit(n_common).cast("long").alias("n_common"),
        F.zeroifnull(n_equal).alias("n_equal"),
        F.try_divide(
            sum_product("x", "y"), F.sqrt(sum_product("x", "x") * sum_product("y", "y"))
        ).alias("spearman"),
    ).withColumn(
        "n_top_shared", computed.intersect(external).agg(F.count("*")).scalar()
    )


def _align_counts(counts: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return ``(name, n_edits, n_external)``, using the maximum parseable external count for duplicate names."""
    external_counts = (
        ranking.groupBy("name")
        .agg(F.max(parse_external_count()).alias("n_external"))
        .dropna()
    )
    return counts.join(external_counts, "name", "full")


def _centred_ranks(pair_counts: DataFrame, n_names: int) -> DataFrame:
    """Return ``(side, value, rank)``, where ``rank`` is the average rank of tied names minus the overall mean rank."""
    grouped = pair_counts.unpivot("n_names", list(_SIDES), "side", "value").groupBy(
        "side", "value"
    )
    tie_counts = grouped.agg(F.sum("n_names").alias("n_tied"))
    cumulative = Sequences(tie_counts, "side", ["value"]).with_running_total(
        tie_counts, "n_up_to", F.col("n_tied")
    )
    return cumulative.select(
        "side",
        "value",
        (F.col("n_up_to") - (F.col("n_tied") + n_names) / 2).alias("rank"),
    )
