"""Exact set-similarity join of registered editors on the titles they have edited."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.operators.edits import registered_edits
from revscope.operators.joins import join_summary, tiled_join, tiled_self_join
from revscope.operators.sequences import Sequences
from revscope.workspace import materialize

# Number of prefix (rarest) titles two sets must share to become a candidate pair.
_MIN_PREFIX_OVERLAP = 2


def similar_editors(
    revisions: DataFrame, min_jaccard: float = 0.6, min_titles: int = 5
) -> DataFrame:
    """Find all account pairs with at least ``min_titles`` titles each and similarity of at least ``min_jaccard``.

    Uses prefix filtering (Xiao et al., 2008). With titles ordered rarest first, similar sets must
    overlap in their prefixes. Only the prefixes are joined to generate candidates, and high-frequency
    titles are used just to compute the exact overlap of those candidates.
    """
    threshold = Fraction(str(min_jaccard))
    ranked_titles = _rank_titles_by_rarity(revisions, min_titles)
    pair_cols = ["small", "small_size", "large", "large_size"]
    jaccard = F.col("n_shared") / (
        F.col("small_size") + F.col("large_size") - F.col("n_shared")
    )
    titles = ranked_titles.select("editor", "title")
    return (
        tiled_join(
            materialize(_generate_candidate_pairs(ranked_titles, threshold)),
            titles.toDF("small", "title"),
            "small",
        )
        .select("small", "a.*", "b.title")
        .join(titles.toDF("large", "title"), ["large", "title"])
        .groupBy(pair_cols)
        .agg(F.count("*").alias("n_shared"))
        .where(
            F.col("n_shared")
            >= _min_overlap(F.col("small_size"), F.col("large_size"), threshold)
        )
        .select(
            F.least("small", "large").alias("editor_a"),
            F.greatest("small", "large").alias("editor_b"),
            "n_shared",
            jaccard.alias("jaccard"),
        )
    )


def _rank_titles_by_rarity(revisions: DataFrame, min_titles: int) -> DataFrame:
    """Return ``(editor, size, title, n_left)``; ``n_left`` counts this and later titles in rarest-first order."""
    pairs = materialize(
        registered_edits(revisions).select("editor", "title").distinct()
    )
    set_sizes = (
        pairs.groupBy("editor")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") >= min_titles)
    )
    title_frequencies = pairs.groupBy("title").agg(F.count("*").alias("n_editors"))
    editor_titles = materialize(
        join_summary(
            join_summary(pairs, set_sizes, "editor"), title_frequencies, "title"
        )
    )
    ranked_titles = Sequences(
        editor_titles, "editor", ["n_editors", "title"]
    ).with_position(editor_titles)
    n_remaining = F.col("size") - F.col("position") + 1
    return materialize(
        ranked_titles.select("editor", "size", "title", n_remaining.alias("n_left"))
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``ceil(count * fraction)``, avoiding the rounding error of converting the fraction to a float."""
    return F.ceil(count * fraction.numerator / fraction.denominator)


def _min_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    return _ceil_fraction(size + other_size, threshold / (1 + threshold))


def _generate_candidate_pairs(
    ranked_titles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a superset of the similar pairs, as ``(small, small_size, large, large_size)``.

    If two sets share ``min_overlap`` titles, each of the first ``_MIN_PREFIX_OVERLAP`` shared titles
    has ``n_left > min_overlap - _MIN_PREFIX_OVERLAP`` in both sets. Titles that fail this bound are
    outside the prefix and can be pruned.
    """

    def is_in_prefix(n_remaining: Column, min_overlap: Column) -> Column:
        return n_remaining > min_overlap - _MIN_PREFIX_OVERLAP

    size, n_remaining = F.col("size"), F.col("n_left")
    prefix_matches = tiled_self_join(
        ranked_titles.where(is_in_prefix(n_remaining, _ceil_fraction(size, threshold))),
        "title",
        # The smaller set in a pair needs more overlap relative to its size, so its prefix is even shorter.
        left=is_in_prefix(n_remaining, _min_overlap(size, size, threshold)),
    )
    min_overlap = _min_overlap(F.col("a.size"), F.col("b.size"), threshold)
    return (
        prefix_matches.where(
            F.struct("a.size", "a.editor") < F.struct("b.size", "b.editor")
        )
        .where(
            (F.col("a.size") >= min_overlap)
            & is_in_prefix(F.least("a.n_left", "b.n_left"), min_overlap)
        )
        .select("a.editor", "a.size", "b.editor", "b.size", min_overlap)
        .toDF("small", "small_size", "large", "large_size", "needed")
        .groupBy("small", "small_size", "large", "large_size", "needed")
        .count()
        .where(F.col("count") >= F.least("needed", F.lit(_MIN_PREFIX_OVERLAP)))
        .drop("needed", "count")
    )
