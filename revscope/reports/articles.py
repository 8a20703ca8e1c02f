"""Reports on the most-edited articles and their categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.ranking import TOP_K, top_rows
from revscope.operators.revisions import category_pairs
from revscope.operators.sizing import broadcast_if_small


def edits_per_article(edits: DataFrame) -> DataFrame:
    """Return ``(title, n_edits)`` for each article, including anonymous edits."""
    return edits.groupBy("title").agg(F.count("*").alias("n_edits"))


def top_articles(edits: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return ``(title, n_edits)`` for the top ``k`` articles by edit count, in descending order."""
    return top_rows(edits_per_article(edits), "n_edits", "title", k)


def top_article_edits(edits: DataFrame, k: int = TOP_K) -> DataFrame:
    """Filter edits to the ``k`` most-edited articles."""
    return edits.join(
        broadcast_if_small(top_articles(edits, k), k), "title", "left_semi"
    )


def article_category_sets(edits: DataFrame) -> DataFrame:
    """Return ``(title, categories)`` with each article's sorted, distinct categories across all edits.

    Pairs are deduplicated first, so each group's size depends on its category count, not its edit count.
    """
    pairs = edits.select(
        "title", F.explode_outer("categories").alias("category")
    ).distinct()
    names = F.collect_list(F.nullif("category", F.lit("")))
    return pairs.groupBy("title").agg(F.sort_array(names).alias("categories"))


def top_article_category_pairs(edits: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return distinct ``(title, category)`` pairs across all edits of the ``k`` most-edited articles."""
    return category_pairs(top_article_edits(edits, k), "title")


def top_article_category_counts(edits: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return ``(category, n_articles)``, counting the top ``k`` articles ever assigned to each category."""
    return (
        top_article_category_pairs(edits, k)
        .groupBy("category")
        .agg(F.count("*").alias("n_articles"))
    )
