"""Full counts over all stored rows, including duplicates and rows without a timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.names import distinct_names, is_anonymous, is_registered
from revscope.functions.times import day_of
from revscope.operators.frames import explode_names
from revscope.operators.ranking import TOP_K
from revscope.operators.revisions import category_pairs
from revscope.operators.sizing import broadcast_if_small
from revscope.reports.articles import article_category_sets, top_articles
from revscope.reports.categories import (
    MAX_FOCUSED_CATEGORIES,
    categories_per_editor,
    is_focused,
)


def article_edits_by_kind(revisions: DataFrame) -> DataFrame:
    """Count total, anonymous and registered edits per title."""
    return revisions.groupBy("title").agg(
        F.count("*").alias("n_edits"),
        F.count_if(is_anonymous()).alias("n_anonymous"),
        F.count_if(is_registered()).alias("n_registered"),
    )


def count_editors_per_category(revisions: DataFrame) -> DataFrame:
    """Count distinct editors per category, and how many of them are registered."""
    return (
        category_pairs(revisions, "editor")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_editors"),
            F.count_if(is_registered()).alias("n_registered"),
        )
    )


def count_categories_per_editor(
    revisions: DataFrame, max_categories: int = MAX_FOCUSED_CATEGORIES
) -> DataFrame:
    """Count distinct categories per editor, flagging editors with at most ``max_categories`` as focused."""
    category_counts = categories_per_editor(category_pairs(revisions, "editor"))
    return category_counts.withColumn("is_focused", is_focused(max_categories))


def category_sets_with_top_flag(revisions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return all categories each title has ever had, with ``is_top`` set for the ``k`` most-edited titles."""
    top_titles = top_articles(revisions, k).select("title", F.lit(True).alias("is_top"))
    flagged = article_category_sets(revisions).join(
        broadcast_if_small(top_titles, k), "title", "left"
    )
    return flagged.fillna({"is_top": False})


def editor_category_edges(revisions: DataFrame) -> DataFrame:
    """Return the edit count and the first and last edit dates for each editor and category."""
    return (
        explode_names(
            revisions, distinct_names("categories"), "category", "editor", "edited_at"
        )
        .groupBy("editor", "category")
        .agg(
            F.count("*").alias("n_edits"),
            F.min("edited_at").alias("first"),
            F.max("edited_at").alias("last"),
        )
        .withColumns({"first_day": day_of("first"), "last_day": day_of("last")})
        .drop("first", "last")
    )
