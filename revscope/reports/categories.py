"""Reports on the distribution of editors across categories, all derived from distinct editor-category pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.operators.ranking import TOP_K, top_rows

MAX_FOCUSED_CATEGORIES = 3


def is_focused(max_categories: int = MAX_FOCUSED_CATEGORIES) -> Column:
    """Return a predicate for editors whose ``n_categories`` is at most ``max_categories``."""
    return F.col("n_categories") <= max_categories


def categories_per_editor(pairs: DataFrame) -> DataFrame:
    """Return ``(editor, n_categories)`` with each editor's distinct category count."""
    return pairs.groupBy("editor").agg(F.count("*").alias("n_categories"))


def focused_editors(
    category_counts: DataFrame, max_categories: int = MAX_FOCUSED_CATEGORIES
) -> DataFrame:
    """Filter the output of ``categories_per_editor`` to editors with at most ``max_categories`` categories."""
    return category_counts.where(is_focused(max_categories))


def count_categorized_editors(category_counts: DataFrame) -> DataFrame:
    """Return one row with the number of editors who have at least one category."""
    return category_counts.agg(F.count("*").alias("n_editors"))


def focus_share(
    category_counts: DataFrame, max_categories: int = MAX_FOCUSED_CATEGORIES
) -> DataFrame:
    """Return one row with the fractions of focused and broad editors (null if no editor has a category)."""
    share = F.try_divide(F.count_if(is_focused(max_categories)), F.count("*"))
    return category_counts.agg(
        share.alias("share_focused"), (1 - share).alias("share_broad")
    )


def editors_per_category(pairs: DataFrame) -> DataFrame:
    """Return ``(category, n_editors)``, counting distinct editors rather than edits."""
    return pairs.groupBy("category").agg(F.count("*").alias("n_editors"))


def top_categories(pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return ``(category, n_editors)`` for the top ``k`` categories by editor count, in descending order."""
    return top_rows(editors_per_category(pairs), "n_editors", "category", k)


def category_lists(pairs: DataFrame) -> DataFrame:
    """Return ``(editor, category_list)`` with each editor's categories as a sorted, space-separated string."""
    names = F.sort_array(F.collect_list("category"))
    return pairs.groupBy("editor").agg(F.array_join(names, " ").alias("category_list"))
