"""Article profiles and title history, computed from timestamped revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.names import is_registered, sorted_distinct_names
from revscope.operators.ranking import most_frequent
from revscope.operators.revisions import (
    HISTORY_ORDER,
    build_history_sequences,
    revision_counts,
    filter_timestamped,
)


def article_profiles(revisions: DataFrame) -> DataFrame:
    """Return each title's creator, creation time, latest state and most active registered editor."""
    first_and_latest = (
        filter_timestamped(revisions)
        .groupBy("title")
        .agg(
            F.min(F.struct(*HISTORY_ORDER, "editor")).alias("first"),
            F.max(F.struct(*HISTORY_ORDER, "text_size", "categories")).alias("latest"),
        )
    )
    editor_stats = (
        revision_counts(revisions, "title", "editor")
        .groupBy("title")
        .agg(
            F.sum("n_edits").alias("n_edits"),
            F.count("*").alias("n_editors"),
            most_frequent(F.when(is_registered(), F.col("editor")), "n_edits").alias(
                "main_editor"
            ),
        )
    )
    return first_and_latest.select(
        "title",
        F.col("first.edited_at").alias("created_at"),
        F.col("first.editor").alias("creator"),
        F.col("latest.revision_id").alias("last_revision_id"),
        F.col("latest.edited_at").alias("last_edited_at"),
        "latest.text_size",
        sorted_distinct_names("latest.categories").alias("categories"),
    ).join(editor_stats, "title")


def title_history(revisions: DataFrame) -> DataFrame:
    """Return one row per revision that changed a page's title, tracking pages by ``article_id``.

    ``n_edits_before`` is the number of consecutive revisions under the old title before the rename.
    """
    with_article_id = revisions.where(F.col("article_id").isNotNull())
    sequences, rows = build_history_sequences(
        with_article_id, "article_id", F.col("title").alias("new_title")
    )
    rows = sequences.with_neighbours(
        sequences.with_position(rows), {"old_title": F.lag("new_title")}
    )
    renames = rows.where(F.col("old_title") != F.col("new_title"))
    return sequences.with_neighbours(
        renames, {"spell_start": F.lag("position", default=1)}
    ).select(
        "revision_id",
        "article_id",
        F.col("edited_at").alias("renamed_at"),
        "old_title",
        "new_title",
        (F.col("position") - F.col("spell_start")).alias("n_edits_before"),
    )
