"""Revert and edit war detection.

The history contains no article text, so revisions are compared by their *state*: the text size,
category set and link set. Revisions with a null size are skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.names import sorted_distinct_names
from revscope.functions.times import seconds_between
from revscope.operators.revisions import build_history_sequences
from revscope.operators.sequences import Sequences


def _compute_revision_states(revisions: DataFrame) -> tuple[Sequences, DataFrame]:
    """Build per-title sequences with a ``state`` column: the size and a 128-bit hash of the categories and links.

    Link arrays can hold thousands of names, so they are hashed during the scan and never shuffled.
    """
    normalized = revisions.where(F.col("text_size").isNotNull()).withColumns(
        {
            "categories": sorted_distinct_names("categories"),
            "main_links": sorted_distinct_names("main_links"),
        }
    )
    hashes = [
        F.xxhash64(F.lit(seed), F.size("categories"), "categories", "main_links")
        for seed in (1, 2)
    ]
    return build_history_sequences(
        normalized, "title", "editor", F.struct("text_size", *hashes).alias("state")
    )


def detect_reverts(revisions: DataFrame) -> DataFrame:
    """Find revisions that restore any earlier state of a title, with details of the reverted edits.

    Each revision is compared only with the most recent earlier revision in the same state. It is a
    revert if at least one other revision lies between them.
    """
    sequences, rows = _compute_revision_states(revisions)
    rows = sequences.with_neighbours(
        sequences.with_position(rows),
        {"next_editor": F.lead("editor"), "next_at": F.lead("edited_at")},
    )
    previous_in_state = F.lag(
        F.struct("revision_id", "position", "next_editor", "next_at")
    )
    return (
        sequences.with_neighbours(
            rows, {"restored": previous_in_state}, within=["state"]
        )
        .select(
            "revision_id",
            "title",
            "editor",
            F.col("restored.revision_id").alias("restored_revision_id"),
            (F.col("position") - F.col("restored.position") - 1).alias("n_undone"),
            F.col("restored.next_editor").alias("undone_editor"),
            seconds_between("restored.next_at", "edited_at").alias("seconds_stood"),
        )
        .where(F.col("n_undone") > 0)
    )


def edit_war_pairs(revisions: DataFrame) -> DataFrame:
    """Find pairs of editors who have each directly reverted the other on the same title."""
    sequences, rows = _compute_revision_states(revisions)
    lag_cols = {
        "opponent": F.lag("editor"),
        "undone_state": F.lag("state"),
        "earlier_state": F.lag("state", 2),
    }
    reverts = (
        sequences.with_neighbours(rows, lag_cols, reach=2)
        .where(
            (F.col("state") == F.col("earlier_state"))
            & (F.col("state") != F.col("undone_state"))
        )
        .where(F.col("editor") != F.col("opponent"))
    )
    pair_cols = [
        F.least("editor", "opponent").alias("editor_a"),
        F.greatest("editor", "opponent").alias("editor_b"),
    ]
    return (
        reverts.groupBy("title", *pair_cols)
        .agg(
            F.count_if(F.col("editor") < F.col("opponent")).alias("n_by_a"),
            F.count_if(F.col("editor") > F.col("opponent")).alias("n_by_b"),
            F.min("edited_at").alias("first_at"),
            F.max("edited_at").alias("last_at"),
        )
        .where((F.col("n_by_a") > 0) & (F.col("n_by_b") > 0))
    )
