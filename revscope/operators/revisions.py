"""Base views of the stored revision history, used by most analyses.

The stored table may contain duplicates, which are rows with the same ``revision_id``. A *timestamped
revision* is a deduplicated revision with a non-null timestamp. *History order* is by timestamp, then id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.names import distinct_names
from revscope.operators.frames import explode_names
from revscope.operators.ranking import first_per_group
from revscope.operators.sequences import Sequences

HISTORY_ORDER = ("edited_at", "revision_id")


def filter_timestamped(revisions: DataFrame) -> DataFrame:
    """Return rows that have a timestamp, without deduplicating. Use where duplicates cannot affect the result."""
    return revisions.where(F.col("edited_at").isNotNull())


def timestamped_revisions(revisions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``revision_id`` and the given columns for each timestamped revision.

    Only these columns are shuffled, and partial deduplication runs before the shuffle.
    """
    return filter_timestamped(revisions).select("revision_id", *columns).distinct()


def revision_counts(revisions: DataFrame, *group_by: Column | str) -> DataFrame:
    """Count the timestamped revisions in each group as ``n_edits``."""
    timestamped = timestamped_revisions(revisions, *group_by)
    return timestamped.groupBy(timestamped.drop("revision_id").columns).agg(
        F.count("*").alias("n_edits")
    )


def timed_categories(revisions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns with one row per timestamped revision and distinct ``category``."""
    timestamped = timestamped_revisions(revisions, *columns, "categories")
    keep_columns = timestamped.drop("revision_id", "categories").columns
    return explode_names(
        timestamped, distinct_names("categories"), "category", *keep_columns
    )


def latest_revisions(
    revisions: DataFrame, *columns: str, per: Sequence[str] = ("title",)
) -> DataFrame:
    """Return the given columns of the latest timestamped revision in each ``per`` group (by default, each title)."""
    timestamped = filter_timestamped(revisions).select(*per, *HISTORY_ORDER, *columns)
    return first_per_group(timestamped, per, [F.desc(name) for name in HISTORY_ORDER])


def build_history_sequences(
    revisions: DataFrame, key: str, *columns: Column | str
) -> tuple[Sequences, DataFrame]:
    """Return a ``Sequences`` over ``key`` in history order, and the timestamped revisions to apply it to."""
    timestamped = filter_timestamped(revisions).select(key, *HISTORY_ORDER, *columns)
    sequences = Sequences(timestamped, key, HISTORY_ORDER)
    return sequences, sequences.without_copies(timestamped)


def category_pairs(df: DataFrame, entity_col: str) -> DataFrame:
    """Return the distinct ``(entity_col, category)`` pairs of edits or revisions, by ``editor`` or ``title``."""
    return explode_names(df, "categories", "category", entity_col).distinct()
