"""Reports on top editors, activity bands and the share of anonymous edits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.names import is_anonymous
from revscope.operators.edits import registered_edits
from revscope.operators.ranking import TOP_K, top_rows
from revscope.operators.sizing import broadcast_if_small
from revscope.reports import YEAR_LABEL

# Inclusive upper bound on the edit count of each activity band. A final open-ended band covers higher counts.
BAND_BOUNDS = (5, 10, 15, 20, 25, 30)


def edits_per_editor(edits: DataFrame) -> DataFrame:
    """Return ``(editor, n_edits)`` for each registered editor."""
    return registered_edits(edits).groupBy("editor").agg(F.count("*").alias("n_edits"))


def top_editors(editor_counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return ``(editor, n_edits)`` for the top ``k`` editors by edit count, in descending order."""
    return top_rows(editor_counts, "n_edits", "editor", k)


def top_editor_edits(
    edits: DataFrame, editor_counts: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Filter edits to the ``k`` most active editors."""
    return edits.join(
        broadcast_if_small(top_editors(editor_counts, k), k), "editor", "left_semi"
    )


def registered_totals(editor_counts: DataFrame) -> DataFrame:
    """Return one row with the number of editors and their total edit count."""
    return editor_counts.agg(
        F.count("*").alias("n_editors"), F.zeroifnull(F.sum("n_edits")).alias("n_edits")
    )


def mean_edits(editor_counts: DataFrame) -> DataFrame:
    """Return one row with the mean edit count per editor (null if there are no editors)."""
    return editor_counts.agg(F.avg("n_edits").alias("avg_edits"))


def band_counts(n_edits: Column, bounds: Sequence[int] = BAND_BOUNDS) -> list[Column]:
    """Build aggregate expressions that count the rows in each band, aliased like ``n_6_10`` and ``n_31_plus``."""
    if not bounds or list(bounds) != sorted(set(bounds)):
        raise ValueError(f"band bounds must rise strictly: {bounds}")
    starts = [0, *(bound + 1 for bound in bounds)]
    bounded = [
        F.count_if(n_edits.between(low, high)).alias(f"n_{low}_{high}")
        for low, high in zip(starts, bounds)
    ]
    return [*bounded, F.count_if(n_edits >= starts[-1]).alias(f"n_{starts[-1]}_plus")]


def activity_histogram(
    editor_counts: DataFrame, bounds: Sequence[int] = BAND_BOUNDS
) -> DataFrame:
    """Return one row with the number of editors in each activity band."""
    return editor_counts.agg(*band_counts(F.col("n_edits"), bounds))


def activity_summary(
    editor_counts: DataFrame,
    year: int = YEAR_LABEL,
    bounds: Sequence[int] = BAND_BOUNDS,
) -> DataFrame:
    """Return one row with the year label, editor counts per activity band and the mean edit count."""
    return editor_counts.agg(
        F.lit(year).alias("year"),
        *band_counts(F.col("n_edits"), bounds),
        F.avg("n_edits").alias("avg_edits"),
    )


def edit_totals(edits: DataFrame) -> DataFrame:
    """Return one row with the anonymous and total edit counts."""
    return edits.agg(
        F.count_if(is_anonymous()).alias("n_anonymous"), F.count("*").alias("n_edits")
    )


def anonymous_share(edits: DataFrame, year: int = YEAR_LABEL) -> DataFrame:
    """Return one row with the fractions of anonymous and registered edits (null if there are no edits)."""
    share = F.try_divide("n_anonymous", "n_edits")
    return edit_totals(edits).select(
        F.lit(year).alias("year"),
        share.alias("share_anonymous"),
        (1 - share).alias("share_registered"),
    )
