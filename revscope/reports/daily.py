"""Daily time series. Days without edits are omitted, and unparseable dates are grouped under a null day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.edits import POLITICS_KEYWORD, registered_edits, topic_edits
from revscope.operators.ranking import TOP_K
from revscope.operators.sizing import broadcast_if_small
from revscope.reports.editors import top_editors


def edits_per_day(edits: DataFrame, *group_cols: str) -> DataFrame:
    """Return daily edit counts as ``(day, *group_cols, n_edits)``."""
    return edits.groupBy("day", *group_cols).agg(F.count("*").alias("n_edits"))


def topic_edits_per_day(edits: DataFrame, keyword: str = POLITICS_KEYWORD) -> DataFrame:
    """Count daily edits whose category line contains ``keyword``. Each edit is counted once."""
    return edits_per_day(topic_edits(edits, keyword))


def registered_edits_per_day(edits: DataFrame) -> DataFrame:
    """Count daily edits by registered editors."""
    return edits_per_day(registered_edits(edits))


def top_editor_edits_per_day(edits: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return ``(day, editor, n_edits)`` for the ``k`` most active editors across the whole log.

    Totals are rolled up from the daily counts, so both share a single scan and shuffle of the log.
    """
    daily = edits_per_day(
        registered_edits(edits).where(F.col("editor").isNotNull()), "editor"
    )
    totals = daily.groupBy("editor").agg(F.sum("n_edits").alias("n_edits"))
    # Use an inner join: Spark would push a semi join below the aggregate, causing a second scan.
    return daily.join(
        broadcast_if_small(top_editors(totals, k).select("editor"), k), "editor"
    ).select(daily.columns)
