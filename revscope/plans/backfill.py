"""Build the daily activity table and backfill it when a log delivers previously missing revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.times import day_of
from revscope.operators.edits import parse_edits
from revscope.operators.ranking import first_per_group
from revscope.operators.revisions import timestamped_revisions
from revscope.sinks.tables import VersionedTable
from revscope.workspace import checkpoint

_COLUMNS = ("revision_id", "edited_at", "editor")


def daily_counts(revisions: DataFrame) -> DataFrame:
    """Aggregate timestamped revisions to ``(day, n_edits, n_editors)``, including anonymous editors."""
    return (
        timestamped_revisions(revisions, day_of().alias("day"), "editor")
        .groupBy("day")
        .agg(
            F.count("*").alias("n_edits"), F.count_distinct("editor").alias("n_editors")
        )
    )


def find_missing_revisions(revisions: DataFrame, log: DataFrame) -> DataFrame:
    """Return the latest parseable record for each revision that is in the log but not in the history."""
    parsed = parse_edits(log, "record_id", *_COLUMNS).dropna()
    latest = first_per_group(parsed, ["revision_id"], [F.desc("record_id")]).drop(
        "record_id"
    )
    return latest.join(
        revisions.select("revision_id").distinct(), "revision_id", "left_anti"
    )


def backfill(table: VersionedTable, revisions: DataFrame, log: DataFrame) -> DataFrame:
    """Upsert the days with missing revisions into a ``daily_counts`` table and return their old and new counts.

    Affected days are recomputed from the history and the log rather than incremented, because an editor
    may appear in both. This also makes the backfill idempotent. The log must contain every record
    delivered since the history was last merged.
    """
    missing = checkpoint(find_missing_revisions(revisions, log))
    # Safe to broadcast: one row per calendar day, regardless of log size.
    affected_days = F.broadcast(missing.select(day_of().alias("day")).distinct())
    existing = revisions.select(*_COLUMNS).join(
        affected_days, day_of() == F.col("day"), "left_semi"
    )
    after = daily_counts(existing.unionByName(missing)).toDF(
        "day", "edits_after", "editors_after"
    )
    stored_counts = table.read()
    before = stored_counts.toDF("day", "edits_before", "editors_before")
    changes = checkpoint(before.join(after, "day", "right").fillna(0))
    table.upsert(changes.select(after.columns).toDF(*stored_counts.columns), ["day"])
    return changes
