"""Upsert new and corrected log records into the stored revision history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope import filesystem
from revscope.functions.records import FIELDS
from revscope.operators.edits import parse_edits, with_fields
from revscope.operators.ranking import first_per_group
from revscope.operators.sifting import (
    deduplicate_by_key,
    find_duplicate_keys,
    prefilter_by_keys,
)
from revscope.session import run_concurrently
from revscope.sinks.tables import VersionedTable, publish_table
from revscope.workspace import materialize


def find_duplicate_ids(revisions: DataFrame, log: DataFrame) -> DataFrame:
    """Return each ``revision_id`` that occurs more than once across the history and the log.

    ``is_stored`` and ``is_delivered`` flag which input has it; ``has_copies`` flags duplicates within the history.
    """
    history_ids = revisions.select("revision_id", F.lit(True).alias("in_history"))
    log_ids = (
        parse_edits(log, "revision_id").dropna().withColumn("in_history", F.lit(False))
    )
    n_stored = F.count_if("in_history")
    return find_duplicate_keys(
        history_ids.union(log_ids),
        ["revision_id"],
        (n_stored > 0).alias("is_stored"),
        (F.count("*") > n_stored).alias("is_delivered"),
        (n_stored > 1).alias("has_copies"),
    )


def log_changes(
    revisions: DataFrame, log: DataFrame, duplicate_ids: DataFrame | None = None
) -> DataFrame:
    """Return the latest log record for each revision, with the history's columns and a ``status``.

    The status is ``updated`` if the revision exists in the history, otherwise ``inserted``. Only the history's ids
    are read, and that scan is skipped if the caller passes the result of ``find_duplicate_ids``.
    New revisions that appear only once need no deduplication, so they can skip the shuffle.
    """
    columns = _stored_columns(revisions)
    changes = parse_edits(log, *columns, "record_id").where(
        F.col("revision_id").isNotNull()
    )
    conflicts = (
        find_duplicate_ids(revisions, log) if duplicate_ids is None else duplicate_ids
    ).where("is_delivered")
    existing_ids = conflicts.where("is_stored").select("revision_id")
    new, candidates = prefilter_by_keys(
        changes, _cast_ids_to_match(changes, conflicts), ["revision_id"]
    )
    latest = first_per_group(candidates, ["revision_id"], [F.desc("record_id")])
    flagged = latest.join(
        existing_ids.withColumn("status", F.lit("updated")), "revision_id", "left"
    )
    return (
        flagged.unionByName(new, allowMissingColumns=True)
        .select(*columns, "status")
        .fillna({"status": "inserted"})
    )


def _stored_columns(revisions: DataFrame) -> list[str]:
    return [name for name in revisions.columns if name in FIELDS]


def _cast_ids_to_match(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Cast ``ids`` to the ``revision_id`` type of ``df``, since key prefiltering requires matching types."""
    return ids.select(F.col("revision_id").cast(df.schema["revision_id"].dataType))


def unmergeable_records(log: DataFrame) -> DataFrame:
    """Return records with no usable merge key, along with the rejection ``reason``."""
    reason = F.when(~F.col("is_valid"), "short_header").when(
        F.col("revision_id").isNull(), "no_revision_id"
    )
    checked = with_fields(log, "revision_id").select(
        *log.columns, reason.alias("reason")
    )
    return checked.where(F.col("reason").isNotNull())


def run_merge(revisions: DataFrame, log: DataFrame, out_dir: str) -> DataFrame:
    """Commit the merged history as the versioned table ``out_dir/revisions`` and return it.

    The first run initializes the table from deduplicated ``revisions`` with the status ``kept``. After
    that, only the log's changes are upserted, each overwriting the entire row, including with nulls.
    To merge logs incrementally, pass the table's current version as ``revisions``.
    """
    spark = log.sparkSession
    table = VersionedTable(spark, filesystem.join(out_dir, "revisions"))
    duplicate_ids = materialize(find_duplicate_ids(revisions, log))
    updated_ids = None
    if not table.exists:
        history = revisions.select(_stored_columns(revisions))
        history_duplicate_ids = _cast_ids_to_match(
            history, duplicate_ids.where("has_copies")
        )
        deduplicated = deduplicate_by_key(
            history, ["revision_id"], ["edited_at"], repeated=history_duplicate_ids
        )
        table.replace(deduplicated.withColumn("status", F.lit("kept")))
        # Only known for a new table: an existing one may have rows and changes missing from ``revisions``.
        updated_ids = duplicate_ids.where("is_stored AND is_delivered").select(
            "revision_id"
        )
    run_concurrently(
        spark,
        lambda: table.upsert(
            log_changes(revisions, log, duplicate_ids), ["revision_id"]
        ),
        lambda: publish_table(
            unmergeable_records(log), filesystem.join(out_dir, "quarantine")
        ),
    )
    return table.read(replaced=updated_ids)
