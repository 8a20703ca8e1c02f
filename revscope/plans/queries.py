"""Batch jobs exposed as queries over a data directory. Each writes under ``out_dir/<query name>``."""

from pyspark.sql import DataFrame, SparkSession

from revscope.plans import (
    audit,
    backfill,
    exports,
    extracts,
    incremental,
    ingest,
    merge,
    validation,
)
from revscope.sinks.tables import VersionedTable
from revscope.sources.tables import (
    read_log,
    read_log_parallel,
    read_revisions,
    read_table,
)
from revscope.workspace import output_folder


def _read_ranking_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "article_ranking"), read_table(
        spark, data_dir, "editor_ranking"
    )


def report_then_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the top 20 articles and registered editors, then validate the files against the external rankings."""
    path = output_folder(spark, "report_then_validate", out_dir)
    return validation.report_then_validate(
        read_log(spark, data_dir), *_read_ranking_lines(spark, data_dir), path
    )


def ingest_revision_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest valid records into a typed table and quarantine invalid ones."""
    path = output_folder(spark, "ingest_revision_log", out_dir)
    return ingest.ingest_log(read_log_parallel(spark, data_dir), path)


def load_external_rankings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both external rankings into one typed table and quarantine invalid lines."""
    path = output_folder(spark, "load_external_rankings", out_dir)
    return ingest.load_rankings(*_read_ranking_lines(spark, data_dir), path)


def audit_log_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count valid, malformed, duplicate and late-arriving records per month."""
    return audit.audit_log(
        read_log_parallel(spark, data_dir),
        output_folder(spark, "audit_log_quality", out_dir),
    )


def merge_log_into_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the log's new and corrected revisions into the history and return each row with its merge status."""
    path = output_folder(spark, "merge_log_into_revisions", out_dir)
    merged = merge.run_merge(
        read_revisions(spark, data_dir), read_log_parallel(spark, data_dir), path
    )
    return merged.select(
        "revision_id",
        "title",
        "edited_at",
        "editor",
        "categories",
        "comment_text",
        "text_size",
        "status",
    )


def incremental_edit_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute edit totals per article and registered editor incrementally, in resumable quarterly batches."""
    path = output_folder(spark, "incremental_edit_counts", out_dir)
    return incremental.update_edit_totals(read_log(spark, data_dir), path)


def backfill_daily_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily counts from the history, then backfill the days affected by the log."""
    revisions = read_revisions(spark, data_dir)
    table = VersionedTable(
        spark, output_folder(spark, "backfill_daily_counts", out_dir)
    )
    table.replace(backfill.daily_counts(revisions))
    return backfill.backfill(table, revisions, read_log(spark, data_dir))


def extract_topic_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract edits to political articles into separate logs for anonymous and registered editors."""
    return extracts.extract_topic(
        read_log(spark, data_dir), output_folder(spark, "extract_topic_edits", out_dir)
    )


def export_history_dumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored history as yearly text dumps, readable by any job that takes raw logs."""
    path = output_folder(spark, "export_history_dumps", out_dir)
    return exports.export_history(read_revisions(spark, data_dir), path)
