"""Ingest raw input into typed tables, routing invalid records to a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revscope import filesystem
from revscope.operators.edits import with_fields
from revscope.operators.frames import union_kinds
from revscope.operators.joins import join_summary
from revscope.session import run_concurrently, session_settings
from revscope.sinks.tables import publish_table
from revscope.sources.log_text import read_dump_records
from revscope.sources.rankings import (
    parse_external_count,
    parse_ranking,
    filter_invalid_lines,
)

TYPED_LOG_SCHEMA = """
    record_id bigint, article_id bigint, revision_id bigint, title string,
    ts_text string, day date, edited_at timestamp_ntz,
    editor string, editor_id string, is_anonymous boolean,
    categories array<string>, images array<string>, main_links array<string>,
    talk_links array<string>, user_links array<string>, user_talk_links array<string>,
    other_links array<string>, external_links array<string>, templates array<string>,
    comment_text string, is_minor boolean, text_size bigint
"""

TYPED_DUMP_SCHEMA = """
    file_name string, article_id bigint, revision_id bigint, title string, ts_text string, day date,
    editor string, editor_id string, is_anonymous boolean, categories array<string>
"""

LOADED = "records/outcome=loaded"
QUARANTINED = "records/outcome=quarantined"


def ingest_log(log: DataFrame, out_dir: str) -> DataFrame:
    """Parse all 13 lines of each record into a table under ``out_dir``, so downstream jobs avoid reparsing.

    Only records with a short header are quarantined; any other malformed field becomes null.
    """
    return _load_records(log, StructType.fromDDL(TYPED_LOG_SCHEMA), out_dir)


def ingest_dumps(spark: SparkSession, dump_path: str, out_dir: str) -> DataFrame:
    """Load a directory of text dumps into a table under ``out_dir``, tolerating any line endings and blank lines."""
    filesystem.validate_job_paths(spark, out_dir, dump_path=dump_path)
    return _load_records(
        read_dump_records(spark, dump_path),
        StructType.fromDDL(TYPED_DUMP_SCHEMA),
        out_dir,
    )


def _load_records(records: DataFrame, schema: StructType, out_dir: str) -> DataFrame:
    """Overwrite the ``LOADED`` and ``QUARANTINED`` partitions in one pass and return the loaded records.

    The schema's first column identifies the record's source and is set in both partitions. Quarantined
    rows also have ``record_text`` and loaded rows have the parsed fields; all other columns are null.
    """
    spark, is_valid, (source_col, *fields) = (
        records.sparkSession,
        F.col("is_valid"),
        schema.names,
    )
    rows = with_fields(records, *fields).select(
        source_col,
        *[F.when(is_valid, F.col(name)).alias(name) for name in fields],
        F.when(~is_valid, F.col("record_text")).alias("record_text"),
        F.when(is_valid, "loaded").otherwise("quarantined").alias("outcome"),
    )
    writer = (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("outcome")
    )
    # Concurrent writers keep one file open per outcome, which avoids a sort in each task.
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        writer.parquet(filesystem.join(out_dir, "records"))
    return spark.read.schema(schema).parquet(
        *filesystem.matches(spark, filesystem.join(out_dir, LOADED))
    )


def load_rankings(
    article_lines: DataFrame, editor_lines: DataFrame, out_dir: str
) -> DataFrame:
    """Load both external rankings into ``out_dir/rankings``.

    Each row keeps its text values and adds ``n_external``, the numeric count if parseable, and
    ``n_listings``, the number of times the name appears in its ranking, to expose duplicates.
    """
    lines = {"article": article_lines, "editor": editor_lines}
    parsed = union_kinds(
        **{kind: parse_ranking(text, kind) for kind, text in lines.items()}
    )
    rejected = union_kinds(
        **{kind: filter_invalid_lines(text, kind) for kind, text in lines.items()}
    )
    name_counts = parsed.groupBy("kind", "name").agg(F.count("*").alias("n_listings"))
    typed = join_summary(
        parsed.withColumn("n_external", parse_external_count()),
        name_counts,
        ["kind", "name"],
    )
    published, _ = run_concurrently(
        typed.sparkSession,
        lambda: publish_table(typed, filesystem.join(out_dir, "rankings")),
        lambda: publish_table(rejected, filesystem.join(out_dir, "quarantine")),
    )
    return published
