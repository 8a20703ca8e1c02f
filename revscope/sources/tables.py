"""Read the Parquet tables in a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from revscope import filesystem
from revscope.operators.edits import parse_edits
from revscope.sources.rankings import parse_ranking

_LINES_SCHEMA = "line_text string"

SCHEMAS = {
    "revision_log": "record_id bigint, received_at timestamp_ntz, record_text string",
    "dump_files": "file_name string, file_text string",
    "revisions": """
        revision_id bigint, article_id bigint, title string, edited_at timestamp_ntz,
        editor string, editor_id string,
        categories array<string>, images array<string>, main_links array<string>,
        talk_links array<string>, user_links array<string>, user_talk_links array<string>,
        other_links array<string>, external_links array<string>, templates array<string>,
        comment_text string, is_minor boolean, text_size bigint
    """,
    "article_ranking": _LINES_SCHEMA,
    "editor_ranking": _LINES_SCHEMA,
    "saved_article_counts": _LINES_SCHEMA,
    "saved_editor_counts": _LINES_SCHEMA,
    "editor_labels": "editor string, is_bot boolean, reviewed_on date",
    "topic_terms": "topic string, needle string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data directory. It may be a single file or a directory of files."""
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from the data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw revision log records as ingested."""
    return read_table(spark, data_dir, "revision_log")


def read_log_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log for compute-heavy jobs, repartitioning only if it has too few input splits."""
    log = read_log(spark, data_dir)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        log.repartition(n_cores, "record_id")
        if 2 * log.rdd.getNumPartitions() <= n_cores
        else log
    )


def read_edits(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the log and parse the given fields from its valid records."""
    return parse_edits(read_log(spark, data_dir), *fields)


def read_ranking(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the external ``article`` or ``editor`` ranking as ``(name, external_count)``."""
    return parse_ranking(read_table(spark, data_dir, f"{kind}_ranking"), kind)


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the revision history, which is parsed into columns but not cleaned."""
    return read_table(spark, data_dir, "revisions")
