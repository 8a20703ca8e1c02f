"""Export the stored history as text dumps in the raw record format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope import filesystem
from revscope.functions.records import FIELDS, LIST_FIELDS
from revscope.functions.times import year_of
from revscope.operators.sifting import deduplicate_by_key
from revscope.session import run_concurrently, session_settings
from revscope.sinks.tables import publish_table
from revscope.sinks.text import write_records
from revscope.workspace import materialize, output_folder

_UNKNOWN = "?"

_STEP_SETTINGS = {
    # More writers than the staging table's four partition directories, so tasks can skip sorting their rows.
    "spark.sql.maxConcurrentOutputFileWriters": "5",
    "spark.sql.parquet.compression.codec": "zstd",
}


def record_text() -> Column:
    """Serialize a stored revision as a thirteen-line record, or null if its fields would not round-trip.

    An unknown article id or timestamp is written as ``?``. Any other null or empty value is omitted.
    """

    def format_line(tag: str, *values: Column) -> Column:
        return F.concat_ws(" ", F.lit(tag), *values)

    def null_if_empty(name: str) -> Column:
        return F.nullif(name, F.lit(""))

    # Unlike date_format, a cast does not convert through the session time zone.
    truncated_time = F.substring_index(F.col("edited_at").cast("string"), ".", 1)
    article_id, timestamp = (
        F.coalesce(text, F.lit(_UNKNOWN))
        for text in (
            F.col("article_id").cast("string"),
            F.concat(F.translate(truncated_time, " ", "T"), F.lit("Z")),
        )
    )
    header = (
        article_id,
        F.col("revision_id"),
        F.col("title"),
        timestamp,
        F.col("editor"),
        null_if_empty("editor_id"),
    )
    lines = [
        format_line("REVISION", *[value.cast("string") for value in header]),
        *[
            format_line(FIELDS[name].tag, F.array_remove(name, ""))
            for name in LIST_FIELDS
        ],
        format_line("COMMENT", null_if_empty("comment_text")),
        format_line("MINOR", F.col("is_minor").cast("int").cast("string")),
        format_line("TEXTDATA", F.col("text_size").cast("string")),
    ]
    return F.when(_is_writable(), F.concat_ws("\n", *lines))


def _is_writable() -> Column:
    token_has_delimiter = F.concat_ws(
        "", "title", "editor", "editor_id", *LIST_FIELDS
    ).rlike(r"[ \r\n]")
    comment_has_newline = F.concat_ws("", "comment_text").rlike(r"[\r\n]")
    has_title_and_editor = F.coalesce(
        (F.col("title") != "") & (F.col("editor") != ""), F.lit(False)
    )
    return has_title_and_editor & ~token_has_delimiter & ~comment_has_newline


def export_history(revisions: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite ``out_dir/dumps/year=<year or undated>`` and return ``(revision_id, year, record_text)``.

    Revisions are deduplicated. Those that cannot be serialized go to ``out_dir/quarantine`` with all their columns.
    Records are serialized once, into a staging table that keeps rejected revisions in separate partitions.
    """
    spark = revisions.sparkSession
    staging_dir = output_folder(spark, "step")

    def append_to_staging(df: DataFrame, partition_col: str) -> DataFrame:
        with session_settings(spark, _STEP_SETTINGS):
            return materialize(df, partition_col, "is_writable", add_to=staging_dir)

    serialized = revisions.select(
        "revision_id",
        year_of().alias("year"),
        record_text().alias("record_text"),
        F.when(~_is_writable(), F.struct("*")).alias("rejected"),
    ).withColumn("is_writable", F.col("record_text").isNotNull())
    deduplicated = deduplicate_by_key(
        serialized, ["revision_id"], ["year"], store=append_to_staging
    )
    records = deduplicated.select("revision_id", "year", "record_text")
    dump_records = records.withColumn(
        "year", F.coalesce(F.col("year").cast("string"), F.lit("undated"))
    )
    rejected = deduplicated.where(~F.col("is_writable")).select("rejected.*")
    run_concurrently(
        spark,
        lambda: write_records(
            dump_records, filesystem.join(out_dir, "dumps"), partition_by=["year"]
        ),
        lambda: publish_table(rejected, filesystem.join(out_dir, "quarantine")),
    )
    return records
