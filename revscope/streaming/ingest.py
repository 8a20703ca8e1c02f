"""Streaming ingestion of the typed revisions table and each article's latest state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.records import record_digest
from revscope.operators.edits import filter_invalid_records, parse_edits
from revscope.streaming.runner import StreamRunner

_NUM_SALTS = 16


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row no matter how late its duplicates arrive.

    Streaming deduplication has no map-side combine. To limit skew, rows are first deduplicated within
    buckets salted by ``record_id``, so only one row per key and bucket reaches the final shuffle.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64("record_id"), F.lit(_NUM_SALTS)))
    return (
        salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(list(keys))
    )


def ingest_revisions(log: DataFrame, runner: StreamRunner) -> DataFrame:
    """Append valid records, deduplicated by text, to ``revisions`` and invalid records to ``quarantine``.

    The state store holds a digest of each distinct text rather than the text itself.
    """
    columns = [
        "revision_id",
        "title",
        "edited_at",
        "editor",
        "categories",
        "comment_text",
        "text_size",
    ]
    edits = parse_edits(
        log.withColumn("digest", record_digest()), "record_id", "digest", *columns
    )
    read_revisions = runner.append(
        "revisions", deduplicate_stream(edits, ["digest"]).select(columns)
    )
    runner.append("quarantine", filter_invalid_records(log))
    runner.run()
    return read_revisions()


def article_state(log: DataFrame, runner: StreamRunner) -> DataFrame:
    """Upsert each title's latest revision into ``articles``. State is one row per title.

    Records are ordered by edit time, then revision ID, then delivery order: a late-arriving older
    revision has no effect, and a correction to the latest revision replaces it.
    """
    order_cols = ["edited_at", "revision_id", "record_id"]
    value_cols = ["editor", "categories", "text_size"]
    latest = (
        parse_edits(log, "title", *order_cols, *value_cols)
        .dropna(subset=order_cols)
        .groupBy("title")
        .agg(F.max(F.struct(*order_cols, *value_cols)).alias("latest"))
        .select("title", "latest.*")
        .select("title", "revision_id", "edited_at", *value_cols)
    )
    read_articles = runner.upsert("articles", latest, ["title"])
    runner.run()
    return read_articles()
