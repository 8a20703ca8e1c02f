"""Audit a delivered log for malformed, duplicate and late records."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope import filesystem
from revscope.functions.records import LINE_TAGS, has_expected_tags, record_digest
from revscope.functions.times import MAX_DELAY, is_late, month_of
from revscope.operators.edits import with_fields
from revscope.operators.joins import join_summary
from revscope.session import run_concurrently
from revscope.sinks.tables import publish_table
from revscope.workspace import cached


def audit_log(
    log: DataFrame, out_dir: str, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Label each record with the first applicable finding, and count findings per delivery month.

    In priority order, the findings are ``no_text``, ``short_header``, ``repeat``, ``bad_id``, ``bad_time``,
    ``wrong_length``, ``wrong_tag``, ``late`` and ``ok``. Counts are written to ``out_dir/summary``, and
    every non-ok record to ``out_dir/findings`` with its text. Duplicates instead get ``repeat_of``, the id
    of the first record with the same text, so the text of ok records is never shuffled.
    """
    parsed = with_fields(log, "article_id", "revision_id", "edited_at")
    classified = parsed.withColumn("finding", _record_level_finding(max_delay)).select(
        "record_id",
        "received_at",
        "finding",
        F.when(F.col("finding") != "ok", F.col("record_text")).alias("record_text"),
        F.when(F.col("is_valid"), record_digest()).alias("digest"),
    )
    with cached(classified):
        classified.count()
        findings = _mark_duplicates(classified)
        _, summary = run_concurrently(
            log.sparkSession,
            lambda: publish_table(
                findings.where("finding != 'ok'"), filesystem.join(out_dir, "findings")
            ),
            lambda: publish_table(
                _monthly_summary(findings), filesystem.join(out_dir, "summary")
            ),
        )
    return summary


def _record_level_finding(max_delay: timedelta) -> Column:
    """Return a record's finding using only the checks that do not depend on other records."""
    has_all_lines = F.size(F.split("record_text", "\n")) == len(LINE_TAGS)
    return (
        F.when(F.coalesce("record_text", F.lit("")) == "", "no_text")
        .when(~F.col("is_valid"), "short_header")
        .when(F.col("article_id").isNull() | F.col("revision_id").isNull(), "bad_id")
        .when(F.col("edited_at").isNull(), "bad_time")
        .when(
            ~has_expected_tags(),
            F.when(has_all_lines, "wrong_tag").otherwise("wrong_length"),
        )
        .when(is_late(max_delay), "late")
        .otherwise("ok")
    )


def _mark_duplicates(classified: DataFrame) -> DataFrame:
    originals = (
        classified.groupBy("digest")
        .agg(
            F.min("record_id").alias("original_id"), F.count("*").alias("n_deliveries")
        )
        .where("n_deliveries > 1")
    )
    is_duplicate = F.col("original_id") < F.col("record_id")
    return join_summary(classified, originals, "digest", "left").select(
        "record_id",
        "received_at",
        F.when(is_duplicate, "repeat").otherwise(F.col("finding")).alias("finding"),
        F.when(is_duplicate, F.col("original_id")).alias("repeat_of"),
        F.when(is_duplicate, None).otherwise(F.col("record_text")).alias("record_text"),
    )


def _monthly_summary(findings: DataFrame) -> DataFrame:
    counts = findings.groupBy(month_of("received_at").alias("month"), "finding").agg(
        F.count("*").alias("n_records"), F.min("record_id").alias("first_record_id")
    )
    share = F.col("n_records") / F.sum("n_records").over(Window.partitionBy("month"))
    return counts.select(
        "month", "finding", "n_records", share.alias("share"), "first_record_id"
    )
