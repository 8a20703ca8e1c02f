"""Analytics job that writes ten reports from a single pass over a raw log."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from revscope import filesystem
from revscope.operators.edits import POLITICS_KEYWORD, matches_topic, with_fields
from revscope.operators.frames import union_all
from revscope.operators.ranking import TOP_K
from revscope.operators.revisions import category_pairs
from revscope.reports import YEAR_LABEL, articles, categories, daily, editors
from revscope.session import run_concurrently
from revscope.sinks.text import NULL_TEXT, publish_delimited, publish_tuples
from revscope.sources.log_text import read_dump_records, read_records
from revscope.workspace import cached

_LOG = logging.getLogger(__name__)


def run_report_suite(
    spark: SparkSession,
    log_path: str,
    out_dir: str,
    *,
    newline: str = "\n",
    tolerant: bool = False,
    k: int = TOP_K,
    needle: str = POLITICS_KEYWORD,
    year: int = YEAR_LABEL,
) -> DataFrame:
    """Write the ten reports for a log of blank-line-separated records and return their combined metrics.

    Logs a warning with the number of dropped records. Raises ``ValueError`` if most records are lost to extra
    blank lines or line endings other than ``newline``. ``tolerant`` mode handles both, but is slower.
    """
    filesystem.validate_job_paths(spark, out_dir, log_path=log_path)
    records = (
        read_dump_records(spark, log_path)
        if tolerant
        else read_records(spark, log_path, newline)
    )
    return combine_report_metrics(
        write_reports(records, out_dir, k=k, needle=needle, year=year)
    )


def write_reports(
    records: DataFrame,
    out_dir: str,
    *,
    k: int = TOP_K,
    needle: str = POLITICS_KEYWORD,
    year: int = YEAR_LABEL,
) -> dict[str, DataFrame]:
    """Overwrite one directory per report under ``out_dir`` and return each report as read back from its files.

    The text is parsed once and cached as a narrow projection. The two aggregates shared by several
    reports are also cached, and the writes run concurrently.
    """
    fields = ["title", "editor", "day", "categories"]
    parsed = with_fields(records, *fields, "category_line").select(
        "is_valid",
        *fields,
        matches_topic(needle).alias("on_topic"),
        _count_misframed_records().alias("n_misframed"),
    )
    edits = parsed.where("is_valid")
    with (
        cached(parsed),
        cached(category_pairs(edits, "editor")) as pairs,
        cached(editors.edits_per_editor(edits)) as editor_counts,
    ):
        # This action also materializes the cache; otherwise each write would parse the log separately.
        _log_dropped_records(parsed)
        tuple_reports = {
            "editor_focus_share": categories.focus_share(
                categories.categories_per_editor(pairs)
            ),
            "top_categories": categories.top_categories(pairs, k),
            "top_articles": articles.top_articles(edits, k),
            "top_article_category_counts": articles.top_article_category_counts(
                edits, k
            ),
            "topic_edits_per_day": daily.edits_per_day(edits.where("on_topic")),
            "top_editors": editors.top_editors(editor_counts, k),
        }
        delimited_reports = {
            "anonymous_share": editors.anonymous_share(edits, year),
            "editor_activity_summary": editors.activity_summary(editor_counts, year),
            "registered_edits_per_day": daily.registered_edits_per_day(edits),
            "top_editor_edits_per_day": daily.top_editor_edits_per_day(edits, k),
        }
        writes = {
            name: partial(publish, report, filesystem.join(out_dir, name))
            for publish, reports in (
                (publish_tuples, tuple_reports),
                (publish_delimited, delimited_reports),
            )
            for name, report in reports.items()
        }
        return dict(
            zip(writes, run_concurrently(records.sparkSession, *writes.values()))
        )


def _count_misframed_records() -> Column:
    """Count incorrectly split records per row: one for an extra leading blank line, plus any concatenated records."""
    text = F.col("record_text")
    has_blank_line = text.contains("\n\r\n") | text.contains("\n\n")
    n_concatenated = F.when(
        has_blank_line, F.regexp_count(text, F.lit(r"\n\r?\n[^\r\n]"))
    ).otherwise(0)
    return n_concatenated + (text.startswith("\n") & (text != "\n")).cast("int")


def _log_dropped_records(parsed: DataFrame) -> None:
    counts = parsed.selectExpr(
        "count_if(is_valid)", "count_if(NOT is_valid)", "zeroifnull(sum(n_misframed))"
    )
    n_valid, n_dropped, n_misframed = counts.first()
    hint = f"{n_misframed} records follow extra blank lines or other line ends; set newline or tolerant"
    if n_misframed > n_valid:
        raise ValueError(f"only {n_valid} records can be read, and {hint}")
    if n_dropped:
        _LOG.warning(
            "dropped %d of %d records for a short header",
            n_dropped,
            n_valid + n_dropped,
        )
    if n_misframed:
        _LOG.warning(hint)


def combine_report_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot reports with different schemas into one ``(report, label, position, number)`` table.

    Each numeric field becomes a row, with its 1-based position among the source row's numeric fields.
    The label is the source row's non-numeric fields joined by semicolons.
    """
    return union_all(_unpivot_report(name, report) for name, report in reports.items())


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    numeric_cols = [
        field.name for field in report.schema if isinstance(field.dataType, NumericType)
    ]
    labels = [
        F.coalesce(F.col(column).cast("string"), F.lit(NULL_TEXT))
        for column in report.columns
        if column not in numeric_cols
    ]
    metrics = report.select(
        F.lit(name).alias("report"),
        F.concat_ws(";", *labels).alias("label"),
        F.posexplode(F.array(*numeric_cols).cast("array<double>")).alias(
            "position", "number"
        ),
    )
    return metrics.withColumn("position", F.col("position") + 1)
