"""Query entry points for the streaming jobs. Each processes a data directory's log and returns its output table.

When rerun with the same ``out_dir``, a query processes only the files that arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from revscope.sources.tables import read_table, table_path
from revscope.streaming import activity, editors, ingest, patrol
from revscope.streaming.runner import StreamRunner, read_log_stream
from revscope.workspace import output_folder


def _open_stream(
    spark: SparkSession, data_dir: str, name: str, out_dir: str | None
) -> tuple[DataFrame, StreamRunner]:
    log = read_log_stream(spark, table_path(data_dir, "revision_log"))
    return log, StreamRunner(spark, output_folder(spark, name, out_dir))


def stream_ingest_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest incoming records into a typed table, deduplicated by record text."""
    return ingest.ingest_revisions(
        *_open_stream(spark, data_dir, "stream_ingest_revisions", out_dir)
    )


def stream_article_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each article's latest revision, even if records and corrections arrive out of order."""
    return ingest.article_state(
        *_open_stream(spark, data_dir, "stream_article_state", out_dir)
    )


def stream_daily_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the daily activity time series, updating past days as late records arrive."""
    return activity.daily_edits(
        *_open_stream(spark, data_dir, "stream_daily_edits", out_dir)
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count edits per hour, separating out records delivered more than a day late."""
    return activity.hourly_activity(
        *_open_stream(spark, data_dir, "stream_hourly_activity", out_dir)
    )


def stream_topic_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count edits per tracked topic over sliding seven-day windows."""
    log, runner = _open_stream(spark, data_dir, "stream_topic_windows", out_dir)
    return activity.topic_windows(
        log, runner, read_table(spark, data_dir, "topic_terms")
    )


def stream_leaderboards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top 20 articles and accounts to date."""
    return editors.leaderboards(
        *_open_stream(spark, data_dir, "stream_leaderboards", out_dir)
    )


def stream_editor_breadth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each editor's running category count and whether it is at most three."""
    return editors.editor_breadth(
        *_open_stream(spark, data_dir, "stream_editor_breadth", out_dir)
    )


def stream_article_rushes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return bursts of five or more edits to one article, each within an hour of the previous edit."""
    return patrol.article_rushes(
        *_open_stream(spark, data_dir, "stream_article_rushes", out_dir)
    )


def stream_anonymous_followups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pair anonymous edits with registered edits made to the same article in the next ten minutes."""
    return patrol.anonymous_followups(
        *_open_stream(spark, data_dir, "stream_anonymous_followups", out_dir)
    )
