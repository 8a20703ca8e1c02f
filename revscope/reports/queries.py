"""Log reports exposed as queries over a data directory.

Queries that write a report overwrite ``out_dir/<query name>``. If ``out_dir`` is omitted, they write to
a new directory under the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.records import is_valid_record
from revscope.operators.ranking import with_count_rank
from revscope.operators.revisions import category_pairs
from revscope.reports import articles, categories, comparison, daily, editors, totals
from revscope.sinks.text import publish_delimited, publish_tuples, write_tuples
from revscope.sources import log_text
from revscope.sources.tables import read_edits, read_log, read_ranking, read_table
from revscope.workspace import checkpoint, output_folder


def _editor_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_pairs(read_edits(spark, data_dir, "editor", "categories"), "editor")


def editor_focus_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the share of editors with at most three categories, among those with at least one."""
    category_counts = categories.categories_per_editor(
        _editor_category_pairs(spark, data_dir)
    )
    return publish_tuples(
        categories.focus_share(category_counts),
        output_folder(spark, "editor_focus_share", out_dir),
    )


def top_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the top 20 categories by distinct editor count."""
    report = categories.top_categories(_editor_category_pairs(spark, data_dir))
    return publish_tuples(report, output_folder(spark, "top_categories", out_dir))


def top_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the top 20 articles by edit count."""
    report = articles.top_articles(read_edits(spark, data_dir, "title"))
    return publish_tuples(report, output_folder(spark, "top_articles", out_dir))


def top_article_category_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish article counts for every category ever assigned to the 20 most-edited articles."""
    report = articles.top_article_category_counts(
        read_edits(spark, data_dir, "title", "categories")
    )
    return publish_tuples(
        report, output_folder(spark, "top_article_category_counts", out_dir)
    )


def topic_edits_per_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish daily edit counts for political articles."""
    report = daily.topic_edits_per_day(
        read_edits(spark, data_dir, "day", "category_line")
    )
    return publish_tuples(report, output_folder(spark, "topic_edits_per_day", out_dir))


def top_editors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the top 20 registered editors by edit count, including bots."""
    report = editors.top_editors(
        editors.edits_per_editor(read_edits(spark, data_dir, "editor"))
    )
    return publish_tuples(report, output_folder(spark, "top_editors", out_dir))


def anonymous_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the shares of edits made by anonymous and registered editors."""
    report = editors.anonymous_share(read_edits(spark, data_dir, "editor"))
    return publish_delimited(report, output_folder(spark, "anonymous_share", out_dir))


def editor_activity_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the number of registered editors in each activity band and their overall mean edit count."""
    report = editors.activity_summary(
        editors.edits_per_editor(read_edits(spark, data_dir, "editor"))
    )
    return publish_delimited(
        report, output_folder(spark, "editor_activity_summary", out_dir)
    )


def registered_edits_per_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish daily counts of edits by registered editors."""
    report = daily.registered_edits_per_day(
        read_edits(spark, data_dir, "day", "editor")
    )
    return publish_delimited(
        report, output_folder(spark, "registered_edits_per_day", out_dir)
    )


def top_editor_edits_per_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish daily edit counts for each of the 20 most active registered editors overall."""
    report = daily.top_editor_edits_per_day(
        read_edits(spark, data_dir, "day", "editor")
    )
    return publish_delimited(
        report, output_folder(spark, "top_editor_edits_per_day", out_dir)
    )


def edits_per_editor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish edit counts per registered editor as tuple lines and return them with their ranks."""
    report = editors.edits_per_editor(read_edits(spark, data_dir, "editor"))
    return with_count_rank(
        publish_tuples(report, output_folder(spark, "edits_per_editor", out_dir)),
        "n_edits",
    )


def editor_category_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one line per editor listing all the categories they have edited in."""
    report = checkpoint(
        categories.category_lists(_editor_category_pairs(spark, data_dir))
    )
    write_tuples(report, output_folder(spark, "editor_category_list", out_dir))
    return report


def pivot_counts_wide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish edit counts for the six headline topics, pivoted to one row with a header for spreadsheet use."""
    counts = totals.edits_per_topic(
        read_log(spark, data_dir), read_table(spark, data_dir, "topic_terms")
    )
    report = totals.pivot_counts(counts, "topic", totals.HEADLINE_TOPICS)
    path = output_folder(spark, "pivot_counts_wide", out_dir)
    return publish_delimited(
        report.withColumnRenamed("year", "YEAR"), path, header=True
    ).toDF(*report.columns)


def log_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's records, edits, articles, editors and categories."""
    return totals.log_totals(read_log(spark, data_dir))


def records_from_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split dump text into records on blank lines and flag whether each record is valid."""
    records = log_text.records_from_blobs(
        read_table(spark, data_dir, "dump_files"), "file_text"
    )
    return records.withColumn("is_valid", is_valid_record())


def reconcile_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile computed and external edit counts per article, including titles missing from either side."""
    counts = articles.edits_per_article(
        read_edits(spark, data_dir, "title")
    ).withColumnRenamed("title", "name")
    ranking = read_ranking(spark, data_dir, "article")
    # Normalize the join key: external titles use spaces, while the log uses underscores.
    normalized = ranking.withColumn("name", F.translate("name", " ", "_"))
    return comparison.reconcile_counts(counts, normalized).withColumnRenamed(
        "name", "title"
    )


def editor_ranking_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the computed and external rankings of registered editors."""
    counts = editors.edits_per_editor(
        read_edits(spark, data_dir, "editor")
    ).withColumnRenamed("editor", "name")
    return comparison.ranking_agreement(counts, read_ranking(spark, data_dir, "editor"))
