"""Intermediate tables of the log reports, exposed as queries for tracing a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession

from revscope.operators import edits
from revscope.operators.frames import explode_names
from revscope.operators.revisions import category_pairs
from revscope.reports import articles, categories, comparison, daily, editors
from revscope.sinks.text import publish_delimited, write_tuples
from revscope.sources.rankings import read_lines
from revscope.sources.tables import read_edits, read_log, read_ranking
from revscope.workspace import output_folder


def _editor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return editors.edits_per_editor(read_edits(spark, data_dir, "editor"))


def _breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.categories_per_editor(distinct_editor_categories(spark, data_dir))


def filter_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that pass header validation."""
    return edits.valid_records(read_log(spark, data_dir)).select(
        "record_id", "record_text"
    )


def parse_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the header and category fields of every edit."""
    return read_edits(spark, data_dir, *edits.CORE_FIELDS)


def project_article_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the title and category list of every edit, keeping duplicates."""
    return read_edits(spark, data_dir, "title", "categories")


def project_edit_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the day and editor of every edit."""
    return read_edits(spark, data_dir, "day", "editor")


def filter_registered_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edits by registered editors."""
    return edits.registered_edits(parse_revisions(spark, data_dir))


def filter_anonymous_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edits by anonymous editors."""
    return edits.anonymous_edits(parse_revisions(spark, data_dir))


def filter_category_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edits to political articles."""
    return edits.topic_edits(parse_revisions(spark, data_dir))


def explode_editor_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each edit's category list into editor-category rows."""
    return explode_names(
        read_edits(spark, data_dir, "editor", "categories"),
        "categories",
        "category",
        "editor",
    )


def distinct_editor_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct editor-category pairs."""
    return category_pairs(read_edits(spark, data_dir, "editor", "categories"), "editor")


def filter_focused_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return editors with one to three categories."""
    return categories.focused_editors(_breadth(spark, data_dir))


def count_categorized_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count editors with at least one category."""
    return categories.count_categorized_editors(_breadth(spark, data_dir))


def top_article_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full category set for each of the 20 most-edited articles."""
    return articles.article_category_sets(
        articles.top_article_edits(project_article_categories(spark, data_dir))
    )


def explode_top_article_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one category row per distinct article-category pair among the 20 most-edited articles."""
    return articles.top_article_category_pairs(
        project_article_categories(spark, data_dir)
    ).select("category")


def top_editor_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day and editor of every edit by the 20 most active registered editors."""
    filtered = editors.top_editor_edits(
        project_edit_day(spark, data_dir), _editor_counts(spark, data_dir)
    )
    return filtered.select("day", "editor")


def registered_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered editors and their total edits."""
    return editors.registered_totals(_editor_counts(spark, data_dir))


def avg_edits_per_editor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean edit count per registered editor."""
    return editors.mean_edits(_editor_counts(spark, data_dir))


def edit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anonymous edits and total edits."""
    return editors.edit_totals(read_edits(spark, data_dir, "editor"))


def editor_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered editors in each activity band."""
    return editors.activity_histogram(_editor_counts(spark, data_dir))


def validate_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the 20 most-edited articles to the external ranking."""
    top = articles.top_articles(read_edits(spark, data_dir, "title")).withColumnRenamed(
        "title", "name"
    )
    matches = comparison.match_counts(top, read_ranking(spark, data_dir, "article"))
    return matches.withColumnRenamed("name", "title")


def validate_top_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the 20 most active registered editors to the external ranking."""
    top = editors.top_editors(_editor_counts(spark, data_dir)).withColumnRenamed(
        "editor", "name"
    )
    matches = comparison.match_counts(top, read_ranking(spark, data_dir, "editor"))
    return matches.select(matches["name"].alias("editor"), "n_edits", "external_count")


def sink_tuple_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export edit counts per article as tuple text and return the written lines."""
    path = output_folder(spark, "sink_tuple_text", out_dir)
    write_tuples(articles.edits_per_article(read_edits(spark, data_dir, "title")), path)
    return read_lines(spark, path)


def sink_delimited(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export daily edit counts per editor as semicolon-delimited text and return the written rows."""
    daily_counts = daily.edits_per_day(project_edit_day(spark, data_dir), "editor")
    return publish_delimited(
        daily_counts, output_folder(spark, "sink_delimited", out_dir)
    )
