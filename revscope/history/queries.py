"""Query entry points that run the history analyses against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from revscope.history import (
    addresses,
    articles,
    associations,
    categories,
    counts,
    editors,
    links,
    migration,
    reverts,
    survival,
    trends,
)
from revscope.sinks.tables import publish_table
from revscope.sources.tables import read_revisions, read_table
from revscope.workspace import output_folder


def edits_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, anonymous and registered edits per article."""
    return counts.article_edits_by_kind(read_revisions(spark, data_dir))


def editors_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of all editors and registered editors per category."""
    return counts.count_editors_per_category(read_revisions(spark, data_dir))


def categories_per_editor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct categories per editor, flagging editors with three or fewer."""
    return counts.count_categories_per_editor(read_revisions(spark, data_dir))


def article_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all categories each article has ever had, flagging the 20 most-edited articles."""
    return counts.category_sets_with_top_flag(read_revisions(spark, data_dir))


def editor_category_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the edit count and the first and last edit dates for each editor and category."""
    edges = counts.editor_category_edges(read_revisions(spark, data_dir))
    return publish_table(edges, output_folder(spark, "editor_category_edges", out_dir))


def yearly_editor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anonymous share and activity bands for each calendar year."""
    return trends.yearly_editor_summary(read_revisions(spark, data_dir))


def monthly_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 articles per month, with each article's rank in the previous month."""
    return trends.monthly_top_articles(read_revisions(spark, data_dir))


def topic_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily edits, editors and articles for each tracked topic."""
    return trends.topic_timelines(
        read_revisions(spark, data_dir), read_table(spark, data_dir, "topic_terms")
    )


def daily_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of edits, new editors and recently active registered editors."""
    return trends.daily_activity_trend(read_revisions(spark, data_dir))


def article_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an article had at least ten edits and more than five times its four-week mean."""
    return trends.article_edit_bursts(read_revisions(spark, data_dir))


def edit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each year's edits are among registered editors."""
    return trends.edit_concentration(read_revisions(spark, data_dir))


def top_editors_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three registered editors in each category by edit count."""
    return categories.top_editors_per_category(read_revisions(spark, data_dir))


def category_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits, editors and articles by category and year, with exact subtotals."""
    return categories.activity_rollup(read_revisions(spark, data_dir))


def category_membership_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the validity intervals of each article's category memberships."""
    intervals = categories.membership_history(read_revisions(spark, data_dir))
    return publish_table(
        intervals, output_folder(spark, "category_membership_history", out_dir)
    )


def category_size_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles in each category at the end of each month."""
    return categories.size_by_month(read_revisions(spark, data_dir))


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring category pairs with the number of articles that have had both."""
    return associations.category_cooccurrence(read_revisions(spark, data_dir))


def category_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules linking one or two categories to another that their editors also work in."""
    return associations.association_rules(read_revisions(spark, data_dir))


def article_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per article with its creation details, current state and main editor."""
    return articles.article_profiles(read_revisions(spark, data_dir))


def article_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all page renames, which explain why one page can appear under several titles."""
    return articles.title_history(read_revisions(spark, data_dir))


def editor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered editor with their active period, activity metrics and main category."""
    return editors.editor_profiles(read_revisions(spark, data_dir))


def editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each editor's revisions using a 30-minute inactivity timeout."""
    return editors.editor_sessions(read_revisions(spark, data_dir))


def editor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by month for each monthly cohort of new registered editors."""
    return editors.cohort_retention(read_revisions(spark, data_dir))


def editor_size_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of text that each editor added and removed."""
    return editors.size_contributions(read_revisions(spark, data_dir))


def editor_succession_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each registered editor edits an article directly after another."""
    return editors.succession_network(read_revisions(spark, data_dir))


def detect_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that restored an earlier state, and how long the reverted change was live."""
    return reverts.detect_reverts(read_revisions(spark, data_dir))


def edit_war_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of editors who reverted each other on the same article."""
    return reverts.edit_war_pairs(read_revisions(spark, data_dir))


def article_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current inbound and outbound links per article, flagging orphaned and missing pages."""
    return links.link_report(read_revisions(spark, data_dir))


def external_host_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count link additions, editors and remaining links per external host to help detect link spam."""
    return links.host_additions(read_revisions(spark, data_dir))


def template_image_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time and current usage of each template and image to help find those no longer used."""
    return links.template_image_usage(read_revisions(spark, data_dir))


def anonymous_address_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anonymous edits by IP address block, with activity counts, political edits and top article."""
    return addresses.address_blocks(read_revisions(spark, data_dir))


def editor_content_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates for the links, categories, images and templates that each editor added."""
    return survival.content_survival(read_revisions(spark, data_dir))


def editor_topic_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered editors who arrive, leave or move between topics from one year to the next."""
    return migration.topic_migration(
        read_revisions(spark, data_dir), read_table(spark, data_dir, "topic_terms")
    )
