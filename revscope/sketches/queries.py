"""Approximate queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from revscope.sinks.tables import publish_table
from revscope.sketches import audiences, distributions
from revscope.sources.tables import read_log, read_revisions, read_table
from revscope.workspace import output_folder


def approx_editors_per_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store editor sketches per category and year, then estimate yearly and overall distinct counts from them."""
    sketches = audiences.category_year_sketches(read_revisions(spark, data_dir))
    stored_sketches = publish_table(
        sketches, output_folder(spark, "approx_editors_per_category", out_dir)
    )
    return audiences.category_audiences(stored_sketches)


def approx_active_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active editors over rolling 1-, 7- and 30-day windows."""
    return audiences.active_editors(read_revisions(spark, data_dir))


def approx_topic_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of editors shared by each pair of tracked topics."""
    return audiences.topic_overlap(
        read_revisions(spark, data_dir), read_table(spark, data_dir, "topic_terms")
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of edits per account, edits per article and article size."""
    return distributions.activity_quantiles(read_revisions(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles, editors and categories that account for an estimated 0.5% or more of the log's edits."""
    return distributions.heavy_hitters(read_log(spark, data_dir))
