"""Year-over-year migration of registered editors between topics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.times import year_of
from revscope.operators.edits import registered_edits
from revscope.operators.ranking import most_frequent
from revscope.operators.revisions import filter_timestamped
from revscope.operators.topics import with_topics
from revscope.workspace import materialize


def topic_migration(revisions: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """Return ``(year, flow, from_topic, to_topic, n_editors, share)`` for consecutive years with activity.

    An editor's primary topic for a year is the one with most of their revisions, or null if none
    matches. Ties go to the name that sorts first. ``flow`` is ``arrived``, ``left`` or ``continued``.
    ``share`` is the fraction of all editors with the same ``year`` and ``from_topic``.
    """
    primary_topics = materialize(_get_primary_topics(revisions, topic_terms))
    years = {row.year for row in primary_topics.select("year").distinct().collect()}
    previous = primary_topics.selectExpr(
        "editor", "year + 1 AS year", "topic AS from_topic", "true AS was_active"
    )
    current = primary_topics.selectExpr(
        "editor", "year", "topic AS to_topic", "true AS is_active"
    )
    flow = (
        F.when(F.isnull("was_active"), "arrived")
        .when(F.isnull("is_active"), "left")
        .otherwise("continued")
    )
    return (
        previous.join(current, ["editor", "year"], "full")
        .where(F.col("year").isin([year for year in years if year - 1 in years]))
        .groupBy("year", flow.alias("flow"), "from_topic", "to_topic")
        .agg(F.count("*").alias("n_editors"))
        .withColumn(
            "share",
            F.col("n_editors")
            / F.sum("n_editors").over(Window.partitionBy("year", "from_topic")),
        )
    )


def _get_primary_topics(revisions: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """Return ``(editor, year, topic)`` for each registered editor's active years, without shuffling categories."""
    edits = registered_edits(filter_timestamped(revisions)).withColumn(
        "year", year_of()
    )
    rows = edits.select("revision_id", "editor", "year", "categories")
    topic_edits = with_topics(
        rows, topic_terms, text="categories", row_id="revision_id"
    ).drop("categories")
    return (
        topic_edits.unionByName(
            edits.select("editor", "year"), allowMissingColumns=True
        )
        .distinct()
        .groupBy("editor", "year", "topic")
        .count()
        .groupBy("editor", "year")
        .agg(most_frequent("topic", "count").alias("topic"))
    )
