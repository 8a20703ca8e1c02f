"""Single-row summary reports for a revision log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.names import is_anonymous, is_registered
from revscope.operators.edits import parse_edits, with_fields
from revscope.operators.topics import with_topics
from revscope.reports import YEAR_LABEL

HEADLINE_TOPICS = ("politics", "arts", "music", "places", "nature", "sport")


def log_totals(records: DataFrame) -> DataFrame:
    """Compute exact counts of records, edits, articles, editors and categories in a single pass.

    Each valid record is exploded into one row per name: title, editor, then categories. A single
    aggregation by name then replaces four separate distinct counts.
    """
    names = F.when(
        F.col("is_valid"), F.concat(F.array("title", "editor"), "categories")
    )
    exploded = with_fields(records, "title", "editor", "categories").select(
        (F.size("categories") > 0).alias("has_category"),
        F.posexplode_outer(names).alias("place", "name"),
    )
    pos = F.col("place")
    kind = (
        F.when(pos == 0, "title")
        .when(pos == 1, "editor")
        .when(pos > 1, "category")
        .otherwise("invalid")
    )
    name_counts = exploded.groupBy(kind.alias("kind"), "name").agg(
        F.count("*").alias("n"), F.bool_or("has_category").alias("has_category")
    )

    def is_kind(*kinds: str) -> Column:
        return F.col("kind").isin(*kinds)

    def sum_counts_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("n"))))

    return name_counts.agg(
        sum_counts_if(is_kind("title", "invalid")).alias("n_records"),
        sum_counts_if(is_kind("title")).alias("n_edits"),
        sum_counts_if(is_kind("editor") & is_anonymous("name")).alias("n_anonymous"),
        F.count_if(is_kind("title")).alias("n_articles"),
        F.count_if(is_kind("editor") & is_registered("name")).alias(
            "n_registered_editors"
        ),
        F.count_if(is_kind("editor") & F.col("has_category")).alias(
            "n_categorized_editors"
        ),
        F.count_if(is_kind("category")).alias("n_categories"),
    )


def edits_per_topic(log: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """Return ``(topic, n_edits)``, counting an edit once per topic with a search term in its category line."""
    edits = parse_edits(log, "record_id", "category_line")
    topic_edits = with_topics(
        edits, topic_terms, text="category_line", row_id="record_id"
    )
    return topic_edits.groupBy("topic").agg(F.count("*").alias("n_edits"))


def pivot_counts(
    counts: DataFrame, key: str, values: Sequence[str], year: int = YEAR_LABEL
) -> DataFrame:
    """Pivot ``(key, n_edits)`` rows into a single row with the year label and one count column per value.

    Unlike ``pivot``, this returns a row of zero counts for empty input.
    """
    aggs = [
        F.zeroifnull(F.sum(F.when(F.col(key) == value, F.col("n_edits")))).alias(value)
        for value in values
    ]
    return counts.agg(F.lit(year).alias("year"), *aggs)
