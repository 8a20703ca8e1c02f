"""Approximate distinct editor counts using HyperLogLog (HLL) sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.times import day_of, year_of
from revscope.operators.joins import tiled_self_join
from revscope.operators.revisions import timed_categories, timestamped_revisions
from revscope.operators.topics import with_topics
from revscope.workspace import checkpoint

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%. Small sets use far less space.
LOG2_REGISTERS = 14


def editor_sketch() -> Column:
    """Return an aggregate expression that builds an HLL ``sketch`` of each group's editors."""
    # Hash the name first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("editor"), LOG2_REGISTERS).alias("sketch")


def category_year_sketches(revisions: DataFrame) -> DataFrame:
    """Aggregate timestamped revisions into ``(category, year, n_edits, sketch)`` rows for storage."""
    category_edits = timed_categories(revisions, year_of().alias("year"), "editor")
    return category_edits.groupBy("category", "year").agg(
        F.count("*").alias("n_edits"), editor_sketch()
    )


def category_audiences(sketches: DataFrame) -> DataFrame:
    """Sum edits and estimate distinct editors per category and year. A null year marks the all-years rollup."""
    return sketches.groupingSets(
        [["category", "year"], ["category"]], "category", "year"
    ).agg(
        F.sum("n_edits").alias("n_edits"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_editors"),
    )


def active_editors(
    revisions: DataFrame, window_lengths: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count edits and estimate distinct editors over rolling windows ending on each day that has edits.

    Revisions are pre-aggregated into daily sketches, which are then merged for each window length.
    """

    def aggregate_window(days: int) -> Column:
        window = Window.orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
        return F.struct(
            F.lit(days).alias("window_days"),
            F.sum("n_edits").over(window).alias("n_edits"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
                "approx_editors"
            ),
        )

    return (
        timestamped_revisions(revisions, day_of().alias("day"), "editor")
        .groupBy("day")
        .agg(F.count("*").alias("n_edits"), editor_sketch())
        .select("day", F.array(*map(aggregate_window, window_lengths)).alias("windows"))
        .select("day", F.inline("windows"))
    )


def topic_overlap(revisions: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """Estimate the editor union and intersection sizes for each pair of topics that have editors.

    The self-join runs on per-topic sketches rather than individual editors.
    """
    edits = revisions.select("revision_id", "editor", "categories")
    edits_by_topic = with_topics(
        edits, topic_terms, text="categories", row_id="revision_id"
    ).groupBy("topic")
    sketches = checkpoint(
        edits_by_topic.agg(editor_sketch()).withColumn("list", F.lit("topics"))
    )
    size_a = F.hll_sketch_estimate("a.sketch")
    size_b = F.hll_sketch_estimate("b.sketch")
    union_size = F.col("approx_either")
    return (
        tiled_self_join(sketches, "list")
        .where(F.col("a.topic") < F.col("b.topic"))
        .withColumn(
            "approx_either", F.hll_sketch_estimate(F.hll_union("a.sketch", "b.sketch"))
        )
        .select(
            F.col("a.topic").alias("topic_a"),
            F.col("b.topic").alias("topic_b"),
            union_size,
            F.greatest(
                F.lit(0),
                F.least(size_a + size_b - union_size, size_a, size_b, union_size),
            ).alias("approx_both"),
        )
    )
