"""Editor profiles, sessions, contributions and collaboration, computed from timestamped revisions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.names import is_registered
from revscope.functions.times import day_of, interval, month_of
from revscope.operators.edits import registered_edits
from revscope.operators.ranking import most_frequent
from revscope.operators.revisions import (
    build_history_sequences,
    timed_categories,
    timestamped_revisions,
    filter_timestamped,
)

SESSION_GAP = timedelta(minutes=30)


def editor_profiles(revisions: DataFrame) -> DataFrame:
    """Return one profile per registered editor.

    Includes edit, article and active-day counts, longest streak, minor-edit share and main category.
    """
    edits = registered_edits(filter_timestamped(revisions))
    article_counts = edits.groupBy("editor").agg(
        F.count_distinct("title").alias("n_articles")
    )
    main_categories = (
        timed_categories(edits, "editor")
        .groupBy("editor", "category")
        .count()
        .groupBy("editor")
        .agg(most_frequent("category", "count").alias("main_category"))
    )
    activity_stats = (
        _compute_activity_streaks(edits)
        .groupBy("editor")
        .agg(
            F.sum("n_edits").alias("n_edits"),
            F.sum("n_days").alias("n_days"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max("n_days").alias("longest_streak"),
            (F.sum("n_minor") / F.sum("n_edits")).alias("minor_share"),
        )
    )
    activity_cols = ["n_days", "first_day", "last_day", "longest_streak"]
    profiles = activity_stats.join(article_counts, "editor").join(
        main_categories, "editor", "left"
    )
    return profiles.select(
        "editor",
        "n_edits",
        "n_articles",
        *activity_cols,
        "minor_share",
        "main_category"
    )


def _compute_activity_streaks(revisions: DataFrame) -> DataFrame:
    """Return one row per editor and streak of consecutive active days."""
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("editor").orderBy("day"))
    )
    return (
        timestamped_revisions(revisions, "editor", day_of().alias("day"), "is_minor")
        .groupBy("editor", "day")
        .agg(F.count("*").alias("n_edits"), F.count_if("is_minor").alias("n_minor"))
        .withColumn("streak", streak_key)
        .groupBy("editor", "streak")
        .agg(
            F.count("*").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("n_edits").alias("n_edits"),
            F.sum("n_minor").alias("n_minor"),
        )
    )


def editor_sessions(revisions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per editor session, starting a new session after inactivity longer than ``gap``."""
    sequences, rows = build_history_sequences(revisions, "editor", "title")
    rows = sequences.with_neighbours(rows, {"previous_at": F.lag("edited_at")})
    is_same_session = F.col("edited_at") <= F.col("previous_at") + interval(gap)
    return (
        sequences.with_running_total(
            rows, "session", F.when(is_same_session, 0).otherwise(1)
        )
        .groupBy("editor", "session")
        .agg(
            F.min("edited_at").alias("started_at"),
            F.max("edited_at").alias("ended_at"),
            F.count("*").alias("n_edits"),
            F.count_distinct("title").alias("n_articles"),
        )
        .drop("session")
    )


def cohort_retention(revisions: DataFrame) -> DataFrame:
    """Compute monthly retention of registered editors, with cohorts defined by month of first edit."""
    active_months = registered_edits(filter_timestamped(revisions)).select(
        "editor", month_of().alias("month")
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
    return (
        active_months.distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("editor")))
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def size_contributions(revisions: DataFrame) -> DataFrame:
    """Aggregate text added, text removed and articles created per editor, skipping revisions with a null size."""
    sequences, rows = build_history_sequences(
        revisions.where(F.col("text_size").isNotNull()), "title", "editor", "text_size"
    )
    size_delta = F.col("text_size") - F.coalesce("previous_size", F.lit(0))
    return (
        sequences.with_neighbours(rows, {"previous_size": F.lag("text_size")})
        .groupBy("editor")
        .agg(
            F.count("*").alias("n_edits"),
            F.sum(F.greatest(size_delta, F.lit(0))).alias("size_added"),
            F.sum(F.greatest(-size_delta, F.lit(0))).alias("size_removed"),
            F.count_if(F.col("previous_size").isNull()).alias("n_created"),
        )
    )


def succession_network(revisions: DataFrame) -> DataFrame:
    """Build directed edges between registered editors who edited an article consecutively, flagging mutual edges."""
    sequences, rows = build_history_sequences(
        revisions, "title", F.col("editor").alias("next_editor")
    )
    edge_cols = ["previous_editor", "next_editor"]
    undirected_window = Window.partitionBy(F.least(*edge_cols), F.greatest(*edge_cols))
    return (
        sequences.with_neighbours(rows, {"previous_editor": F.lag("next_editor")})
        .where(F.col("previous_editor") != F.col("next_editor"))
        .where(is_registered("previous_editor") & is_registered("next_editor"))
        .groupBy(edge_cols)
        .agg(
            F.count("*").alias("n_handovers"),
            F.count_distinct("title").alias("n_articles"),
        )
        .withColumn("is_mutual", F.count("*").over(undirected_window) == 2)
    )
