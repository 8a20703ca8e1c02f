"""Daily, monthly and yearly activity metrics for timestamped revisions.

Window and broadcast inputs are pre-aggregated to one row per day or distinct count, or a few rows
per month, so they stay small regardless of edit volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.names import is_anonymous, is_registered
from revscope.functions.times import day_of, month_of, year_of
from revscope.operators.edits import registered_edits
from revscope.operators.ranking import TOP_K, count_frequencies, top_per_group
from revscope.operators.revisions import (
    revision_counts,
    timestamped_revisions,
    filter_timestamped,
)
from revscope.operators.topics import with_topics
from revscope.reports.editors import band_counts
from revscope.workspace import checkpoint

ACTIVE_DAYS = 30


def yearly_editor_summary(revisions: DataFrame) -> DataFrame:
    """Return each year's edit count, anonymous share, and activity bands and mean edits of registered editors."""
    per_editor = revision_counts(
        revisions, year_of().alias("year"), "editor"
    ).withColumnRenamed("n_edits", "n")
    registered_edit_count = F.when(is_registered(), F.col("n"))
    return per_editor.groupBy("year").agg(
        F.sum("n").alias("n_edits"),
        (F.sum(F.when(is_anonymous(), F.col("n")).otherwise(0)) / F.sum("n")).alias(
            "share_anonymous"
        ),
        *band_counts(registered_edit_count),
        F.avg(registered_edit_count).alias("avg_edits"),
    )


def monthly_top_articles(revisions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each month's ``k`` most-edited titles with their overall rank in the previous month.

    To avoid ranking a full month, the previous rank is computed for only ``k`` titles per month,
    by counting the titles that ranked at or above each one.
    """
    counts = checkpoint(revision_counts(revisions, month_of().alias("month"), "title"))
    top_titles = top_per_group(counts, ["month"], [F.desc("n_edits"), "title"], k)
    prev_month_keys = top_titles.select(
        F.add_months("month", -1).alias("month"), "title"
    )
    probes = counts.join(F.broadcast(prev_month_keys), ["month", "title"]).toDF(
        "month", "probe", "probe_edits"
    )
    ranks_at_or_above = (F.col("n_edits") > F.col("probe_edits")) | (
        (F.col("n_edits") == F.col("probe_edits")) & (F.col("title") <= F.col("probe"))
    )
    prev_ranks = (
        counts.join(F.broadcast(probes), "month")
        .where(ranks_at_or_above)
        .groupBy(F.add_months("month", 1).alias("month"), F.col("probe").alias("title"))
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_titles.join(prev_ranks, ["month", "title"], "left").select(
        "month", F.col("rank").cast("long"), "title", "n_edits", "previous_rank"
    )


def topic_timelines(revisions: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """Return the edit count, distinct editors and articles, and share of daily edits per topic and day."""
    day = day_of().alias("day")
    edits = filter_timestamped(revisions).select(
        "revision_id", "edited_at", "editor", "title", "categories"
    )
    topic_edits = with_topics(
        edits, topic_terms, text="categories", row_id="revision_id"
    )
    daily_totals = revision_counts(revisions, day).withColumnRenamed(
        "n_edits", "n_of_day"
    )
    return (
        timestamped_revisions(topic_edits, "topic", day, "editor", "title")
        .groupBy("topic", "day")
        .agg(
            F.count("*").alias("n_edits"),
            F.count_distinct("editor").alias("n_editors"),
            F.count_distinct("title").alias("n_articles"),
        )
        .join(F.broadcast(daily_totals), "day")
        .withColumn("share_of_day", F.col("n_edits") / F.col("n_of_day"))
        .select("topic", "day", "n_edits", "n_editors", "n_articles", "share_of_day")
    )


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Add zero-count rows for missing dates between the first and last ``day`` of a daily series."""
    days_to_next = F.coalesce(
        F.datediff(F.lead("day").over(Window.orderBy("day")), "day"), F.lit(1)
    )
    exploded = daily.withColumn("gap", days_to_next - 1).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "gap"))
    )
    count_cols = [name for name in daily.columns if name != "day"]
    return exploded.select(
        F.date_add("day", "offset").alias("day"),
        *[
            F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)
            for name in count_cols
        ],
    )


def daily_activity_trend(revisions: DataFrame) -> DataFrame:
    """Return gap-filled daily edits, their 7-day mean and running total, and new and 30-day active accounts.

    An account becomes active on its first edit or after a gap of over 30 days, and becomes inactive
    30 days into its next such gap. The active count is therefore the difference of two running
    totals, which avoids a sliding-window distinct count.
    """
    editor_window = Window.partitionBy("editor").orderBy("day")
    editor_days = revision_counts(
        revisions, "editor", day_of().alias("day")
    ).withColumns(
        {
            "since_last": F.datediff("day", F.lag("day").over(editor_window)),
            "until_next": F.datediff(F.lead("day").over(editor_window), "day"),
        }
    )

    def count_accounts_with_long_gap(gap_col: str) -> Column:
        return F.count_if(
            is_registered() & (F.col(gap_col).isNull() | (F.col(gap_col) > ACTIVE_DAYS))
        )

    daily = editor_days.groupBy("day").agg(
        F.sum("n_edits").alias("n_edits"),
        F.count_if(is_registered() & F.col("since_last").isNull()).alias(
            "n_new_editors"
        ),
        count_accounts_with_long_gap("since_last").alias("n_joining"),
        count_accounts_with_long_gap("until_next").alias("n_pausing"),
    )
    day_window = Window.orderBy("day")
    n_lapsed = F.sum("n_pausing").over(
        day_window.rowsBetween(Window.unboundedPreceding, -ACTIVE_DAYS)
    )
    return fill_missing_days(daily).select(
        "day",
        "n_edits",
        F.avg("n_edits").over(day_window.rowsBetween(-6, 0)).alias("mean_7d"),
        F.sum("n_edits").over(day_window).alias("total_edits"),
        "n_new_editors",
        (F.sum("n_joining").over(day_window) - F.coalesce(n_lapsed, F.lit(0))).alias(
            "n_active_30d"
        ),
    )


def article_edit_bursts(
    revisions: DataFrame, min_edits: int = 10, factor: int = 5, baseline_days: int = 28
) -> DataFrame:
    """Find days when a title had at least ``min_edits`` edits and over ``factor`` times its trailing daily mean."""
    baseline_window = (
        Window.partitionBy("title")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        timestamped_revisions(revisions, "title", day_of().alias("day"), "editor")
        .groupBy("title", "day")
        .agg(
            F.count("*").alias("n_edits"), F.count_distinct("editor").alias("n_editors")
        )
        .withColumn(
            "n_before", F.coalesce(F.sum("n_edits").over(baseline_window), F.lit(0))
        )
        .where(
            (F.col("n_edits") >= min_edits)
            & (F.col("n_edits") * baseline_days > F.col("n_before") * factor)
        )
        .withColumn("baseline", F.col("n_before") / baseline_days)
        .drop("n_before")
    )


def edit_concentration(revisions: DataFrame) -> DataFrame:
    """Return each year's Gini coefficient, top 1% share, and fewest accounts covering half of registered edits.

    All three are derived from a histogram of edit counts, which avoids sorting or self-joining accounts.
    """
    counts = revision_counts(
        registered_edits(revisions), year_of().alias("year"), "editor"
    )
    edit_count = F.col("each")
    n_tied = F.col("n_tied")
    n_above = F.col("n_above")
    n_editors = F.col("n_editors")
    n_edits = F.col("n_edits")
    by_year = Window.partitionBy("year")
    histogram = count_frequencies(
        counts.withColumnRenamed("n_edits", "each"), "each", ["year"]
    ).withColumns(
        {
            "n_editors": F.sum(n_tied).over(by_year),
            "n_edits": F.sum(edit_count * n_tied).over(by_year),
            "edits_above": F.sum(edit_count * n_tied).over(
                by_year.orderBy(edit_count.desc())
            )
            - edit_count * n_tied,
        }
    )

    def clamp_to_bin_size(n_needed: Column) -> Column:
        return F.greatest(F.lit(0), F.least(n_tied, n_needed))

    n_below = n_editors - n_above - n_tied
    n_in_top_percent = clamp_to_bin_size(F.ceil(n_editors / 100) - n_above)
    n_in_top_half = clamp_to_bin_size(
        F.ceil((n_edits / 2 - F.col("edits_above")) / edit_count)
    )
    return histogram.groupBy("year", "n_editors", "n_edits").agg(
        (
            F.sum((edit_count * n_tied).cast("double") * (n_below - n_above))
            / n_editors
            / n_edits
        ).alias("gini"),
        (F.sum(edit_count * n_in_top_percent) / n_edits).alias("top_percent_share"),
        F.sum(n_in_top_half).alias("n_half"),
    )
