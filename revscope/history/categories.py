"""Category membership, size, activity and top editors over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.names import distinct_names, is_registered
from revscope.functions.times import month_of, year_of
from revscope.operators.frames import explode_names, stack_kinds
from revscope.operators.ranking import top_per_group
from revscope.operators.revisions import (
    build_history_sequences,
    latest_revisions,
    timed_categories,
    timestamped_revisions,
    filter_timestamped,
)


def _drop_null_categories(revisions: DataFrame) -> DataFrame:
    """Keep timestamped revisions with non-null categories.

    Null means the categories are unknown, whereas an empty array means they were all removed.
    """
    return filter_timestamped(revisions).where(F.col("categories").isNotNull())


def top_editors_per_category(revisions: DataFrame, k: int = 3) -> DataFrame:
    """Return each category's top ``k`` registered editors by revision count, with their share of its total."""
    counts = (
        timed_categories(revisions, "editor")
        .groupBy("category", "editor")
        .agg(F.count("*").alias("n_edits"))
    )
    totals = counts.groupBy("category").agg(F.sum("n_edits").alias("n_all"))
    # Anonymous editors are ranked last and dropped afterwards, so both branches share one shuffle.
    top_editors = top_per_group(
        counts, ["category"], [is_registered().desc(), F.desc("n_edits"), "editor"], k
    )
    return (
        top_editors.where(is_registered())
        .join(totals, "category")
        .select(
            "category",
            "rank",
            "editor",
            "n_edits",
            (F.col("n_edits") / F.col("n_all")).alias("share"),
        )
    )


def activity_rollup(revisions: DataFrame) -> DataFrame:
    """Count distinct revisions, editors and titles by category and year, with subtotals and a grand total.

    Each revision is exploded into one row per category plus one row with a null category. Subtotals
    across categories use that extra row to avoid double-counting revisions.
    """
    memberships = (
        timestamped_revisions(
            revisions, year_of().alias("year"), "editor", "title", "categories"
        )
        .withColumn("categories", distinct_names("categories"))
        .withColumn("groups", F.array_append("categories", F.lit(None).cast("string")))
        .select(
            "year",
            "editor",
            "title",
            F.posexplode_outer("groups").alias("place", "category"),
        )
        .where(F.col("category").isNotNull() | (F.col("place") > 0))
    )
    names = memberships.select(
        "category", "year", stack_kinds(editor=F.col("editor"), title=F.col("title"))
    )
    yearly = names.select(
        "name", "category", (F.col("kind") == "title").alias("is_title"), "year"
    )
    # Each side of a union runs in separate tasks. With grouping sets, one task would hold every name twice.
    with_subtotals = yearly.unionByName(yearly.drop("year"), allowMissingColumns=True)
    is_title = F.col("is_title")
    has_category = F.col("category").isNotNull()
    has_year = F.col("year").isNotNull()
    level = (
        F.when(has_category & has_year, "category_year")
        .when(has_category, "category")
        .when(has_year, "year")
        .otherwise("total")
    )
    return (
        with_subtotals.groupBy(yearly.columns)
        .count()
        .groupBy("category", "year")
        .agg(
            F.sum(F.when(is_title, F.col("count"))).alias("n_edits"),
            F.count_if(~is_title).alias("n_editors"),
            F.count_if(is_title).alias("n_articles"),
        )
        .select(level.alias("level"), "*")
    )


def membership_history(revisions: DataFrame) -> DataFrame:
    """Return one row per validity interval of a title in a category, with who added and removed it.

    Arrays are diffed first, so only the changes are exploded into rows. A category's additions and
    removals alternate, so the next change after an addition is always its removal.
    """
    current = "categories"
    previous = F.coalesce("categories_before", F.array())
    sequences, rows = build_history_sequences(
        _drop_null_categories(revisions), "title", "editor", current
    )
    rows = sequences.with_neighbours(rows, {"categories_before": F.lag(current)})
    passthrough_cols = rows.drop(current, "categories_before").columns
    differences = stack_kinds(
        added=F.array_except(current, previous),
        removed=F.array_except(previous, current),
    )
    changed_rows = rows.where(F.col(current) != previous).select(
        *passthrough_cols, differences
    )
    change_events = explode_names(
        changed_rows, "name", "category", *passthrough_cols, "kind"
    )
    removal_cols = {"valid_to": F.lead("edited_at"), "removed_by": F.lead("editor")}
    return (
        sequences.with_neighbours(change_events, removal_cols, within=["category"])
        .where(F.col("kind") == "added")
        .select(
            "title",
            "category",
            F.col("revision_id").alias("added_revision_id"),
            F.col("edited_at").alias("valid_from"),
            F.col("editor").alias("added_by"),
            *removal_cols,
        )
    )


def size_by_month(revisions: DataFrame) -> DataFrame:
    """Count the titles in each category at month end, and how many of them were edited that month.

    To avoid forward-filling a title's categories into months without edits, each membership emits +1
    in the month of an edit and -1 in the next month with an edit. Running totals of these deltas give the sizes.
    """
    with_categories = _drop_null_categories(revisions).withColumn("month", month_of())
    snapshots = latest_revisions(
        with_categories, "categories", per=["title", "month"]
    ).withColumn(
        "until", F.lead("month").over(Window.partitionBy("title").orderBy("month"))
    )
    deltas = (
        explode_names(
            snapshots, distinct_names("categories"), "category", "month", "until"
        )
        .select(
            "category",
            stack_kinds(enters=F.col("month"), leaves=F.col("until")).alias(
                "kind", "month"
            ),
        )
        .groupBy("category", "month")
        .agg(
            F.count_if(F.col("kind") == "enters").alias("n_in"),
            F.count_if(F.col("kind") == "leaves").alias("n_out"),
        )
    )
    # The calendar has one row per month, so it can be numbered in one task and broadcast.
    months = (
        with_categories.select("month")
        .distinct()
        .withColumn("month_no", F.row_number().over(Window.orderBy("month")))
    )
    calendar = F.broadcast(
        months.withColumn("last_no", F.count("*").over(Window.partitionBy()))
    )
    category_window = Window.partitionBy("category").orderBy("month_no")
    intervals = deltas.join(calendar, "month").select(
        "category",
        "n_in",
        F.sum(F.col("n_in") - F.col("n_out")).over(category_window).alias("n_articles"),
        F.col("month_no").alias("from_no"),
        F.coalesce(F.lead("month_no").over(category_window) - 1, "last_no").alias(
            "to_no"
        ),
    )
    n_edited = F.when(F.col("month_no") == F.col("from_no"), F.col("n_in")).otherwise(0)
    return (
        intervals.where(F.col("n_articles") > 0)
        .withColumn("month_no", F.explode(F.sequence("from_no", "to_no")))
        .join(calendar, "month_no")
        .select("category", "month", "n_articles", n_edited.alias("n_edited"))
    )
