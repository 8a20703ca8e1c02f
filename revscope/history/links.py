"""Analyses of article links, external hosts, and template and image usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.names import distinct_names, is_anonymous, link_host
from revscope.operators.frames import explode_names, stack_kinds
from revscope.operators.revisions import (
    build_history_sequences,
    latest_revisions,
    filter_timestamped,
)


def current_links(revisions: DataFrame) -> DataFrame:
    """Return ``(title, links)`` with the distinct links in each title's latest revision, excluding self-links."""
    links = F.array_remove(distinct_names("main_links"), F.col("title"))
    return latest_revisions(revisions, "main_links").select(
        "title", links.alias("links")
    )


def link_report(revisions: DataFrame) -> DataFrame:
    """Count inbound and outbound links for every title and link target.

    An ``orphan`` page has no inbound links. A ``wanted`` page is linked to but does not exist.
    """
    # Prepend each title to its links so that one aggregation counts both inbound and outbound links.
    endpoints = current_links(revisions).select(
        F.size("links").alias("n_links"),
        F.posexplode_outer(F.array_prepend("links", F.col("title"))).alias(
            "place", "title"
        ),
    )
    counts = endpoints.groupBy("title").agg(
        F.count_if(F.col("place") > 0).alias("n_in"),
        F.sum(F.when(F.col("place") == 0, F.col("n_links"))).alias("n_out"),
    )
    status = (
        F.when(F.col("n_out").isNull(), "wanted")
        .when(F.col("n_in") == 0, "orphan")
        .otherwise("linked")
    )
    return counts.withColumn("status", status).fillna({"n_out": 0})


def host_additions(revisions: DataFrame) -> DataFrame:
    """Count each external host's additions, the editors who added it and the articles still linking to it.

    Many short-lived additions by a few editors indicate link spam. Revisions with null links are
    skipped rather than treated as removals.
    """
    with_links = revisions.where(F.col("external_links").isNotNull())
    hosts = distinct_names(F.transform("external_links", link_host))
    sequences, rows = build_history_sequences(
        with_links, "title", "editor", hosts.alias("hosts")
    )
    rows = sequences.with_neighbours(
        rows, {"hosts_before": F.lag("hosts"), "next_id": F.lead("revision_id")}
    )
    events = stack_kinds(
        added=F.array_except("hosts", F.coalesce("hosts_before", F.array())),
        current=F.when(F.col("next_id").isNull(), F.col("hosts")),
    )
    is_addition = F.col("kind") == "added"
    return (
        explode_names(
            rows.select("title", "editor", events),
            "name",
            "host",
            "kind",
            "title",
            "editor",
        )
        .groupBy("host")
        .agg(
            F.count_if(is_addition).alias("n_additions"),
            F.count_if(is_addition & is_anonymous()).alias("n_anonymous"),
            F.count_distinct(F.when(is_addition, F.col("editor"))).alias("n_editors"),
            F.count_distinct("title").alias("n_articles"),
            F.count_if(~is_addition).alias("n_current"),
        )
    )


def template_image_usage(revisions: DataFrame) -> DataFrame:
    """Return the first-seen time and the all-time and current usage counts of each template and image."""

    def explode_usages(df: DataFrame) -> DataFrame:
        stacked = stack_kinds(template=F.col("templates"), image=F.col("images"))
        return explode_names(
            df.select("title", "edited_at", stacked),
            "name",
            "name",
            "kind",
            "title",
            "edited_at",
        )

    all_time_usage = (
        explode_usages(filter_timestamped(revisions))
        .groupBy("kind", "name")
        .agg(
            F.min("edited_at").alias("first_seen"),
            F.count_distinct("title").alias("n_articles_ever"),
        )
    )
    current_usage = (
        explode_usages(latest_revisions(revisions, "templates", "images"))
        .groupBy("kind", "name")
        .agg(
            F.count_distinct("title").alias("n_articles_now"),
            F.count("*").alias("n_uses_now"),
        )
    )
    return all_time_usage.join(current_usage, ["kind", "name"], "left").fillna(0)
