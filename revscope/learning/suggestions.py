"""Article recommendations for editors and category recommendations for articles.

Both use the same model. Each item has a ``value`` in one or more candidate groups (``shelf``), and
each recipient (``owner``) has an affinity ``weight`` for some groups. An item's score is its maximum
``weight * value``. A global group ranks all items by popularity as a fallback for every recipient.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.learning import TRAINING_END, is_before
from revscope.operators.edits import registered_edits
from revscope.operators.frames import explode_names
from revscope.operators.joins import join_summary
from revscope.operators.ranking import first_per_group, top_per_group
from revscope.operators.revisions import category_pairs
from revscope.operators.sequences import Sequences
from revscope.workspace import materialize

# Category names are never empty, so the empty string is a safe key for the group of all items.
_GLOBAL_GROUP = ""
_CLUSTERING_PASSES = 4


def recommend_articles(
    revisions: DataFrame, k: int = 10, training_end: str = TRAINING_END
) -> DataFrame:
    """Return ``(editor, rank, title, score)`` for ``k`` titles each account had not edited before ``training_end``.

    Candidate groups are categories. A title's value is its share of the category's editor-title pairs.
    An editor's affinity is the share of their titles in the category, with each title split evenly
    across its categories. Both are sums over editor interactions, so the cost is linear in the input.
    """
    train_df = registered_edits(revisions).where(is_before("edited_at", training_end))
    key_cols = F.col("editor").alias("owner"), F.col("title").alias("item")
    seen = materialize(train_df.select(*key_cols).distinct())
    interactions = materialize(
        explode_names(train_df, "categories", "shelf", *key_cols).distinct()
    )
    category_weights = interactions.groupBy("owner", "item").agg(
        (1 / F.count("*")).alias("part")
    )
    global_interactions = seen.withColumns(
        {"shelf": F.lit(_GLOBAL_GROUP), "part": F.lit(1.0)}
    )
    all_interactions = interactions.unionByName(global_interactions.drop("part"))
    candidates = materialize(
        all_interactions.groupBy("shelf", "item").agg(F.count("*").alias("value"))
    )
    affinities = (
        join_summary(interactions, category_weights, ["owner", "item"])
        .unionByName(global_interactions)
        .groupBy("owner", "shelf")
        .agg(F.sum("part").alias("parts"), F.count("*").alias("n_seen"))
        .transform(
            join_summary,
            seen.groupBy("owner").agg(F.count("*").alias("n_titles")),
            "owner",
        )
        .transform(
            join_summary,
            candidates.groupBy("shelf").agg(F.sum("value").alias("shelf_total")),
            "shelf",
        )
        .withColumn("weight", F.col("parts") / F.col("n_titles") / F.col("shelf_total"))
    )
    return recommend_top_k_unseen(affinities, candidates, seen, k).toDF(
        "editor", "rank", "title", "score"
    )


def suggest_categories(
    revisions: DataFrame, k: int = 3, training_end: str = TRAINING_END
) -> DataFrame:
    """Return ``(title, rank, category, score)`` for ``k`` categories each title lacked before ``training_end``.

    Each title has two candidate groups: its cluster and the global group. A category's value is the
    share of the group's titles that have it. This avoids generating category pairs.
    """
    train_df = revisions.where(is_before("edited_at", training_end))
    seen = materialize(category_pairs(train_df, "title").toDF("owner", "item"))
    seen_counts = seen.groupBy("owner").agg(F.count("*").alias("n_seen"))
    groups = F.explode(F.array("cluster", F.lit(_GLOBAL_GROUP))).alias("shelf")
    affinities = materialize(
        _cluster_by_label_propagation(seen)
        .join(seen_counts, "owner")
        .select("owner", groups, "n_seen")
    )
    candidates = materialize(
        seen.join(affinities, "owner")
        .groupBy("shelf", "item")
        .count()
        .transform(
            join_summary,
            affinities.groupBy("shelf").agg(F.count("*").alias("n_titles")),
            "shelf",
        )
        # Add one to the denominator so that small groups do not produce overconfident scores.
        .select(
            "shelf", "item", (F.col("count") / (F.col("n_titles") + 1)).alias("value")
        )
    )
    recommendations = recommend_top_k_unseen(
        affinities.withColumn("weight", F.lit(1.0)), candidates, seen, k
    )
    return recommendations.toDF("title", "rank", "category", "score")


def _cluster_by_label_propagation(edges: DataFrame) -> DataFrame:
    """Return ``(owner, cluster)`` by label propagation on the owner-item graph, using items as labels.

    Each owner is initialized with its rarest shared item. On each pass, every item takes the most
    common label among its owners, then every owner takes the label with the highest total confidence.
    """
    degrees = edges.groupBy("item").agg(F.count("*").alias("size"))
    edges_with_degree = materialize(join_summary(edges, degrees, "item"))
    clusters = first_per_group(
        edges_with_degree, ["owner"], [F.col("size") == 1, "size", "item"]
    )
    clusters = clusters.select("owner", F.col("item").alias("cluster"))
    # Cast to decimal so that sums and ties do not depend on row order.
    confidence = (
        ((F.col("count") - 0.999) / F.col("size"))
        .cast("decimal(18, 15)")
        .alias("firmness")
    )
    for _ in range(_CLUSTERING_PASSES):
        votes = (
            join_summary(edges_with_degree, clusters, "owner")
            .groupBy("item", "size", "cluster")
            .count()
        )
        labels = first_per_group(votes, ["item"], [F.desc("count"), "cluster"]).select(
            "item", "cluster", confidence
        )
        support = (
            join_summary(edges, labels, "item")
            .groupBy("owner", "cluster")
            .agg(F.sum("firmness").alias("sum"))
        )
        clusters = materialize(
            first_per_group(support, ["owner"], [F.desc("sum"), "cluster"]).drop("sum")
        )
    return clusters


def recommend_top_k_unseen(
    affinities: DataFrame, candidates: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return ``(owner, rank, item, score)`` for each owner's top ``k`` items not in ``seen``.

    ``affinities`` is ``(owner, shelf, weight, n_seen)``, ``candidates`` is ``(shelf, item, value)`` and
    ``seen`` is ``(owner, item)``. Only the top ``k + n_seen`` items of a group are scored. Provided
    ``n_seen`` covers all of the owner's seen items in the group, these include ``k`` unseen items that
    no lower-ranked item can outscore. Positions are bucketed into tiers of doubling size, and the
    tier is part of the join key, so an owner joins only the tiers it needs rather than the whole group.
    """
    with_sort_key = candidates.withColumn("shortfall", -F.col("value"))
    ranked = Sequences(with_sort_key, "shelf", ["shortfall", "item"]).with_position(
        with_sort_key
    )
    max_position = F.col("n_seen") + k
    scores = (
        affinities.withColumn(
            "tier", F.explode(F.sequence(F.lit(0), F.floor(F.log2(max_position))))
        )
        .join(ranked.withColumn("tier", F.floor(F.log2("position"))), ["shelf", "tier"])
        .where(F.col("position") <= max_position)
        .groupBy("owner", "item")
        .agg(F.max(F.col("weight") * F.col("value")).alias("score"))
        .join(seen, ["owner", "item"], "left_anti")
    )
    return top_per_group(scores, ["owner"], [F.desc("score"), "item"], k).select(
        "owner", "rank", "item", "score"
    )
