"""Connected components and community detection for categories, using iterative graph contraction."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.history.associations import count_category_overlaps
from revscope.operators.components import (
    connected_components,
    relabel_edges,
    with_groups,
)
from revscope.operators.joins import join_summary
from revscope.operators.revisions import category_pairs
from revscope.workspace import checkpoint, materialize


def editor_category_components(revisions: DataFrame) -> DataFrame:
    """Return each category's connected component in the editor-category graph, with the component size.

    Editor nodes are contracted first by linking each editor's categories to the smallest one, its representative.
    """
    pairs = materialize(category_pairs(revisions, "editor"))
    representatives = materialize(
        pairs.groupBy("editor").agg(F.min("category").alias("node"))
    )
    edges = (
        pairs.join(representatives, "editor")
        .select("node", "category")
        .toDF("source", "target")
    )
    nodes = pairs.select(F.col("category").alias("node")).distinct()
    editor_counts = representatives.groupBy("node").agg(
        F.count("*").alias("n_anchored")
    )
    members = checkpoint(
        connected_components(nodes, edges).join(editor_counts, "node", "left")
    )
    components = members.groupBy("group").agg(
        F.min("node").alias("component"),
        F.count("*").alias("n_categories"),
        F.sum("n_anchored").alias("n_editors"),
    )
    return join_summary(members, components, "group").select(
        F.col("node").alias("category"), "component", "n_categories", "n_editors"
    )


def category_communities(revisions: DataFrame) -> DataFrame:
    """Detect communities among categories that share at least two titles with another category."""
    overlaps = count_category_overlaps(checkpoint(category_pairs(revisions, "title")))
    cols = ["category_a", "category_b"]
    symmetric_edges = F.array(
        *[
            F.struct(F.col(a).alias("source"), F.col(b).alias("target"))
            for a, b in (cols, cols[::-1])
        ]
    )
    edges = materialize(
        overlaps.select(F.inline(symmetric_edges), F.col("n_articles").alias("weight"))
    )
    members = checkpoint(modularity_communities(edges))
    communities = members.groupBy("group").agg(
        F.min("node").alias("community"), F.count("*").alias("community_size")
    )
    return join_summary(members, communities, "group").select(
        F.col("node").alias("category"), "strength", "community", "community_size"
    )


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Return ``(node, strength, group)`` for a graph with integer weights and edges in both directions.

    Uses parallel greedy modularity maximization. In each pass, every community selects the neighbour
    with the highest modularity gain. Mutual pairs merge, along with any communities that selected
    either member. There is no minimum gain: merging continues until a pass fails to improve
    modularity, and that pass is discarded. The result is deterministic, as it depends on neither
    randomness nor floating-point summation order.
    """
    nodes = communities = _compute_node_strengths(edges)
    total_weight, modularity = _compute_total_weight_and_modularity(communities)
    merge_history: list[DataFrame] = []
    while total_weight:
        merges = materialize(_find_best_merges(edges, communities, total_weight))
        edges = materialize(
            relabel_edges(edges, merges)
            .groupBy("source", "target")
            .agg(F.sum("weight").alias("weight"))
        )
        communities = _compute_node_strengths(edges)
        prev_modularity, (_, modularity) = (
            modularity,
            _compute_total_weight_and_modularity(communities),
        )
        if modularity <= prev_modularity:
            break
        merge_history.append(merges)
    return with_groups(nodes.drop("inner"), merge_history)


def _compute_node_strengths(edges: DataFrame) -> DataFrame:
    self_loop_weight = F.when(
        F.col("source") == F.col("target"), F.col("weight")
    ).otherwise(0)
    weight_sums = edges.groupBy("source").agg(F.sum("weight"), F.sum(self_loop_weight))
    return materialize(weight_sums.toDF("node", "strength", "inner"))


def _compute_total_weight_and_modularity(
    communities: DataFrame,
) -> tuple[int, Fraction]:
    strength = F.col("strength").cast("decimal(18, 0)")
    total, internal, sum_sq = communities.agg(
        F.sum("strength"), F.sum("inner"), F.sum(strength * strength)
    ).first()
    return (
        (total, Fraction(internal, total) - Fraction(sum_sq) / total**2)
        if total
        else (0, Fraction())
    )


def _find_best_merges(
    edges: DataFrame, communities: DataFrame, total_weight: int
) -> DataFrame:
    strengths = communities.select("node", F.col("strength").cast("double"))
    modularity_loss = F.col("source_strength") * F.col(
        "target_strength"
    ) / total_weight - F.col("weight")
    best_neighbours = materialize(
        edges.join(strengths.toDF("source", "source_strength"), "source")
        .join(strengths.toDF("target", "target_strength"), "target")
        .where((F.col("source") != F.col("target")) & (modularity_loss < 0))
        .groupBy(F.col("source").alias("node"))
        .agg(
            F.min(F.struct(modularity_loss, "target")).getField("target").alias("pick")
        )
    )
    mutual_pairs = best_neighbours.join(
        best_neighbours.toDF("pick", "node"), ["node", "pick"], "left_semi"
    )
    representatives = mutual_pairs.select(
        "pick", F.least("node", "pick").alias("leader")
    )
    return join_summary(best_neighbours, representatives, "pick").select(
        "node", "leader"
    )
