"""Algorithms on the bipartite editor-category and editor-article graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.graph.edges import EdgeList, to_directed_edges
from revscope.operators.edits import registered_edits
from revscope.operators.frames import union_kinds
from revscope.operators.revisions import category_pairs
from revscope.workspace import checkpoint

_ITERATIONS_PER_CHECKPOINT = 3
_PEELING_ROUNDS_PER_CHECKPOINT = 2


def compute_hits_scores(revisions: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute HITS scores on the editor-category graph, returning ``(kind, name, score)``.

    Scores sum to 1 within each kind. Normalization commutes with summation, so it runs only at checkpoints.
    """
    pairs = checkpoint(category_pairs(revisions, "editor"))

    def propagate_scores(edges: EdgeList, scores: DataFrame) -> DataFrame:
        return edges.send(scores).groupBy("node").agg(F.sum("value").alias("value"))

    # Editor scores are initialized to 1, so a category's initial score is its editor count.
    categories = (
        pairs.groupBy("category").agg(F.count("*").cast("double")).toDF("node", "value")
    )
    with (
        EdgeList(to_directed_edges(pairs, "editor", "category")) as to_categories,
        EdgeList(to_directed_edges(pairs, "category", "editor")) as to_editors,
    ):
        for iteration in range(1, iterations):
            categories = propagate_scores(
                to_categories, propagate_scores(to_editors, categories)
            )
            if (
                iteration % _ITERATIONS_PER_CHECKPOINT == 0
                and iteration < iterations - 1
            ):
                categories = _normalize_scores(categories)
        categories = _normalize_scores(categories)
        editors = _normalize_scores(propagate_scores(to_editors, categories))
    return union_kinds(editor=editors, category=categories).toDF(
        "kind", "name", "score"
    )


def _normalize_scores(scores: DataFrame) -> DataFrame:
    checkpointed = checkpoint(scores)
    (total,) = checkpointed.agg(F.sum("value")).first()
    return checkpointed.withColumn("value", F.col("value") / F.lit(total))


def editor_article_core(revisions: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(kind, name, degree)`` for the k-core of the graph of registered editors and articles.

    Peeling alternates between the two sides: a node is kept if at least ``k`` of its neighbours were
    kept in the previous step. The node sets only shrink, so an unchanged count means convergence.
    """
    pairs = checkpoint(registered_edits(revisions).select("editor", "title").distinct())

    def filter_by_degree(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy("node")
            .agg(F.count("*").alias("value"))
            .where(F.col("value") >= k)
        )

    editors = filter_by_degree(pairs.select(F.col("editor").alias("node")))
    prev_n_editors, n_editors = None, editors.count()
    with (
        EdgeList(to_directed_edges(pairs, "editor", "title")) as to_articles,
        EdgeList(to_directed_edges(pairs, "title", "editor")) as to_editors,
    ):
        while n_editors != prev_n_editors:
            for _ in range(_PEELING_ROUNDS_PER_CHECKPOINT):
                editors = filter_by_degree(
                    to_editors.send(filter_by_degree(to_articles.send(editors)))
                )
            editors = checkpoint(editors)
            prev_n_editors, n_editors = n_editors, editors.count()
        articles = checkpoint(filter_by_degree(to_articles.send(editors)))
    return union_kinds(editor=editors, article=articles).toDF("kind", "name", "degree")
