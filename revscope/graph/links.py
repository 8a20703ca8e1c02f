"""PageRank and shortest paths on the link graph built from each article's latest revision."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.graph.edges import EdgeList
from revscope.history.links import current_links
from revscope.operators.frames import union_all
from revscope.operators.ranking import TOP_K, top_rows
from revscope.operators.revisions import revision_counts
from revscope.operators.sizing import broadcast_if_small
from revscope.workspace import checkpoint

_ITERATIONS_PER_CHECKPOINT = 5
_HOPS_PER_CHECKPOINT = 4
_BASE_NODE = -1


def build_link_graph(revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the article nodes ``(node, title, n_edits)`` and link edges ``(source, target)``.

    Numeric node ids are cheaper to shuffle than titles. Checkpointing keeps the generated ids stable.
    """
    article_details = current_links(revisions).join(
        revision_counts(revisions, "title"), "title"
    )
    articles = checkpoint(
        article_details.withColumn("node", F.monotonically_increasing_id())
    )
    outlinks = articles.select(
        F.col("node").alias("source"), F.explode("links").alias("title")
    )
    links = outlinks.join(
        articles.select("title", F.col("node").alias("target")), "title"
    ).drop("title")
    return articles.drop("links"), checkpoint(links)


def pagerank(
    revisions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as ``(title, score, n_edits)``. Dangling nodes spread their score evenly; scores sum to 1.

    Each score is the sum of incoming link contributions plus a base score shared by all articles.
    Modelling the base as a virtual node reduces an iteration to one weighted sum over the edges. No
    total is collected to the driver between iterations, so several can run as a single query.
    """
    articles, links = build_link_graph(revisions)
    n_articles = max(articles.count(), 1)
    teleport = F.when(
        F.col("node") == _BASE_NODE, (1 - damping) / n_articles
    ).otherwise(0.0)
    updated_rank = (F.sum(F.col("value") * F.col("weight")) + teleport).alias("value")

    base_node = revisions.sparkSession.range(
        _BASE_NODE, _BASE_NODE + 1, numPartitions=1
    )
    ranks = base_node.toDF("node").withColumn("value", F.lit(1 / n_articles))
    with EdgeList(
        _build_transition_matrix(articles, links, n_articles, damping)
    ) as edges:
        for iteration in range(1, iterations + 1):
            ranks = edges.send(ranks).groupBy("node").agg(updated_rank)
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                ranks = checkpoint(ranks)
    base_score = ranks.where(F.col("node") == _BASE_NODE).select("value").scalar()
    score = F.coalesce("value", F.lit(0.0)) + base_score
    return articles.join(ranks, "node", "left").select(
        "title", score.alias("score"), "n_edits"
    )


def _build_transition_matrix(
    articles: DataFrame, links: DataFrame, n_articles: int, damping: float
) -> DataFrame:
    """Return ``(source, target, weight)``, where ``weight`` is the fraction of a node's value sent per iteration."""
    base_id = F.lit(_BASE_NODE).cast("long")
    # An article's links all come from one stored row, so each window partition is small.
    out_degree = F.count("target").over(Window.partitionBy("source"))
    edges = checkpoint(
        articles.select(F.col("node").alias("source"))
        .join(links, "source", "left")
        .select(
            "source",
            F.coalesce("target", base_id).alias("target"),
            (damping / F.when(out_degree > 0, out_degree).otherwise(n_articles)).alias(
                "weight"
            ),
        )
    )
    # Every article's score includes the base score, so the base node needs an edge to every target.
    base_edges = (
        edges.groupBy("target")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("source", base_id)
    )
    # The base node must receive a message in every iteration, even if there are no dangling nodes.
    self_loop = (
        articles.sparkSession.range(1, numPartitions=1)
        .select(base_id, base_id, F.lit(0.0))
        .toDF(*edges.columns)
    )
    return union_all([edges, base_edges, self_loop])


def distance_to_top_articles(revisions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return ``(title, distance, nearest_top)`` for the shortest path to any of the ``k`` most-edited articles.

    Runs a multi-source BFS over reversed edges until the frontier is empty. A node's value encodes
    ``distance * k`` plus the top article's alphabetical index, so the minimum selects the nearest one
    and breaks ties by title. ``distance`` and ``nearest_top`` are null if no top article is reachable.
    """
    articles, links = build_link_graph(revisions)
    title_index = (F.row_number().over(Window.orderBy("title")) - 1).cast("long")
    top_articles = top_rows(articles, "n_edits", "title", k).withColumn(
        "place", title_index
    )
    reversed_edges = links.select("target", "source", F.lit(k)).toDF(
        "source", "target", "step"
    )
    self_loops = articles.select("node", "node", F.lit(0)).toDF(
        "source", "target", "step"
    )

    visited = top_articles.select("node", F.col("place").alias("value"))
    hops = 0
    with EdgeList(reversed_edges.unionByName(self_loops)) as edges:
        while not visited.where(F.col("value") >= hops * k).isEmpty():
            for _ in range(_HOPS_PER_CHECKPOINT):
                messages = edges.send(visited).where(
                    (F.col("step") == 0) | (F.col("value") >= hops * k)
                )
                visited = messages.groupBy("node").agg(
                    F.min(F.col("value") + F.col("step")).alias("value")
                )
                hops += 1
            visited = checkpoint(visited)

    top_titles = broadcast_if_small(
        top_articles.select("place", F.col("title").alias("nearest_top")), k
    )
    nearest = visited.join(top_titles, F.col("value") % k == F.col("place"))
    distance = F.floor(F.col("value") / k).cast("int")
    return articles.join(nearest, "node", "left").select(
        "title", distance.alias("distance"), "nearest_top"
    )
