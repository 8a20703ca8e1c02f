"""Query entry points that run the graph analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from revscope.graph import bipartite, grouping, links, similarity
from revscope.sources.tables import read_revisions


def article_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's PageRank in the current link graph, along with its edit count."""
    return links.pagerank(read_revisions(spark, data_dir))


def link_distance_to_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link distance from each article to the nearest of the 20 most-edited articles."""
    return links.distance_to_top_articles(read_revisions(spark, data_dir))


def editor_category_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS centrality scores for editors and categories."""
    return bipartite.compute_hits_scores(read_revisions(spark, data_dir))


def editor_article_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the bipartite graph of registered editors and articles."""
    return bipartite.editor_article_core(read_revisions(spark, data_dir))


def editor_category_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of categories linked by shared editors."""
    return grouping.editor_category_components(read_revisions(spark, data_dir))


def category_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster categories into communities based on shared articles."""
    return grouping.category_communities(read_revisions(spark, data_dir))


def similar_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible sockpuppets: pairs of accounts that edited highly similar sets of articles."""
    return similarity.similar_editors(read_revisions(spark, data_dir))
