"""Query entry points that run the models against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from revscope.learning import forecast, predictions, segments, suggestions
from revscope.sources.tables import read_revisions, read_table


def recommend_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten articles per account, based on the categories it edited in before 2013."""
    return suggestions.recommend_articles(read_revisions(spark, data_dir))


def suggest_article_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three missing categories per article, based on category co-occurrence before 2013."""
    return suggestions.suggest_categories(read_revisions(spark, data_dir))


def classify_bot_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's bot probability, training on labels reviewed before 2015."""
    return predictions.predict_bot_scores(
        read_revisions(spark, data_dir), read_table(spark, data_dir, "editor_labels")
    )


def predict_reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each edit since 2013 is reverted by the next, training on earlier edits."""
    return predictions.predict_revert_risk(read_revisions(spark, data_dir))


def predict_newcomer_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each account first seen in 2013 or later returns after its first week."""
    return predictions.predict_newcomer_retention(read_revisions(spark, data_dir))


def cluster_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by edit volume, breadth and share of minor edits."""
    return segments.cluster_editors(read_revisions(spark, data_dir))


def forecast_daily_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily counts for the last four weeks of registered edits."""
    return forecast.forecast_daily_edits(read_revisions(spark, data_dir))
