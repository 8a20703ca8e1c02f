"""Account segmentation by editing activity, using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.learning import SEED
from revscope.operators.edits import registered_edits
from revscope.operators.revisions import (
    category_pairs,
    timestamped_revisions,
    filter_timestamped,
)
from revscope.reports.categories import categories_per_editor
from revscope.session import run_concurrently
from revscope.workspace import checkpoint

_COUNT_COLUMNS = ("n_edits", "n_articles", "n_categories")
_N_INITIALIZATIONS = 3


def build_activity_features(revisions: DataFrame) -> DataFrame:
    """Compute each account's edit count, distinct title and category counts, and share of minor edits."""
    edits = registered_edits(filter_timestamped(revisions))
    activity = (
        timestamped_revisions(edits, "editor", "title", "is_minor")
        .groupBy("editor")
        .agg(
            F.count("*").alias("n_edits"),
            F.count_distinct("title").alias("n_articles"),
            (F.count_if("is_minor") / F.count("*")).alias("minor_share"),
        )
    )
    category_counts = categories_per_editor(category_pairs(edits, "editor"))
    return (
        activity.join(category_counts, "editor", "left")
        .fillna(0)
        .select("editor", *_COUNT_COLUMNS, "minor_share")
    )


def cluster_editors(revisions: DataFrame, k: int = 5) -> DataFrame:
    """Return ``build_activity_features`` with a ``cluster`` from 0 to ``k - 1``, in ascending order of edits.

    Counts are log-transformed and all four features standardized so that a few bots do not dominate.
    k-means can converge to a poor local optimum, so the best of several initializations is used.
    """
    activity = checkpoint(build_activity_features(revisions))
    if len(activity.drop("editor").distinct().take(2)) < 2:
        return activity.withColumn("cluster", F.lit(0))
    assembled = activity.withColumn(
        "measures",
        array_to_vector(F.array(*map(F.log1p, _COUNT_COLUMNS), "minor_share")),
    )
    scaler = StandardScaler(
        inputCol="measures", outputCol="features", withMean=True
    ).fit(assembled)
    # Most accounts share a few feature vectors, so fit on deduplicated points weighted by count.
    points = checkpoint(scaler.transform(assembled.groupBy("measures").count()))
    estimators = [
        KMeans(k=k, seed=SEED + i, weightCol="count", maxIter=50, tol=1e-2)
        for i in range(_N_INITIALIZATIONS)
    ]
    models = run_concurrently(
        revisions.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    assigned = best_model.transform(scaler.transform(assembled))
    return assigned.select(
        *activity.columns, F.get(F.lit(cluster_ids), "prediction").alias("cluster")
    )
