"""Feature engineering and scoring helpers shared by the prediction models."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into a ``features`` array of doubles, replacing nulls with 0."""
    return F.array(
        *[F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    ).alias("features")


def smoothed_share(condition: Column) -> Column:
    """Aggregate the share of rows matching ``condition``, Laplace-smoothed towards 0.5 for small groups."""
    return (F.count_if(condition) + 1) / (F.count("*") + 2)


def has_comment() -> Column:
    """Return whether a revision has a non-empty comment."""
    return (F.coalesce("comment_text", F.lit("")) != "").alias("has_comment")


def with_probability(
    df: DataFrame, output_col: str, train_df: DataFrame, label_col: str
) -> DataFrame:
    """Add the probability that ``label_col`` is true, using logistic regression on the ``features`` array.

    If ``train_df`` does not contain both classes, no model is fitted and every row gets the
    smoothed positive rate of the training set.
    """
    n_positive, n_rows = train_df.agg(F.count_if(label_col), F.count("*")).first()
    if n_positive in (0, n_rows):
        return df.withColumn(output_col, F.lit((n_positive + 1) / (n_rows + 2)))
    vector = array_to_vector(F.col("features"))
    examples = train_df.select(
        vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.002, tol=1e-4).fit(examples)
    scored = model.transform(df.withColumn("features", vector))
    return scored.select(
        *df.drop("features").columns,
        vector_to_array("probability")[1].alias(output_col)
    )
