"""Daily edit count forecasting for registered editors."""

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.times import day_of
from revscope.history.trends import fill_missing_days
from revscope.learning.scoring import feature_array
from revscope.operators.edits import registered_edits
from revscope.operators.revisions import revision_counts
from revscope.workspace import checkpoint

HALF_LIFE_DAYS = 90


def forecast_daily_edits(revisions: DataFrame, horizon: int = 28) -> DataFrame:
    """Hold out the last ``horizon`` days and return their actual count, ``baseline`` and ``forecast``.

    The seasonal naive baseline repeats the last training week. The forecast is a recency-weighted
    regression on trend and weekday, fitted to square-root counts to limit the effect of spikes.
    Returns no rows if the series is shorter than twice the horizon.
    """
    series = checkpoint(
        fill_missing_days(
            revision_counts(registered_edits(revisions), day_of().alias("day"))
        )
    )
    n_days, last_day = series.agg(F.count("*"), F.max("day")).first()
    if n_days < 2 * horizon:
        return series.withColumns(
            {"baseline": F.col("n_edits"), "forecast": F.lit(0.0)}
        ).where(F.lit(False))

    days_ahead = F.datediff("day", F.lit(last_day - timedelta(days=horizon)))
    weekday = F.weekday("day")
    observed_count = F.when(days_ahead <= 0, F.col("n_edits"))
    df = series.withColumns(
        {
            "baseline": F.last(observed_count, ignorenulls=True).over(
                Window.partitionBy(weekday).orderBy("day")
            ),
            "features": array_to_vector(
                feature_array(
                    [days_ahead / 365, *(weekday == day for day in range(1, 7))]
                )
            ),
            "label": F.sqrt(observed_count),
            "weight": F.pow(2.0, days_ahead / HALF_LIFE_DAYS),
        }
    )
    model = LinearRegression(weightCol="weight", solver="normal").fit(
        df.where(days_ahead <= 0)
    )
    forecast = F.pow(F.greatest("prediction", F.lit(0.0)), 2)
    return model.transform(df.where(days_ahead > 0)).select(
        "day", "n_edits", "baseline", forecast.alias("forecast")
    )
