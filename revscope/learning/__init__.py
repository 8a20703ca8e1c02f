"""Prediction, recommendation, clustering and topic models trained on timestamped revisions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Train/test cutoff: models train on events before this date, and later events are held out for testing.
TRAINING_END = "2013-01-01"
SEED = 7


def is_before(timestamp_col: str, cutoff_date: str) -> Column:
    """Return whether ``timestamp_col`` is before the start of ``cutoff_date`` (``yyyy-MM-dd``)."""
    return F.col(timestamp_col) < F.lit(cutoff_date).cast("timestamp_ntz")
