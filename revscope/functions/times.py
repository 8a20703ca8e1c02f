"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time zone and
shift timestamps around DST transitions. These expressions are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DELAY = timedelta(hours=24)


def day_of(time_col: str = "edited_at") -> Column:
    """Return the date of a timestamp column."""
    return F.col(time_col).cast("date")


def month_of(time_col: str = "edited_at") -> Column:
    """Truncate a timestamp or date column to the first day of the month."""
    return F.trunc(day_of(time_col), "month")


def year_of(time_col: str = "edited_at") -> Column:
    """Return the calendar year of a timestamp column."""
    return F.year(day_of(time_col))


def hour_of(time_col: str = "edited_at") -> Column:
    """Truncate a timestamp column to the hour."""
    return day_of(time_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time_col)
    )


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds elapsed from ``start_col`` to ``end_col``."""
    return (F.col(end_col) - F.col(start_col)).cast("long")


def epoch_seconds(time_col: str = "edited_at") -> Column:
    """Convert a timestamp column to whole seconds since the Unix epoch."""
    return (F.col(time_col) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "long"
    )


def is_late(max_delay: timedelta = MAX_DELAY) -> Column:
    """Return whether ``received_at`` is more than ``max_delay`` after ``edited_at``."""
    return F.col("received_at") > F.col("edited_at") + interval(max_delay)
