"""Streaming jobs for patrollers: edit bursts on an article and follow-ups to anonymous edits.

A late-arriving edit can match any past edit, so stateful operators would need every edit in the state store.
These jobs maintain time-ordered tables instead, and each micro-batch reads only the dates it affects.
"""

import operator
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from revscope.functions.times import day_of, epoch_seconds, hour_of, interval
from revscope.operators.edits import anonymous_edits, parse_edits, registered_edits
from revscope.operators.joins import tiled_join
from revscope.streaming.runner import StreamRunner
from revscope.workspace import cached

BURST_GAP = timedelta(hours=1)

_SESSION_KEY = ["first_day", "title", "started_at"]
_SESSIONS_SCHEMA = """
    first_day date, last_day date, title string, started_at timestamp_ntz, ended_at timestamp_ntz,
    n_edits bigint, n_anonymous bigint
"""
_FOLLOWUPS_SCHEMA = """
    anonymous_record_id bigint, followup_record_id bigint, title string, followup_editor string, seconds_later bigint
"""

# Maximum number of date ranges used to cover a batch, which keeps the scan predicate small.
_MAX_SPANS = 32


def article_rushes(
    log: DataFrame, runner: StreamRunner, min_edits: int = 5
) -> DataFrame:
    """Return sessions of at least ``min_edits`` edits to a title with no gap longer than an hour.

    The ``runs`` table stores all sessions, regardless of size. Each batch is pre-aggregated by title and
    clock hour, since edits within an hour always share a session, and then merged with adjacent stored
    sessions. A session that is merged into another remains as a tombstone row with zero edits.
    """
    sessions_table = runner.table("runs", _SESSIONS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _aggregate_sessions(batch_df.groupBy("title", hour_of()))
        ) as hourly:
            stored = sessions_table.read(
                _date_range_filter(
                    hourly.select("first_day"), "first_day", "last_day", margin=1
                )
            )
            candidates = stored.join(
                hourly.select("title").distinct(), "title", "left_semi"
            )
            sessions_table.upsert(
                _merge_sessions(hourly, candidates)
                .select(stored.columns)
                .sort(_SESSION_KEY),
                _SESSION_KEY,
                batch_id,
            )

    timestamped_edits = parse_edits(log, "title", "edited_at", "is_anonymous").where(
        F.col("edited_at").isNotNull()
    )
    single_edit_sessions = timestamped_edits.selectExpr(
        "*",
        "edited_at AS started_at",
        "edited_at AS ended_at",
        "1 AS n_edits",
        "int(is_anonymous) AS n_anonymous",
    )
    runner.add_batches("rushes", single_edit_sessions, sessions_table, process_batch)
    runner.run()
    return (
        sessions_table.read()
        .where(F.col("n_edits") >= max(min_edits, 1))
        .drop("first_day", "last_day")
    )


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    sessions = grouped.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_edits").alias("n_edits"),
        F.sum("n_anonymous").alias("n_anonymous"),
    )
    date_cols = day_of("started_at").alias("first_day"), day_of("ended_at").alias(
        "last_day"
    )
    return sessions.select(
        *date_cols, "title", "started_at", "ended_at", "n_edits", "n_anonymous"
    )


def _merge_sessions(hourly: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge hourly aggregates with stored sessions, returning new or extended sessions and zero-edit tombstones.

    Each title has at most two input rows per clock hour, regardless of its edit count.
    """
    combined = hourly.withColumn("is_new", F.lit(True)).unionByName(
        stored.where("n_edits > 0"), allowMissingColumns=True
    )
    title_window = Window.partitionBy("title").orderBy("started_at", "is_new")
    max_previous_end = F.max("ended_at").over(
        title_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("title", "run")
    affected = (
        combined.withColumn(
            "after_pause", F.col("started_at") > max_previous_end + interval(BURST_GAP)
        )
        .withColumn("run", F.count_if("after_pause").over(title_window))
        .withColumns(
            {
                "has_grown": F.bool_or("is_new").over(session_window),
                "start": F.min("started_at").over(session_window),
            }
        )
        .where("has_grown")
    )
    merged = _aggregate_sessions(affected.groupBy("title", "run"))
    superseded = affected.where("is_new IS NULL AND started_at > start")
    return merged.union(
        superseded.withColumns({"n_edits": F.lit(0), "n_anonymous": F.lit(0)}).select(
            merged.columns
        )
    )


def anonymous_followups(
    log: DataFrame, runner: StreamRunner, max_seconds: int = 600
) -> DataFrame:
    """Pair anonymous edits with registered edits made soon after on the same title, and upsert into ``followups``.

    The ``edits`` table stores only the columns the join needs. Each batch is joined to itself and to stored
    edits from nearby dates, on title and a time bucket of ``max_seconds``. Skewed buckets are split into tiles.
    """
    timestamped_edits = parse_edits(
        log, "record_id", "title", "editor", "edited_at"
    ).where(F.col("edited_at").isNotNull())
    projected = timestamped_edits.select(
        day_of().alias("day"),
        "record_id",
        "title",
        "editor",
        epoch_seconds().alias("second"),
    )
    edits_table = runner.table("edits", projected.schema)
    followups_table = runner.table("followups", _FOLLOWUPS_SCHEMA)
    margin = timedelta(seconds=max_seconds).days + 1

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_id > followups_table.last_stream_batch:
                stored_edits = edits_table.read(
                    _date_range_filter(batch_df.select("day"), "day", "day", margin)
                )
                pairs = followup_pairs(batch_df, stored_edits, max_seconds)
                followups_table.upsert(
                    pairs, ["anonymous_record_id", "followup_record_id"], batch_id
                )
            edits_table.upsert(
                batch_df.sortWithinPartitions("day"), ["day", "record_id"], batch_id
            )

    runner.add_batches("followups", projected, edits_table, process_batch)
    runner.run()
    return followups_table.read()


def followup_pairs(
    new_edits: DataFrame, stored_edits: DataFrame, max_seconds: int
) -> DataFrame:
    """Return follow-up pairs of ``(record_id, title, editor, second)`` edits where at least one edit is new.

    Each anonymous edit is replicated to its own time bucket and the next, so it joins only edits close in time.
    """
    edits = new_edits.withColumn("is_new", F.lit(True)).unionByName(
        stored_edits.withColumn("is_new", F.lit(False))
    )
    current_bucket, next_bucket = (
        F.struct(
            "title", (F.floor(F.col("second") / max_seconds) + offset).alias("number")
        )
        for offset in (0, 1)
    )
    anonymous = (
        anonymous_edits(edits)
        .withColumn("slot", F.explode(F.array(current_bucket, next_bucket)))
        .drop("title", "editor")
    )
    registered = (
        registered_edits(edits).withColumn("slot", current_bucket).drop("title")
    )
    return (
        tiled_join(anonymous, registered, "slot")
        .where("a.is_new OR b.is_new")
        .selectExpr(
            "a.record_id AS anonymous_record_id",
            "b.record_id AS followup_record_id",
            "slot.title",
            "b.editor AS followup_editor",
            "b.second - a.second AS seconds_later",
        )
        .where(F.col("seconds_later").between(1, max_seconds))
    )


def _date_range_filter(
    dates_df: DataFrame, start_col: str, end_col: str, margin: int
) -> Column:
    """Build a predicate matching at least the rows whose date range is within ``margin`` days of any given date.

    The distinct dates are collected to the driver (bounded by the calendar) and split into ranges at the largest gaps.
    """
    epoch_days = sorted(
        day for (day,) in dates_df.select(F.unix_date(dates_df[0])).distinct().collect()
    )
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(epoch_days)
        if next_day - prev_day > 2 * margin + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SPANS - 1]
    bounds = [
        F.date_from_unix_date(F.lit(day))
        for day in sorted([*epoch_days[:1], *sum(largest_gaps, ()), *epoch_days[-1:]])
    ]
    predicates = [
        (F.col(end_col) >= F.date_sub(start, margin))
        & (F.col(start_col) <= F.date_add(end, margin))
        for start, end in zip(bounds[::2], bounds[1::2])
    ]
    return reduce(operator.or_, predicates, F.lit(False))
