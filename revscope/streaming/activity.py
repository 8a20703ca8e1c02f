"""Streaming time-based counts, with one row of state per day, hour or window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.times import MAX_DELAY, hour_of, is_late
from revscope.operators.edits import matches_topic, parse_edits
from revscope.operators.topics import with_topics
from revscope.streaming.runner import StreamRunner


def daily_edits(log: DataFrame, runner: StreamRunner) -> DataFrame:
    """Maintain daily total, registered and political edit counts in ``days``.

    Late-arriving edits update the row for their event date.
    """
    daily_counts = (
        parse_edits(log, "day", "is_anonymous", "category_line")
        .groupBy("day")
        .agg(
            F.count("*").alias("n_edits"),
            F.count_if(~F.col("is_anonymous")).alias("n_registered"),
            F.count_if(matches_topic()).alias("n_political"),
            (F.count_if("is_anonymous") / F.count("*")).alias("share_anonymous"),
        )
    )
    read_result = runner.upsert("days", daily_counts, ["day"])
    runner.run()
    return read_result()


def hourly_activity(
    log: DataFrame, runner: StreamRunner, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Maintain hourly counts of on-time edits in ``hours`` and append all other edits to ``late_edits``.

    Lateness depends only on a record's event and ingestion times, so it is deterministic on replay.
    """
    edits = parse_edits(log, *log.columns, "edited_at", "is_anonymous", "is_minor")
    is_on_time = F.col("edited_at").isNotNull() & ~is_late(max_delay)
    hourly_counts = (
        edits.where(is_on_time)
        .groupBy(hour_of().alias("hour_start"))
        .agg(
            F.count("*").alias("n_edits"),
            F.count_if("is_anonymous").alias("n_anonymous"),
            F.count_if("is_minor").alias("n_minor"),
        )
    )
    read_result = runner.upsert("hours", hourly_counts, ["hour_start"])
    runner.append(
        "late_edits", edits.where(~is_on_time).select(*log.columns, "edited_at")
    )
    runner.run()
    return read_result()


def topic_windows(
    log: DataFrame, runner: StreamRunner, topic_terms: DataFrame, days: int = 7
) -> DataFrame:
    """Maintain per-topic edit counts in ``windows``, over windows of ``days`` days that slide by one day.

    Topics are matched per micro-batch and the counts are added to the table. The streaming query itself
    is stateless, so it can resume from its checkpoint even if ``topic_terms`` changes.
    """
    keys = ["topic", "window_start"]
    table = runner.table("windows", "topic string, window_start date, n_edits bigint")

    def upsert_batch(edits: DataFrame, batch_id: int) -> None:
        topic_edits = with_topics(
            edits, topic_terms, text="category_line", row_id="record_id"
        )
        daily_counts = topic_edits.groupBy("topic", "day").count()
        start_day = F.date_sub("day", "n_days_in").alias("window_start")
        exploded = daily_counts.withColumn(
            "n_days_in", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        counts = (
            exploded.groupBy("topic", start_day)
            .agg(F.sum("count").alias("n_new"))
            .join(table.read(), keys, "left")
        )
        table.upsert(
            counts.selectExpr(*keys, "n_new + zeroifnull(n_edits) AS n_edits"),
            keys,
            batch_id,
        )

    dated_edits = parse_edits(log, "record_id", "day", "category_line").where(
        F.col("day").isNotNull()
    )
    runner.add_batches("windows", dated_edits, table, upsert_batch)
    runner.run()
    return table.read()
