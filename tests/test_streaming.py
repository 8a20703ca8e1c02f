"""Tests that streaming output is unaffected by micro-batch boundaries or a mid-batch crash."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from revscope.catalog import collect_queries
from revscope.operators.sizing import TILE_ROWS
from revscope.session import session_settings
from revscope.sinks.tables import VersionedTable
from revscope.sources.tables import table_path
from revscope.statements import statement
from revscope.streaming import activity, editors, patrol, queries
from revscope.streaming.runner import StreamRunner, read_log_stream
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, select
from tests.made_up import (
    NOON,
    generate_edge_case_tables,
    make_df,
    make_record,
    write_file,
)

QUERIES = collect_queries(queries)

# Maps a query name to its side output table and the SQL for that table's expected records.
SIDE_TABLES = {
    "stream_ingest_revisions": (
        "quarantine",
        "SELECT record_id FROM log_records WHERE NOT is_valid",
    ),
    "stream_hourly_activity": (
        "late_edits",
        "SELECT record_id FROM edits WHERE edited_at IS NULL OR received_at > edited_at + INTERVAL 24 HOUR",
    ),
}


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / table_path("data", "revision_log")
    input_dir.mkdir(parents=True)
    return input_dir


def remove_last_commit(job_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", QUERIES)
def test_output_is_unaffected_by_out_of_order_batches_and_crash(
    spark, tmp_path, inbox, name
):
    tables = generate_edge_case_tables(seed=3)
    data_dir = str(inbox.parent)
    output_dir = tmp_path / "out"
    write_file(
        inbox.parent / "topic_terms.parquet", "topic_terms", tables["topic_terms"]
    )
    random.Random(4).shuffle(tables["revision_log"])
    for batch in range(3):
        write_file(
            inbox / f"{batch}.parquet", "revision_log", tables["revision_log"][batch::3]
        )
        result_df = QUERIES[name](spark, data_dir, str(output_dir))
        if batch == 1:
            remove_last_commit(output_dir / name)

    assert_matches_sql(result_df, statement("streaming", name), data_dir)
    if name in SIDE_TABLES:
        table, expected_sql = SIDE_TABLES[name]
        side_output_df = spark.read.parquet(str(output_dir / name / table)).select(
            "record_id"
        )
        assert_same_rows(collect_rows(side_output_df), select(data_dir, expected_sql))


def write_input_batch(input_dir, record_texts):
    first_id = 1000 * len(list(input_dir.iterdir()))
    rows = [
        (first_id + offset, datetime(2014, 1, 1), text)
        for offset, text in enumerate(record_texts)
    ]
    # Write to a staging path, then rename, so a running stream never reads a partial file.
    staging_path = input_dir.parent / "draft.parquet"
    write_file(staging_path, "revision_log", rows)
    staging_path.rename(input_dir / f"{first_id}.parquet")


def run(job, spark, input_dir, output_dir, **options):
    log = read_log_stream(spark, str(input_dir), max_files_per_batch=1)
    return collect_rows(job(log, StreamRunner(spark, str(output_dir)), **options))


def test_late_edit_merges_two_bursts(spark, tmp_path, inbox):
    def make_edits_at(*minutes):
        return [
            make_record(stamp=f"{(NOON + timedelta(minutes=minute)).isoformat()}Z")
            for minute in minutes
        ]

    write_input_batch(inbox, make_edits_at(0, 1, 2, 3, 4, 124, 125, 126, 127, 128))
    assert [
        row[3] for row in run(patrol.article_rushes, spark, inbox, tmp_path / "out")
    ] == [5, 5]
    write_input_batch(inbox, make_edits_at(64))
    merged_burst = ("Alpha", NOON, NOON + timedelta(minutes=128), 11, 0)
    assert run(patrol.article_rushes, spark, inbox, tmp_path / "out") == [merged_burst]


def test_multi_day_burst_is_extended_at_both_ends(spark, tmp_path, inbox):
    for hours in (range(1, 200), [200], [0]):
        write_input_batch(
            inbox,
            [
                make_record(stamp=f"{(NOON + timedelta(hours=hour)).isoformat()}Z")
                for hour in hours
            ],
        )
        actual = run(patrol.article_rushes, spark, inbox, tmp_path / "out")
    assert actual == [("Alpha", NOON, NOON + timedelta(hours=200), 201, 0)]


def test_pairs_for_hot_key_are_distributed_across_tasks(spark):
    edits = spark.range(3000).selectExpr(
        "id AS record_id",
        "if(id < 1000, 'Busy', string(id)) AS title",
        "if(id % 2 = 0, 'ip:192.0.2.1', 'Ann') AS editor",
        "id % 2 AS second",
    )
    with session_settings(
        spark, {TILE_ROWS: "50", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        pairs = patrol.followup_pairs(edits, edits.limit(0), max_seconds=600)
        partition_sizes = [
            row["count"]
            for row in pairs.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 500 * 500
        and max(partition_sizes) < 2 * sum(partition_sizes) / 4
    )


def test_topic_windows_resume_after_term_list_grows(spark, tmp_path, inbox):
    for n_runs, n_terms in enumerate((1, 300, 1), start=1):
        write_input_batch(inbox, [make_record(CATEGORY="Geopolitics")])
        terms = make_df(
            spark,
            "topic_terms",
            [("politics", "politic"), ("politics", "Geo")] * n_terms,
        )
        actual = run(
            activity.topic_windows, spark, inbox, tmp_path / "out", topic_terms=terms
        )
        assert [row[2] for row in actual] == [n_runs] * 7
    assert not list(tmp_path.glob("out/checkpoints/*/state"))


def test_leaderboard_ranks_by_total_across_batches(spark, tmp_path, inbox):
    for batch_leader in "ABC":
        write_input_batch(
            inbox,
            [make_record(batch_leader, "ip:192.0.2.1")] * 3
            + [make_record("Steady", "ip:192.0.2.1")] * 2,
        )
    assert run(editors.leaderboards, spark, inbox, tmp_path / "out", k=1) == [
        ("article", 1, "Steady", 6)
    ]


def test_running_stream_processes_new_files(spark, tmp_path, inbox):
    def wait_for_total(n_edits):
        for _ in range(240):
            table = VersionedTable(spark, str(tmp_path / "out" / "days"))
            if table.exists and [row.n_edits for row in table.read().collect()] == [
                n_edits
            ]:
                return
            time.sleep(0.5)
        pytest.fail(f"the table never showed {n_edits} edits")

    runner = StreamRunner(spark, str(tmp_path / "out"), every="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            activity.daily_edits, read_log_stream(spark, str(inbox)), runner
        )
        try:
            for total in (1, 2):
                write_input_batch(inbox, [make_record()])
                wait_for_total(total)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().first().n_edits == 2


@pytest.mark.parametrize("name", QUERIES)
def test_result_is_empty_without_input_files(spark, tmp_path, inbox, name):
    write_file(inbox.parent / "topic_terms.parquet", "topic_terms", [])
    assert QUERIES[name](spark, str(inbox.parent), str(tmp_path / "out")).isEmpty()
