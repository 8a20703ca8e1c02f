"""Tests that the export serializes the history in a single pass and shuffles only duplicate rows."""

import random
from datetime import datetime

from revscope.plans.exports import export_history
from revscope.session import session_settings
from revscope.sinks.tables import publish_table
from revscope.sources.log_text import read_records
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_history
from tests.traffic import bytes_shuffled, rows_scanned, task_metrics


def test_shuffles_full_rows_only_for_duplicates(spark, tmp_path):
    rng = random.Random(2)
    # Use random hex digits so that the synthetic comments do not compress.
    comments = [rng.randbytes(2000).hex() for _ in range(300)]
    history = make_history(spark, *[{"comment_text": comment} for comment in comments])
    history, rows = history.union(history.where("revision_id < 4")), []
    shuffle_bytes = bytes_shuffled(
        spark, lambda: rows.extend(export_history(history, str(tmp_path)).collect())
    )
    assert [row.record_text.split("\n")[10] for row in sorted(rows)] == [
        f"COMMENT {text}" for text in comments
    ]
    exported = read_records(spark, str(tmp_path / "dumps" / "year=2012"))
    assert sorted(collect_rows(exported)) == sorted((row.record_text,) for row in rows)
    assert shuffle_bytes < sum(map(len, comments)) / 10


def test_scans_full_history_once_and_quarantine_scans_only_invalid_rows(
    spark, tmp_path
):
    history = make_history(spark, *[{}] * 299, {"title": "Two words"})
    history = publish_table(
        history.union(history.where("revision_id < 4")), str(tmp_path / "history")
    )
    # Expect four scans: history IDs, full history rows, then record texts for the dumps and again for the result.
    assert (
        rows_scanned(spark, lambda: export_history(history, str(tmp_path)).collect())
        < 4.1 * 300
    )


def test_duplicates_of_one_revision_do_not_cause_task_skew(spark, tmp_path):
    history = (
        spark.range(800, numPartitions=8)
        .crossJoin(make_history(spark, {}).hint("broadcast"))
        .drop("id")
    )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        tasks = task_metrics(spark, lambda: export_history(history, str(tmp_path)))
    assert max(task["Input Metrics"]["Records Read"] for task in tasks) == 100


def test_exports_or_quarantines_full_row_with_earliest_year_per_id(spark, tmp_path):
    earlier = datetime(2011, 1, 1)
    # Synthetic bad records: null and conflicting IDs, missing names and a line break in a comment.
    history = make_history(
        spark,
        {"revision_id": None},
        {"revision_id": None, "edited_at": None},
        {"revision_id": 1, "title": ""},
        {"revision_id": 1, "edited_at": earlier},
        {"revision_id": 2},
        {
            "revision_id": 2,
            "edited_at": earlier,
            "comment_text": "a\nb",
            "images": [None, ""],
            "text_size": 7,
        },
        {"revision_id": 3, "editor": None, "text_size": 7},
    )
    records = export_history(history.union(history), str(tmp_path))
    assert_same_rows(
        collect_rows(
            records.selectExpr("revision_id", "year", "record_text IS NOT NULL")
        ),
        [(None, None, True), (1, 2011, True), (2, 2011, False), (3, 2012, False)],
    )
    exported = read_records(spark, str(tmp_path / "dumps" / "year=*"))
    assert collect_rows(exported) == collect_rows(
        records.select("record_text").dropna()
    )
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert (quarantine.dtypes, collect_rows(quarantine)) == (
        history.dtypes,
        collect_rows(history.where("text_size = 7")),
    )


def test_empty_history_overwrites_previous_output(spark, tmp_path):
    export_history(make_history(spark, {}, {"title": ""}), str(tmp_path))
    assert export_history(make_history(spark), str(tmp_path)).isEmpty()
    assert (
        not list(tmp_path.glob("dumps/year=*"))
        and spark.read.parquet(str(tmp_path / "quarantine")).isEmpty()
    )
