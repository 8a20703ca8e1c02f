"""Tests for table ingestion and maintenance jobs: side outputs, idempotency and failure recovery."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from revscope import filesystem
from revscope.operators.edits import parse_edits
from revscope.plans import (
    audit,
    backfill,
    exports,
    extracts,
    incremental,
    ingest,
    merge,
)
from revscope.sinks.tables import COMPACTION_THRESHOLD, VersionedTable
from revscope.sources.log_text import read_records
from revscope.sources.tables import read_log, read_revisions, read_table
from revscope.statements import statement
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, select
from tests.made_up import make_df, make_history, make_log, make_record


def read_stored_rows(spark, path, *columns):
    return collect_rows(spark.read.parquet(str(path)).select(*columns))


def fail_after_commits(monkeypatch, n_commits):
    """Allow `n_commits` commits, then fail the job between its next write and commit."""
    original_publish = filesystem.publish_text
    allowed_commits = iter(range(n_commits))

    def publish_or_fail(*args):
        if next(allowed_commits, None) is None:
            raise InterruptedError
        original_publish(*args)

    monkeypatch.setattr(filesystem, "publish_text", publish_or_fail)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).where(F.assert_true(F.col("id") < 8).isNull()))
    assert collect_rows(VersionedTable(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_upserts_replace_all_rows_per_key_and_are_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    expected = {}
    for step in range(2 * COMPACTION_THRESHOLD):
        key = [None, "a", "b"][step % 3] if step else "untouched"
        expected[key] = [(key, step), (key, -step)][: 1 + step % 2]
        table.upsert(make_df(spark, "key string, value int", expected[key]), ["key"])
    assert_same_rows(
        collect_rows(VersionedTable(spark, str(tmp_path)).read()),
        sum(expected.values(), []),
    )
    assert len(list(tmp_path.glob("rows-*"))) == 2


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(
        spark.range(100_000).selectExpr("id", "xxhash64(id) AS value")
    )
    (base_dir,) = tmp_path.glob("rows-*")
    for run in range(20):
        table = VersionedTable(spark, str(tmp_path))
        table.upsert(
            spark.range(run, run + 5, numPartitions=1).selectExpr(
                "id", f"{run}L AS value"
            ),
            ["id"],
        )
        assert (
            len(list(tmp_path.glob("rows-*"))) - len(table.unused_folders())
            <= COMPACTION_THRESHOLD + 1
        )
    assert any(base_dir.name in path for path in table.read().inputFiles())
    assert table.read().count() == 100_000
    assert dict(table.read(F.col("id") < 24).collect()) == {
        row_id: min(row_id, 19) for row_id in range(24)
    }


def test_table_retains_files_from_previous_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    (previous_dir,) = tmp_path.glob("rows-*")
    table = VersionedTable(spark, str(tmp_path))
    for size in (2, 3, 4):
        table.replace(spark.range(size))
    assert previous_dir.exists() and any(
        folder.endswith(previous_dir.name) for folder in table.unused_folders()
    )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = VersionedTable(spark, str(tmp_path))
    second_writer = VersionedTable(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


def test_ingest_splits_log_into_loaded_and_quarantined_records(
    spark, awkward_dir, tmp_path
):
    ingest.ingest_log(make_log(spark, make_record(), None), str(tmp_path))
    ingest.ingest_log(read_log(spark, awkward_dir), str(tmp_path))
    invalid = select(
        awkward_dir, "SELECT record_id, record_text FROM log_records WHERE NOT is_valid"
    )
    assert_same_rows(
        read_stored_rows(
            spark, tmp_path / ingest.QUARANTINED, "record_id", "record_text"
        ),
        invalid,
    )
    valid = select(awkward_dir, "SELECT record_id FROM edits")
    assert_same_rows(
        read_stored_rows(spark, tmp_path / ingest.LOADED, "record_id"), valid
    )


def test_ingest_dumps_loads_valid_and_quarantines_malformed_records(spark, tmp_path):
    (tmp_path / "dumps").mkdir()
    # Synthetic dump with CRLF line endings, extra blank lines and a truncated final record.
    text = f"\n{make_record(CATEGORY='A B')}\n\n\n{make_record('Beta')}\n\nREVISION 1 2"
    (tmp_path / "dumps" / "one.txt").write_bytes(text.replace("\n", "\r\n").encode())
    loaded_df = ingest.ingest_dumps(spark, str(tmp_path / "dumps"), str(tmp_path))
    assert collect_rows(
        loaded_df.select("file_name", "title", "editor_id", "categories")
    ) == [
        ("one.txt", "Alpha", "7", ["A", "B"]),
        ("one.txt", "Beta", "7", []),
    ]
    assert read_stored_rows(
        spark, tmp_path / ingest.QUARANTINED, "file_name", "record_text"
    ) == [("one.txt", "REVISION 1 2")]


def test_every_ranking_line_is_loaded_or_quarantined(spark, awkward_dir, tmp_path):
    lines_by_kind = {
        kind: read_table(spark, awkward_dir, f"{kind}_ranking")
        for kind in ("article", "editor")
    }
    ingest.load_rankings(*lines_by_kind.values(), str(tmp_path))
    kinds = read_stored_rows(spark, tmp_path / "rankings", "kind") + read_stored_rows(
        spark, tmp_path / "quarantine", "kind"
    )
    assert sorted(kinds) == [
        (kind,) for kind, df in lines_by_kind.items() for _ in range(df.count())
    ]


def test_audit_reports_first_finding_per_record(spark, tmp_path):
    # Synthetic records, keyed by the audit finding each should produce.
    records_by_finding = {
        "ok": make_record(),
        "no_text": None,
        "short_header": "REVISION 1",
        "repeat": make_record(),
        "bad_id": make_record(revision_id="x", stamp="junk"),
        "bad_time": make_record(stamp="junk") + "\n",
        "wrong_length": make_record() + "\n",
        "wrong_tag": make_record().replace("IMAGE", "IMAGES"),
        "late": make_record(stamp="2013-12-31T10:59:59Z"),
    }
    audit.audit_log(
        make_log(
            spark,
            *records_by_finding.values(),
            make_record(stamp="2013-12-31T11:00:00Z"),
        ),
        str(tmp_path),
    )
    expected = [
        (record_id, finding, *((1, None) if finding == "repeat" else (None, text)))
        for record_id, (finding, text) in enumerate(records_by_finding.items(), start=1)
    ]
    assert (
        read_stored_rows(
            spark,
            tmp_path / "findings",
            "record_id",
            "finding",
            "repeat_of",
            "record_text",
        )
        == expected[1:]
    )


def test_merge_is_idempotent(spark, awkward_dir, tmp_path):
    revisions = read_revisions(spark, awkward_dir)
    log = read_log(spark, awkward_dir)
    merged_df = merge.run_merge(revisions, log, str(tmp_path))
    remerged_df = merge.run_merge(merged_df, log, str(tmp_path))
    assert remerged_df.drop("status").dtypes == revisions.dtypes
    assert collect_rows(remerged_df.drop("status")) == collect_rows(
        merged_df.drop("status")
    )
    quarantine_sql = "SELECT record_id FROM revision_log EXCEPT SELECT record_id FROM edits WHERE revision_id IS NOT NULL"
    assert_same_rows(
        read_stored_rows(spark, tmp_path / "quarantine", "record_id"),
        select(awkward_dir, quarantine_sql),
    )


def test_subsequent_merge_writes_only_changed_rows(spark, small_dir, tmp_path):
    merged_df = merge.run_merge(
        read_revisions(spark, small_dir), make_log(spark), str(tmp_path)
    )
    existing_dirs = set(tmp_path.glob("revisions/rows-*"))
    merge.run_merge(
        merged_df, make_log(spark, make_record(revision_id=10**15)), str(tmp_path)
    )
    (delta_dir,) = set(tmp_path.glob("revisions/rows-*")) - existing_dirs
    assert read_stored_rows(spark, delta_dir, "revision_id", "status") == [
        (10**15, "inserted")
    ]


def test_interrupted_merge_preserves_table_and_succeeds_on_retry(
    spark, tmp_path, monkeypatch
):
    original_df = merge.run_merge(
        make_history(spark, {"editor": "Ann"}), make_log(spark), str(tmp_path)
    )
    correction = make_log(spark, make_record(editor="Bob"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_commits(patch, 0)
        merge.run_merge(original_df, correction, str(tmp_path))
    assert (
        VersionedTable(spark, str(tmp_path / "revisions")).read().first().editor
        == "Ann"
    )
    assert collect_rows(
        merge.run_merge(original_df, correction, str(tmp_path)).select(
            "editor", "status"
        )
    ) == [("Bob", "updated")]


def test_running_totals_resume_after_failure_and_skip_committed_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    log = read_log(spark, awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_commits(patch, 2)
        incremental.update_edit_totals(log, str(tmp_path))
    assert VersionedTable(spark, str(tmp_path)).finished_batches == [
        "1969-10-01",
        "1970-01-01",
    ]
    for _ in range(2):
        totals = incremental.update_edit_totals(log, str(tmp_path))
        assert_matches_sql(
            totals, statement("plans", "incremental_edit_counts"), awkward_dir
        )


def test_running_totals_include_late_arriving_batch(spark, tmp_path):
    for received_at in (
        datetime(2015, 1, 1),
        datetime(2014, 1, 1),
        datetime(2015, 3, 31),
    ):
        totals = incremental.update_edit_totals(
            make_log(spark, make_record(), received_at=received_at), str(tmp_path)
        )
    assert collect_rows(totals.select("name", "n_edits", "n_batches")) == [
        ("Alpha", 3, 2),
        ("Ann", 3, 2),
    ]


@pytest.mark.parametrize(
    "second_run",
    ["true", "received_at >= '2014-08-15'"],
    ids=["whole_log", "only_the_rest"],
)
def test_log_split_mid_quarter_matches_single_run_totals(
    spark, small_dir, tmp_path, second_run
):
    log = read_log(spark, small_dir)
    for predicate in (
        "received_at < '2014-08-01'",
        "received_at < '2014-08-15'",
        second_run,
    ):
        totals = incremental.update_edit_totals(log.where(predicate), str(tmp_path))
    assert_matches_sql(totals, statement("plans", "incremental_edit_counts"), small_dir)


def test_backfill_preserves_unaffected_days_and_is_idempotent(
    spark, small_dir, tmp_path
):
    revisions = read_revisions(spark, small_dir)
    log = read_log(spark, small_dir)
    table = VersionedTable(spark, str(tmp_path))
    table.replace(backfill.daily_counts(revisions))
    expected = {row[0]: row for row in collect_rows(table.read())}
    changes = backfill.backfill(table, revisions, log).select(
        "day", "edits_after", "editors_after"
    )
    expected |= {row[0]: row for row in collect_rows(changes)}
    assert_same_rows(collect_rows(table.read()), list(expected.values()))
    backfill.backfill(table, revisions, log)
    assert_same_rows(collect_rows(table.read()), list(expected.values()))


def test_extracts_are_readable_as_logs_and_overwrite_previous_output(spark, tmp_path):
    political_records = {
        "anonymous": make_record(editor="ip:192.0.2.1", CATEGORY="Geopolitics"),
        "registered": make_record(CATEGORY="politic"),
    }
    extracts.extract_topic(
        make_log(spark, *political_records.values(), make_record(COMMENT="politic")),
        str(tmp_path),
    )
    for kind, text in political_records.items():
        assert collect_rows(
            read_records(spark, str(tmp_path / "logs" / f"editor_kind={kind}"))
        ) == [(text,)]
    (tmp_path / "notes.txt").touch()
    extracts.extract_topic(
        make_log(spark, political_records["registered"]), str(tmp_path)
    )
    assert not (tmp_path / "logs" / "editor_kind=anonymous").exists()
    assert (tmp_path / "notes.txt").exists()


def test_exported_dumps_are_partitioned_by_year_and_overwrite_previous_output(
    spark, tmp_path
):
    exports.export_history(
        make_history(spark, {"edited_at": datetime(2001, 1, 1)}), str(tmp_path)
    )
    history = make_history(
        spark,
        {"categories": ["A", None, "", "A"]},
        {"edited_at": None},
        {"title": "Two words"},
    )
    exports.export_history(history.union(history), str(tmp_path))
    rows_by_partition = {
        folder.name: collect_rows(
            parse_edits(
                read_records(spark, str(folder)),
                "revision_id",
                "edited_at",
                "categories",
            )
        )
        for folder in tmp_path.glob("dumps/year=*")
    }
    assert rows_by_partition == {
        "year=2012": [(1, datetime(2012, 6, 1, 12, 1), ["A", "A"])],
        "year=undated": [(2, None, [])],
    }
    assert read_stored_rows(spark, tmp_path / "quarantine", "revision_id", "title") == [
        (3, "Two words")
    ]
