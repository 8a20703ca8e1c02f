"""Tests for merge results and I/O: rows without a key conflict should not be shuffled."""

import random

import pytest

from revscope.operators import sizing
from revscope.plans.merge import log_changes, run_merge
from revscope.session import session_settings
from revscope.sinks.tables import VersionedTable, publish_table
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_history, make_log, make_record
from tests.traffic import bytes_shuffled, rows_scanned


@pytest.mark.usefixtures("as_if_huge")
def test_merge_shuffles_full_rows_only_for_duplicates_and_updates(spark, tmp_path):
    rng = random.Random(1)
    # Use random hex strings as comments so that compression does not hide the shuffle size.
    comments = {rev_id: rng.randbytes(2000).hex() for rev_id in range(1, 601)}
    history = make_history(
        spark, *[{"comment_text": comments[rev_id]} for rev_id in range(1, 301)]
    )
    history = history.union(history.where("revision_id < 4"))
    log = make_log(
        spark,
        *[
            make_record(revision_id=rev_id, COMMENT=comments[rev_id])
            for rev_id in [*range(298, 601), 600]
        ],
    )
    rows = []
    with session_settings(spark, {"spark.revscope.minSiftedBytes": "1000"}):
        n_bytes = bytes_shuffled(
            spark, lambda: rows.extend(run_merge(history, log, str(tmp_path)).collect())
        )
    assert [(row.comment_text, row.status) for row in sorted(rows)] == list(
        zip(comments.values(), ["kept"] * 297 + ["updated"] * 3 + ["inserted"] * 300)
    )
    assert n_bytes < sum(map(len, comments.values())) / 10


def test_merge_scans_ids_once_for_duplicates_changes_and_result(spark, tmp_path):
    history = publish_table(
        make_history(spark, *[{}] * 1000), str(tmp_path / "history")
    )
    log = make_log(spark, make_record(revision_id=1), make_record(revision_id=1001))
    with session_settings(spark, {sizing.MIN_PREFILTER_BYTES: "0"}):
        n_rows = rows_scanned(
            spark, lambda: run_merge(history, log, str(tmp_path)).collect()
        )
    # Expect four scans: history IDs, history rows with duplicates, those without, and the output table.
    assert n_rows < 4.1 * 1000


@pytest.mark.parametrize(
    "max_broadcast_rows", ["1", "1000"], ids=["many_corrections", "few_corrections"]
)
def test_merge_deduplicates_null_and_repeated_ids(spark, tmp_path, max_broadcast_rows):
    ids = [None, None, 1, 2, 2, 3, 4, 4]
    history = make_history(
        spark,
        *[{"revision_id": rev_id, "editor": f"H{n}"} for n, rev_id in enumerate(ids)],
    )
    # The last five records of this synthetic log are malformed.
    records = [
        make_record(revision_id=rev_id, editor=f"L{n}")
        for n, rev_id in enumerate([3, 4, 4, 5, 6, 6, "x", "x"])
    ]
    log = make_log(spark, *records, None, "", "REVISION 1 1")
    with session_settings(spark, {sizing.MAX_BROADCAST_ROWS: max_broadcast_rows}):
        merged = run_merge(history, log, str(tmp_path))
    unchanged = [(None, "H0", "kept"), (1, "H2", "kept"), (2, "H3", "kept")]
    changed = [
        (3, "L0", "updated"),
        (4, "L2", "updated"),
        (5, "L3", "inserted"),
        (6, "L5", "inserted"),
    ]
    columns = ["revision_id", "editor", "status"]
    assert_same_rows(collect_rows(merged.select(columns)), unchanged + changed)
    assert collect_rows(log_changes(history, log).select(columns)) == changed
    assert collect_rows(
        VersionedTable(spark, str(tmp_path / "revisions")).read()
    ) == collect_rows(merged)
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 5


def test_subsequent_merge_updates_rows_missing_from_input_history(spark, tmp_path):
    run_merge(
        make_history(spark, {}, {}, {}),
        make_log(spark, make_record(revision_id=1, editor="Bob")),
        str(tmp_path),
    )
    merged = run_merge(
        make_history(spark),
        make_log(spark, make_record(revision_id=2, editor="Cy")),
        str(tmp_path),
    )
    assert collect_rows(merged.select("revision_id", "editor")) == [
        (1, "Bob"),
        (2, "Cy"),
        (3, "Ann"),
    ]
