"""Tests for physical plan properties that keep queries fast on large datasets."""

import re

import pytest

from revscope.catalog import get_all_queries
from revscope.history.articles import title_history
from revscope.history.editors import editor_sessions
from revscope.history.reverts import detect_reverts
from revscope.plans.ingest import ingest_log
from revscope.plans.validation import write_matches
from revscope.reports import articles, daily
from revscope.session import session_settings
from revscope.sources.tables import read_edits, read_log, read_revisions, read_table
from tests.compare import final_plan

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: final_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "n_scans", "n_shuffles"),
    [
        ("parse_revisions", 1, 0),
        ("log_totals", 1, 2),
        ("detect_reverts", 1, 1),
        ("edit_war_pairs", 1, 1),
        ("editor_sessions", 1, 1),
        ("article_title_history", 1, 1),
        ("article_link_report", 1, 2),
        ("category_activity_rollup", 1, 3),
        ("top_editors_per_category", 1, 4),
    ],
)
def test_scan_and_shuffle_counts(plan_of, name, n_scans, n_shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (n_scans, n_shuffles)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<title:string,editor:string>" in plan_of(
        "edits_per_article"
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*Not\(StringStartsWith\(editor,ip:",
        plan_of("edit_concentration"),
    )


def test_latest_revision_filter_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("article_link_report"))


def test_top_article_edits_uses_take_ordered_and_broadcast_semi_join(spark, small_dir):
    plan = final_plan(articles.top_article_edits(read_edits(spark, small_dir, "title")))
    assert "TakeOrderedAndProject" in plan and re.search(
        "BroadcastHashJoin .* LeftSemi", plan
    )


def test_top_editor_edits_per_day_scans_log_once(spark, small_dir):
    plan = final_plan(
        daily.top_editor_edits_per_day(read_edits(spark, small_dir, "day", "editor"))
    )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def count_input_scans(spark, df, job):
    """Return the number of passes a job makes over its input, including those needed to collect the result."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(df.mapInArrow(count_rows, df.schema)).collect()
    return rows_read.value / df.count()


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("job", [detect_reverts, editor_sessions, title_history])
def test_skewed_history_is_scanned_once_each_to_count_sample_and_process(
    spark, awkward_dir, job
):
    assert count_input_scans(spark, read_revisions(spark, awkward_dir), job) == 3


def test_ingestion_and_validation_scan_input_once(spark, small_dir, tmp_path):
    assert (
        count_input_scans(
            spark,
            read_log(spark, small_dir),
            lambda log: ingest_log(log, str(tmp_path)),
        )
        == 1
    )
    table_names = (
        "article_ranking",
        "saved_article_counts",
        "editor_ranking",
        "saved_editor_counts",
    )
    article_ranking, *other_tables = (
        read_table(spark, small_dir, name) for name in table_names
    )
    assert (
        count_input_scans(
            spark,
            article_ranking,
            lambda df: write_matches(df, *other_tables, str(tmp_path)),
        )
        == 1
    )
