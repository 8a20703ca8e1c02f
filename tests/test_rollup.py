"""Tests for the category rollup: per-task aggregation state and handling of duplicate, null and empty values."""

from datetime import datetime

from revscope.history.categories import activity_rollup
from revscope.session import session_settings
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_history
from tests.traffic import task_metrics


def test_partial_aggregation_stores_each_name_once_per_category(spark):
    history = make_history(
        spark,
        *[
            {"editor": f"E{n}", "title": f"T{n}", "categories": ["A", "B"]}
            for n in range(100)
        ],
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        tasks = task_metrics(spark, activity_rollup(history).collect)
    # A task writes one shuffle record per group: 200 editor and title names each for A, B and the all-categories total.
    assert (
        max(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        == 600
    )


def test_duplicates_nulls_and_empty_names_are_counted_once_or_excluded(spark):
    history = make_history(
        spark,
        {"categories": ["A", "A", None, "", "B"]},
        {"categories": ["A"], "edited_at": datetime(2013, 1, 1)},
        {"categories": ["A"], "editor": None, "title": None},
        {"categories": ["B"], "editor": "Alpha", "title": "", "revision_id": None},
        {"categories": ["C"], "edited_at": None},
        *[
            {"categories": categories, "editor": "Bob"}
            for categories in (None, [], ["", None])
        ],
    )
    expected = [
        ("category_year", "A", 2012, 2, 2, 2),
        ("category_year", "A", 2013, 1, 1, 1),
        ("category_year", "B", 2012, 2, 2, 2),
        ("category", "A", None, 3, 2, 2),
        ("category", "B", None, 2, 2, 2),
        ("year", None, 2012, 3, 3, 3),
        ("year", None, 2013, 1, 1, 1),
        ("total", None, None, 4, 3, 3),
    ]
    assert_same_rows(collect_rows(activity_rollup(history.union(history))), expected)
