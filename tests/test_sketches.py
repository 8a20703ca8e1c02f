"""Tests that approximate results are within their error bounds of exact results computed in DuckDB."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from revscope.sketches import distributions, queries
from tests.compare import collect_rows, select


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_audiences(actual, expected):
    """Assert that edit counts match exactly and distinct editor counts are within tolerance.

    Each row holds two grouping keys, an edit count and a distinct editor count.
    """
    estimates, exact_counts = (
        {row[:3]: row[3] for row in rows} for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    assert estimates == pytest.approx(exact_counts, rel=0.04, abs=1)


def test_editors_per_category(spark, data_dir, tmp_path):
    exact_sql = """
        SELECT category, year, count(*), count(DISTINCT editor)
        FROM timed_categories GROUP BY category, ROLLUP (year)
    """
    result_df = queries.approx_editors_per_category(spark, data_dir, str(tmp_path))
    assert_close_audiences(collect_rows(result_df), select(data_dir, exact_sql))
    assert all(str(tmp_path) in path for path in result_df.inputFiles())


def test_active_editors(spark, data_dir):
    exact_sql = """
        SELECT last_day, n_days, count(*), count(DISTINCT editor)
        FROM (SELECT DISTINCT day AS last_day, unnest([1, 7, 30]) AS n_days FROM timed)
        JOIN timed ON day BETWEEN last_day - n_days + 1 AND last_day
        GROUP BY last_day, n_days
    """
    assert_close_audiences(
        collect_rows(queries.approx_active_editors(spark, data_dir)),
        select(data_dir, exact_sql),
    )


def test_topic_overlap(spark, data_dir):
    exact_sql = "SELECT topic, list(editor) FROM revision_categories JOIN terms ON contains(category, needle) GROUP BY 1"
    topic_editors = {
        topic: set(editors) for topic, editors in select(data_dir, exact_sql)
    }
    actual = collect_rows(queries.approx_topic_editor_overlap(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (a, b) for a in topic_editors for b in topic_editors if a < b
    )
    for a, b, union_size, intersection_size in actual:
        expected = len(topic_editors[a] | topic_editors[b]), len(
            topic_editors[a] & topic_editors[b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            expected, abs=0.04 * expected[0]
        )
        assert 0 <= intersection_size <= union_size


def test_quantiles(spark, data_dir):
    exact_sql = """
        SELECT year, measure, list(value ORDER BY value)
        FROM (
            SELECT year, 'edits_per_article' AS measure, count(*) AS value FROM timed GROUP BY year, title
            UNION ALL
            SELECT year, 'edits_per_editor', count(*) FROM timed WHERE NOT is_anonymous GROUP BY year, editor
            UNION ALL
            SELECT year, 'text_size', text_size FROM timed WHERE text_size IS NOT NULL
        )
        GROUP BY year, measure
    """
    sorted_values = {
        (year, measure): values for year, measure, values in select(data_dir, exact_sql)
    }
    actual = collect_rows(queries.approx_activity_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, p) for key in sorted_values for p in distributions.PERCENTILES
    )
    for year, measure, percentile, n_values, value in actual:
        values, rank_tolerance = sorted_values[year, measure], 0.001 * n_values + 1
        assert n_values == len(values) and value in values
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert (
            min_rank - rank_tolerance
            <= percentile / 100 * n_values
            <= max_rank + rank_tolerance
        )


def test_heavy_hitters(spark, data_dir):
    exact_sql = """
        SELECT 'article', title, count(*) FROM edits GROUP BY title
        UNION ALL SELECT 'editor', editor, count(*) FROM edits GROUP BY editor
        UNION ALL SELECT 'category', category, count(DISTINCT record_id) FROM edit_categories GROUP BY category
    """
    exact_counts = {
        (kind, name): count for kind, name, count in select(data_dir, exact_sql)
    }
    total = sum(count for (kind, _), count in exact_counts.items() if kind == "article")
    actual = collect_rows(queries.approx_heavy_hitters(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        key for key, count in exact_counts.items() if 200 * count >= total
    }
    for kind, name, estimate, n_total in actual:
        assert n_total == total and exact_counts[kind, name] >= 0.004 * total
        assert 0 <= estimate - exact_counts[kind, name] <= 0.001 * total


def test_heavy_hitters_are_detected_among_many_rare_categories(spark):
    rare_categories_expr = (
        "array_join(transform(sequence(1, 60), n -> concat('c', id, '_', n)), ' ')"
    )
    record_expr = f"concat('R 1 1 t', id, ' junk e', id, '\nCATEGORY ', {rare_categories_expr}, if(id % 200 = 0, ' Steady', ''))"
    result_df = distributions.heavy_hitters(
        spark.range(20_000).select(F.expr(record_expr).alias("record_text"))
    )
    ((kind, name, estimate, _),) = collect_rows(result_df)
    assert (kind, name) == ("category", "Steady") and 100 <= estimate <= 120


def test_heavy_hitters_handle_a_thousand_categories_per_edit(spark):
    categories_expr = "array_join(transform(sequence(1, 1000), n -> concat('c', if(n <= 3, 0, id % 1500), '_', n)), ' ')"
    record_expr = f"concat('R 1 1 t junk e\nCATEGORY ', {categories_expr})"
    records = spark.range(3000, numPartitions=2).select(
        F.expr(record_expr).alias("record_text")
    )
    result_df = distributions.heavy_hitters(records).where("kind = 'category'")
    assert collect_rows(result_df) == [
        ("category", f"c0_{i}", 3000, 3000) for i in (1, 2, 3)
    ]
