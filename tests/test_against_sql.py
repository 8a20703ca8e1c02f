"""Tests that every query with an exact result matches an independent SQL reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from revscope.catalog import get_all_queries
from revscope.statements import statement, statement_names
from tests.compare import assert_matches_sql

QUERIES = get_all_queries()
PACKAGES = ("reports", "plans", "history", "streaming", "graph")
PACKAGE_BY_QUERY = {
    name: package for package in PACKAGES for name in statement_names(package)
}

# Queries that switch to a different plan for hot keys, large groups or long term lists.
SIZE_DEPENDENT = (
    "article_pagerank",
    "article_title_history",
    "category_cooccurrence",
    "category_membership_history",
    "detect_reverts",
    "edit_war_pairs",
    "editor_article_core",
    "editor_category_hits",
    "editor_content_survival",
    "editor_ranking_agreement",
    "editor_sessions",
    "editor_size_contributions",
    "editor_succession_network",
    "editor_topic_migration",
    "external_host_additions",
    "link_distance_to_top_articles",
    "pivot_counts_wide",
    "similar_editors",
    "stream_anonymous_followups",
    "stream_topic_windows",
    "top_article_category_counts",
    "topic_timelines",
)


def check(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        statement(PACKAGE_BY_QUERY[name], name),
        data_dir,
    )


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def outcomes(spark, request):
    """Run the selected comparisons on one dataset concurrently, since query planning dominates their runtime."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(check, spark, name, data_dir) for name in sorted(selected)
        }


@pytest.mark.parametrize("name", PACKAGE_BY_QUERY)
def test_matches_sql_on_sample_edge_case_and_empty_tables(outcomes, name):
    outcomes[name].result()


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_with_large_data_plans(spark, awkward_dir, name):
    check(spark, name, awkward_dir)
