"""Test that the exact queries match brute-force reference SQL on the sample corpus."""

import pytest

from revscope.llm import queries
from revscope.llm.statements import get_sql_statement
from tests.llm.corpus import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "embedding_duplicates",
        "repeated_passages",
        "near_duplicates",
        "deduplicated_lines",
    ],
)
def test_query_matches_sql_on_sample_corpus(spark, medium_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_dir), get_sql_statement(name), medium_dir
    )
