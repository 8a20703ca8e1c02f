"""Tests that bitmap prefiltering does not change results, regardless of bitmap saturation."""

import pytest

from revscope.operators import sizing
from revscope.operators.sifting import deduplicate_by_key
from revscope.session import session_settings
from revscope.sinks.tables import VersionedTable
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_df


@pytest.fixture(params=["1", "1000"], ids=["crowded_bitmap", "roomy_bitmap"])
def always_sifting(spark, request):
    with session_settings(
        spark,
        {sizing.MAX_BROADCAST_ROWS: request.param, sizing.MIN_PREFILTER_BYTES: "0"},
    ):
        yield


@pytest.mark.usefixtures("always_sifting")
def test_deduplication_keeps_first_row_per_key(spark):
    expected = [(key, 1) for key in [None, *range(300)]]
    df = make_df(
        spark,
        "key int, age int",
        [(key, 2) for key, _ in expected[::7]] + expected + expected[::11],
    )
    assert_same_rows(collect_rows(deduplicate_by_key(df, ["key"], ["age"])), expected)


@pytest.mark.usefixtures("always_sifting")
def test_versioned_table_returns_latest_rows_after_multiple_upserts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    expected = {}
    for step in (1, 7, 11):
        changes = dict.fromkeys([None, *range(step, 300, step)], step)
        table.upsert(
            make_df(spark, "key int, step int", list(changes.items())), ["key"]
        )
        expected |= changes
    assert_same_rows(collect_rows(table.read()), list(expected.items()))
