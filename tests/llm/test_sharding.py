"""Tests that the shard lookup table is balanced and stable, and that shard assignment follows it."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revscope.llm.queries import document_shards
from revscope.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.compare import final_plan, collect_rows
from tests.llm.corpus import assert_kept, make_docs, edge_case_rows


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = build_lookup_table(range(100))
    assert set(Counter(table).values()) == {655, 656}
    assert build_lookup_table(range(99, -1, -1)) == table


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(100))
    after = build_lookup_table([shard for shard in range(100) if shard != 40])
    assert sum(old not in (40, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), ([1, 1], 7), (range(3), 9), (range(8), 7)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_shards_by_hash_slot_and_preserves_columns(spark):
    rows = edge_case_rows(random.Random(1))
    table = build_lookup_table(range(5), 101)
    sharded = assign_shards(
        make_docs(spark, rows).withColumn("shard", F.lit("old")),
        range(5),
        table_size=101,
    )
    assert_kept(sharded.drop("shard"), rows)
    assert all(
        table[id_hash % 101] == shard
        for id_hash, shard in sharded.select(F.xxhash64("doc_id"), "shard").collect()
    )


def test_assignment_avoids_shuffle_and_shards_round_trip(spark, small_dir, tmp_path):
    sharded = document_shards(spark, small_dir)
    plan = final_plan(sharded)
    assert "BroadcastHashJoin" in plan and not re.search(
        "- Exchange|Python|Arrow|ExistingRDD", plan
    )
    write_shards(sharded, str(tmp_path / "shards"))
    assert collect_rows(spark.read.parquet(str(tmp_path / "shards"))) == collect_rows(
        sharded
    )


def test_handles_empty_input(spark):
    assert assign_shards(make_docs(spark, [])).collect() == []
