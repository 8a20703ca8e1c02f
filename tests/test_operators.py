"""Tests that skew-safe operators match their standard Spark equivalents and split hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from revscope.graph.edges import EdgeList
from revscope.operators.joins import join_summary, tiled_join, tiled_self_join
from revscope.operators.sequences import CHUNK_COLUMN, Sequences
from revscope.operators.sizing import MAX_INLINE_TERMS
from revscope.operators.topics import with_topics
from revscope.session import session_settings
from tests.compare import assert_same_rows, final_plan, collect_rows
from tests.made_up import make_df

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def keyed_rows(spark):
    rng = random.Random(5)
    keys = ["hot"] * 20 + ["warm"] * 14 + [f"cold{i}" for i in range(10)]
    rows = [
        (rng.choice(keys), i % 7, i, rng.choice([1, 2, 3, None])) for i in range(400)
    ]
    return make_df(spark, "key string, time int, id int, value int", rows)


@pytest.mark.parametrize("within", [(), ("value",)])
@pytest.mark.parametrize(
    "kept", ["true", "id % 17 = 0"], ids=["all_rows", "nearly_empty_pieces"]
)
def test_lag_and_lead_across_chunk_boundaries(keyed_rows, within, kept):
    columns = {
        "before": F.lag("value"),
        "two_before": F.lag("id", 2, -1),
        "after": F.lead("id"),
    }
    df = keyed_rows.where(kept)
    window = Window.partitionBy("key", *within).orderBy("time", "id")
    actual = Sequences(keyed_rows, "key", ["time", "id"]).with_neighbours(
        df, columns, reach=2, within=within
    )
    expected = df.withColumns(
        {name: column.over(window) for name, column in columns.items()}
    )
    assert collect_rows(actual.drop(CHUNK_COLUMN)) == collect_rows(expected)


def test_running_totals_across_chunk_boundaries(keyed_rows):
    actual = Sequences(keyed_rows, "key", ["time", "id"]).with_running_total(
        keyed_rows, "total", F.col("id")
    )
    expected = keyed_rows.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert collect_rows(actual.drop(CHUNK_COLUMN)) == collect_rows(expected)


def test_hot_key_with_tied_timestamps_is_split_evenly(spark):
    df = spark.range(90_000).select(
        "id", F.expr("if(id % 3 = 0, -1, id)").alias("key"), F.lit(0).alias("time")
    )
    chunk_sizes = (
        Sequences(df, "key", ["time", "id"])
        .with_position(df)
        .groupBy("key", CHUNK_COLUMN)
        .count()
    )
    assert chunk_sizes.agg(F.max("count")).first()[0] < 9_000


@pytest.mark.parametrize("n_copies", [2, 500])
def test_removes_any_number_of_duplicates(spark, keyed_rows, n_copies):
    df = keyed_rows.union(
        make_df(
            spark,
            "key string, time int, id int, value int",
            [("hot", 3, -1, 1)] * n_copies,
        )
    )
    sequences = Sequences(df, "key", ["time", "id"])
    assert collect_rows(
        sequences.without_copies(df).drop(CHUNK_COLUMN)
    ) == collect_rows(df.distinct())


def test_tiled_self_join_returns_each_pair_once(keyed_rows):
    rows = keyed_rows.where("id < 100").collect()
    pairs = tiled_self_join(
        keyed_rows.where("id < 100"), "key", left=F.col("time") < 3
    ).select("a.id", "b.id")
    assert_same_rows(
        collect_rows(pairs),
        [(a.id, b.id) for a in rows for b in rows if a.key == b.key and a.time < 3],
    )


def test_tiled_join_matches_inner_join(keyed_rows):
    left = keyed_rows.where("id < 30")
    right = keyed_rows.where("id >= 300")
    expected = left.select("key", "id").join(
        right.selectExpr("key", "id AS other"), "key"
    )
    assert collect_rows(
        tiled_join(left, right, "key").select("key", "a.id", "b.id")
    ) == collect_rows(expected)


def test_join_summary_allows_aqe_skew_join_optimization(spark):
    df = spark.range(0, 60_000, numPartitions=8).select(
        "id", F.expr("if(id % 3 > 0, 0, id)").alias("key")
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_conf):
        assert "skew=true" in final_plan(
            join_summary(df, df.groupBy("key").count(), "key")
        )


def test_high_degree_node_edges_are_distributed_across_partitions(spark):
    star_edges = make_df(
        spark, "source int, target int", [(-1, target) for target in range(8_000)]
    )
    with EdgeList(star_edges) as edges:
        messages = edges.send(make_df(spark, "node int, value int", [(-1, 1)]))
        partition_sizes = [
            row["count"]
            for row in messages.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 4_000


@pytest.mark.parametrize("max_inline_terms", ["1", "100"], ids=["joined", "inline"])
def test_search_terms_match_literally_and_once_per_topic(spark, max_inline_terms):
    texts = list(
        enumerate(
            [
                ["Geopolitics", "politic"],
                ["poli", "tic", "politiks"],
                ["a.c", None],
                ["abc"],
                None,
            ],
            1,
        )
    )
    terms = make_df(
        spark,
        "topic_terms",
        [("p", "politic"), ("p", "Geo"), ("dot", "."), ("all", ""), (None, "a")],
    )
    with session_settings(spark, {MAX_INLINE_TERMS: max_inline_terms}):
        actual = with_topics(
            make_df(spark, "id int, names array<string>", texts),
            terms,
            text="names",
            row_id="id",
        )
    assert collect_rows(actual.select("id", "topic")) == [(1, "p"), (3, "dot")]
