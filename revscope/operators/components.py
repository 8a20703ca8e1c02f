"""Connected components and the relabelling helpers shared by all graph contraction algorithms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.workspace import materialize


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``group`` column that identifies the connected component of each ``node``.

    ``edges_df`` has ``source`` and ``target`` columns. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020) with a second hop: each node selects its minimum-hash neighbour, then merges into that
    neighbour or that neighbour's selection, whichever has the lower hash. A star contracts in one iteration,
    as does a constant fraction of any graph in expectation, so the iteration count is logarithmic even for a chain.
    """
    leader_mappings: list[DataFrame] = []
    while not (edges_df := materialize(_to_undirected_edges(edges_df))).isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(edges_df, seed=len(leader_mappings)))
        )
        edges_df = relabel_edges(edges_df, leader_mappings[-1])
    return with_groups(nodes_df, leader_mappings)


def relabel_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders, using a ``(node, leader)`` mapping."""
    return map_to_leaders(
        map_to_leaders(edges_df, "source", leaders_df), "target", leaders_df
    )


def with_groups(nodes_df: DataFrame, leader_mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's ``group`` by applying the leader mapping of every iteration in order."""
    grouped_df = nodes_df.withColumn("group", F.col("node"))
    for leaders_df in leader_mappings:
        grouped_df = map_to_leaders(grouped_df, "group", leaders_df)
    return grouped_df


def map_to_leaders(df: DataFrame, column: str, leaders_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, leaving unmatched nodes unchanged."""
    joined_df = df.join(leaders_df.toDF(column, "_leader"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_leader", column)).select(
        df.columns
    )


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("lot"),
            F.col(node_col).alias("node"),
        )

    bidirectional_df = edges_df.union(edges_df.select("target", "source"))
    min_neighbours_df = materialize(
        bidirectional_df.groupBy("source")
        .agg(F.min(build_sort_key("target"))["node"])
        .toDF("node", "pick")
    )
    two_hop_df = min_neighbours_df.join(
        min_neighbours_df.toDF("pick", "next_pick"), "pick"
    )
    return two_hop_df.select(
        "node",
        F.least(build_sort_key("pick"), build_sort_key("next_pick"))["node"].alias(
            "leader"
        ),
    )


def _to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = [
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    ]
    return (
        edges_df.where(F.col("source") != F.col("target")).select(endpoints).distinct()
    )
