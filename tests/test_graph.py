"""Tests for graph algorithms on graphs with known results."""

from collections import Counter
from itertools import combinations, pairwise

import pytest

from revscope.graph import bipartite, grouping, links, similarity
from revscope.history.associations import category_cooccurrence
from revscope.operators.components import connected_components
from revscope.sources.tables import read_revisions
from revscope.statements import statement
from tests.compare import collect_rows, select
from tests.made_up import make_df, make_history


def test_long_chain_is_one_connected_component(spark):
    edges = make_df(
        spark, "source bigint, target bigint", [*pairwise(range(300)), (300, 301)]
    )
    components = connected_components(spark.range(303).toDF("node"), edges)
    assert sorted(Counter(row.group for row in components.collect()).values()) == [
        1,
        2,
        300,
    ]


def test_distances_follow_outgoing_links_to_any_depth(spark):
    chain = [{"title": f"P{n}", "main_links": [f"P{n - 1}"]} for n in range(1, 11)]
    target = {"title": "P0", "main_links": ["Dead_end"]}
    actual = links.distance_to_top_articles(
        make_history(spark, target, target, {"title": "Dead_end"}, *chain), k=1
    )
    assert set(collect_rows(actual)) == {
        ("Dead_end", None, None),
        *((f"P{n}", n, "P0") for n in range(11)),
    }


def test_single_pagerank_iteration_matches_manual_calculation(spark):
    history = make_history(
        spark, {"title": "A", "main_links": ["B", "B", "A", "Missing"]}, {"title": "B"}
    )
    scores = dict(
        links.pagerank(history, iterations=1).select("title", "score").collect()
    )
    assert scores == pytest.approx({"A": 0.075 + 0.85 * 0.25, "B": 0.075 + 0.85 * 0.75})


@pytest.mark.parametrize("plans", [None, "as_if_huge"])
@pytest.mark.parametrize(
    "graph",
    [{"A": "B", "B": "AC", "C": "A"}, {"A": "", "B": ""}, {"A": ""}],
    ids=["all_link", "none_links", "alone"],
)
def test_pagerank_matches_reference_power_iteration(spark, request, graph, plans):
    if plans:
        request.getfixturevalue(plans)
    targets, expected = {
        title: graph[title] or graph for title in graph
    }, dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        contribs = {
            v: sum(expected[u] / len(targets[u]) for u in graph if v in targets[u])
            for v in graph
        }
        expected = {
            title: 0.15 / len(graph) + 0.85 * contribs[title] for title in graph
        }
    history = make_history(
        spark, *({"title": title, "main_links": list(graph[title])} for title in graph)
    )
    assert dict(
        links.pagerank(history).select("title", "score").collect()
    ) == pytest.approx(expected)


def test_k_core_removes_tail_and_keeps_cycle(spark):
    cycle = [("a", "A"), ("a", "B"), ("b", "A"), ("b", "B"), ("e0", "A")]
    tail = [(f"e{n + offset}", f"T{n}") for n in range(6) for offset in (0, 1)]
    history = make_history(
        spark, *({"editor": editor, "title": title} for editor, title in cycle + tail)
    )
    core = bipartite.editor_article_core(history, k=2)
    assert collect_rows(core) == [
        ("article", "A", 2),
        ("article", "B", 2),
        ("editor", "a", 2),
        ("editor", "b", 2),
    ]


def test_similarity_threshold_is_inclusive(spark):
    titles = {
        "six": "abcdef",
        "ten": "abcdefghij",
        "eleven": "abcdefvwxyz",
        "four": "abcd",
    }
    history = make_history(
        spark,
        *(
            {"editor": name, "title": title}
            for name in titles
            for title in titles[name]
        ),
    )
    assert collect_rows(similarity.similar_editors(history)) == [("six", "ten", 6, 0.6)]


def test_cooccurrence_counts_large_category_list_without_generating_all_pairs(spark):
    large_article = {"title": "List", "categories": [f"c{i}" for i in range(50_000)]}
    history = make_history(
        spark, large_article, {"categories": ["c1", "c49999", "other"]}
    )
    assert collect_rows(category_cooccurrence(history)) == [("c1", "c49999", 2, 1.0)]


def test_cliques_linked_by_low_weight_edges_form_separate_communities(spark):
    cliques = [range(start, start + 5) for start in (0, 5, 10)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)] + [
        (4, 5, 1),
        (9, 10, 1),
    ]
    undirected_df = make_df(
        spark,
        "source int, target int, weight bigint",
        edges + [(b, a, w) for a, b, w in edges],
    )
    community_by_node = {
        row.node: row.group
        for row in grouping.modularity_communities(undirected_df).collect()
    }
    assert [
        len({community_by_node[node] for node in clique}) for clique in cliques
    ] == [1, 1, 1]
    assert len(set(community_by_node.values())) == 3


def test_dense_cliques_form_communities_despite_low_initial_modularity_gain(spark):
    edges = (
        spark.range(3 * 800 * 800)
        .selectExpr("id div 800 AS source", "id div 640000 * 800 + id % 800 AS target")
        .where("source != target")
        .selectExpr(
            "*",
            "2 + pmod(xxhash64(least(source, target), greatest(source, target)), 1000) AS weight",
        )
    )
    groups = (
        grouping.modularity_communities(edges)
        .selectExpr("node div 800", "group")
        .distinct()
        .collect()
    )
    assert len(groups) == len({group for _, group in groups}) == 3


def test_category_communities_are_deterministic_with_high_modularity(spark, medium_dir):
    revisions = read_revisions(spark, medium_dir)
    rows = collect_rows(grouping.category_communities(revisions))
    assert rows == collect_rows(grouping.category_communities(revisions.repartition(7)))

    community = {category: name for category, _, name, _ in rows}
    strength = Counter()
    volume = Counter()
    internal_weight = 0
    for a, b, weight, _ in select(
        medium_dir, statement("history", "category_cooccurrence")
    ):
        for node in (a, b):
            strength[node] += weight
            volume[community[node]] += weight
            internal_weight += weight * (community[a] == community[b])
    total_weight = strength.total()
    assert (
        internal_weight / total_weight
        - sum((vol / total_weight) ** 2 for vol in volume.values())
        > 0.55
    )
    members = {
        name: [category for category in community if community[category] == name]
        for name in volume
    }
    assert set(rows) == {
        (c, strength[c], min(group), len(group))
        for group in members.values()
        for c in group
    }
