import pytest

from edgewise.operators import degrees, paths, triangles
from edgewise.operators.edges import (
    adjacency_blocks,
    as_edges,
    cap_ids,
    chain_graph,
    reverse_edges,
)
from edgewise.operators.triads import TriadIndex
from edgewise.plans.joins import STRATEGIES
from edgewise.plans.sizing import session_settings
from edgewise.sources.tables import read_table
from tests import brute_force
from tests.support import (
    MULTIGRAPH_EDGES,
    assert_rows,
    make_edges_df,
    make_hub_graph,
    physical_plan,
    count_shuffles,
)


def test_two_hop_count_variants_differ_on_multigraph(spark):
    edges = make_edges_df(spark, MULTIGRAPH_EDGES)
    assert_rows(paths.two_hop_cardinality(edges), [(11, 18)])
    assert paths.two_hop_paths(edges, round_trips=True).count() == 18
    assert paths.two_hop_paths(edges).count() == 13
    assert_rows(paths.two_hop_path_count(edges), [(8,)])


def test_mutual_pairs_have_walks_but_no_paths_or_triangles(spark):
    edges = make_edges_df(spark, [(1, 2), (2, 1), (3, 4), (4, 3)])
    assert_rows(paths.two_hop_cardinality(edges), [(4, 4)])
    assert_rows(paths.two_hop_paths(edges), [])
    assert_rows(triangles.triangle_count(edges, "walks"), [(0, 0)])


def test_triangle_counting_rules_differ_on_multigraph(spark):
    assert_rows(
        triangles.triangle_counts(make_edges_df(spark, MULTIGRAPH_EDGES)),
        [
            ("simple", 3, 1),
            ("walks", 24, 8),
            ("set_probe", 12, 4),
            ("guarded_semi", 13, 4),
            ("guarded_probe", 8, 2),
        ],
    )


def test_triangle_counting_rules_agree_on_simple_graph_with_string_ids(spark):
    graph = [
        ("M", "Ba"),
        ("M", "Bl"),
        ("Ba", "M"),
        ("Bl", "G"),
        ("Bl", "Ba"),
        ("G", "M"),
    ]
    index = TriadIndex.of(make_edges_df(spark, graph))
    assert_rows(
        triangles.triangle_counts(index),
        [(rule, 6, 2) for rule in triangles.HITS_PER_WALK],
    )
    assert_rows(triangles.triangles(index), [("Ba", "M", "Bl"), ("Bl", "G", "M")])


@pytest.mark.parametrize(("seed", "strategy"), list(enumerate(STRATEGIES)))
def test_all_join_strategies_match_brute_force(spark, either_plan, seed, strategy):
    graph = make_hub_graph(seed)
    edges = make_edges_df(spark, graph)
    expected_paths = [
        walk for walk in brute_force.walks(graph, graph) if walk[0] != walk[2]
    ]
    expected_closed = [path for path in expected_paths if (path[2], path[0]) in graph]
    marked_paths = paths.mark_closed(
        paths.two_hop_paths(edges, strategy=strategy), edges, strategy
    )
    assert_rows(
        marked_paths, [(*path, (path[2], path[0]) in graph) for path in expected_paths]
    )

    index = TriadIndex.of(edges, strategy)
    assert_rows(triangles.closed_paths(index), expected_closed)
    assert_rows(
        triangles.triangle_counts(index).drop("triangles"),
        brute_force.hits_by_rule(graph).items(),
    )


def test_triangle_search_does_not_start_from_hub(spark):
    star_edges = [(0, n) for n in range(1, 300)] + [(n, 0) for n in range(1, 300)]
    index = TriadIndex.of(make_edges_df(spark, [*star_edges, (1, 2)]))
    assert index.pairs.filter("u = 0").isEmpty()
    assert_rows(triangles.triangles(index), [(0, 1, 2)])


def test_incremental_search_returns_only_new_triangles(spark):
    graph = sorted(brute_force.simple_edges(make_hub_graph(5)))
    old_edges, new_edges = graph[::2], graph[1::2]
    result = triangles.find_new_triangles(
        make_edges_df(spark, new_edges), make_edges_df(spark, graph)
    )
    assert_rows(result, brute_force.triangles(graph) - brute_force.triangles(old_edges))


def test_rejects_unknown_counting_rule(spark):
    with pytest.raises(ValueError, match="guarded_semi"):
        triangles.triangle_count(make_edges_df(spark, MULTIGRAPH_EDGES), "undirected")


def test_cap_ids_compares_string_ids_numerically(spark):
    edges = make_edges_df(spark, [("9", "010"), ("9", "-3"), ("9", "11"), ("9", "2a")])
    assert_rows(cap_ids(edges, 10), [("9", "010"), ("9", "-3")])
    assert_rows(cap_ids(edges, 10, inclusive=False), [("9", "-3")])
    assert cap_ids(edges, None).count() == 4


def test_adjacency_blocks_are_bounded_and_cover_all_edges(spark, either_plan):
    graph = [*make_hub_graph(1), *((-1, n) for n in range(1000))] * 2
    rows = adjacency_blocks(make_edges_df(spark, graph), block_size=100).collect()
    assert sorted(
        (row.id, target) for row in rows for target in row.neighbors
    ) == sorted(set(graph))
    assert all(
        len(row.neighbors) < 150 and row.neighbors == sorted(row.neighbors)
        for row in rows
    )
    assert sorted(row[:3] for row in rows if row.blocks > 1) == [
        (-1, block, 10) for block in range(10)
    ]


def test_triad_search_reuses_shuffle_for_both_join_sides(spark):
    index = TriadIndex.of(make_edges_df(spark, MULTIGRAPH_EDGES), "shuffle")
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert count_shuffles(index.cycles()) == 3


def test_reversing_twice_restores_original_edges(spark):
    assert_rows(
        reverse_edges(reverse_edges(make_edges_df(spark, MULTIGRAPH_EDGES))),
        MULTIGRAPH_EDGES,
    )


@pytest.mark.parametrize(("k", "links"), [(0, []), (1, []), (2, [(1, 2), (3, 4)])])
def test_chain_graphs(spark, k, links):
    vertices, edges = chain_graph(spark, k)
    assert_rows(vertices, [(n + 1,) for n in range(k * k)])
    assert_rows(edges, links)


def test_walk_counts_are_exact_beyond_64_bits(spark):
    self_loops = spark.range(100_001).selectExpr("0L AS src", "0L AS dst")
    assert dict(paths.walk_counts(self_loops, 5).collect()) == {
        hops: 100_001**hops for hops in range(1, 6)
    }


def test_plans_minimize_joins_and_shuffles_and_push_down_filters(spark, data_root):
    edges = as_edges(
        read_table(spark, str(data_root / "sf0.001"), "follows"),
        "follower_id",
        "followed_id",
    )
    assert "Join" not in physical_plan(paths.two_hop_cardinality(edges))
    assert "Join" not in physical_plan(paths.two_hop_path_count(edges))
    assert physical_plan(degrees.degrees(edges)).count("Exchange") == 1
    assert "partial_count" in physical_plan(degrees.follower_counts(edges))
    assert "LessThan(follower_id,5)" in physical_plan(
        cap_ids(edges, 5, inclusive=False)
    )


@pytest.mark.parametrize("long_list", [4, 500])
def test_bulk_search_finds_new_triangles_with_short_and_long_adjacency_lists(
    spark, monkeypatch, long_list
):
    monkeypatch.setattr(triangles, "LONG_LIST", long_list)
    graph = sorted(brute_force.simple_edges(make_hub_graph(5)))
    old_edges, new_edges = graph[::2], graph[1::2]
    result = triangles.find_new_triangles_bulk(
        make_edges_df(spark, new_edges),
        triangles.neighbor_lists(make_edges_df(spark, graph)),
    )
    assert_rows(result, brute_force.triangles(graph) - brute_force.triangles(old_edges))
