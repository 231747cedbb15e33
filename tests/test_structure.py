import itertools
import math
import random

import pytest
from edgewise.operators import components
from edgewise.operators.components import strong_components, weak_components
from edgewise.operators.distances import hops_to_nearest
from tests import brute_force
from tests.support import assert_rows, make_edges_df, make_hub_graph, make_ids_df


def chain(start, length):
    return [(n, n + 1) for n in range(start, start + length)]


def with_reverse_edges(edges):
    return [*edges, *((dst, src) for src, dst in edges)]


def expected_strong_components(graph, vertices=()):
    sccs = brute_force.strong_components(graph, vertices)
    with_edges = {sccs[src] for src, _ in graph}
    non_sinks = {sccs[src] for src, dst in graph if dst not in sccs[src]}
    return [
        (vertex, min(scc), len(scc), scc in with_edges - non_sinks)
        for vertex, scc in sccs.items()
    ]


def test_weak_components_of_long_chain_and_disconnected_subgraphs(spark):
    graph = [*chain(0, 3000), (-2, -1), (5000, 5000), (6001, 6000), (6002, 6000)]
    expected_components = [range(3001), range(-2, 0), range(6000, 6003)]
    expected = [
        (vertex, component[0], len(component))
        for component in expected_components
        for vertex in component
    ]
    assert_rows(weak_components(make_edges_df(spark, graph)), expected)


def test_strong_components_of_long_cycles_and_chains(spark):
    cycle = [*chain(0, 400), (400, 0)]
    tail = chain(400, 300)
    linked_cycles = [
        edge
        for n in range(1000, 1080, 2)
        for edge in [(n, n + 1), (n + 1, n), (n + 1, n + 2)]
    ]
    graph = [*cycle, *tail, *linked_cycles, (700, 700)]
    actual = strong_components(
        make_edges_df(spark, graph), make_ids_df(spark, [0, 9999])
    )
    assert_rows(actual, expected_strong_components(graph, [9999]))


def test_job_count_is_logarithmic_for_bidirectional_chains_and_linked_cycles(
    spark, monkeypatch
):
    job_counts = []
    search = components._lowest_reaching
    monkeypatch.setattr(
        components,
        "_lowest_reaching",
        lambda *args: job_counts.append(args[-1]) or search(*args),
    )
    cycles = [
        edge
        for n in range(20_000, 26_000, 2)
        for edge in [(n, n + 1), (n + 1, n + 2), (n + 2, n)]
    ]
    actual = strong_components(
        make_edges_df(
            spark, [*with_reverse_edges(chain(0, 9_999)), (9_999, 20_000), *cycles]
        )
    )
    assert_rows(
        actual.groupBy(*actual.columns[1:]).count(),
        [(0, 10_000, False, 10_000), (20_000, 6_001, True, 6_001)],
    )
    assert sum(job_counts) <= components.SEARCH_JOBS * math.log2(16_001)


def test_strong_components_with_large_data_plans(spark, as_if_large):
    graph = [
        (f"p{src}", f"p{dst}")
        for src, dst in [*make_hub_graph(3, 40, 70), (1, 50), (50, 51), (51, 50)]
    ]
    assert_rows(
        strong_components(make_edges_df(spark, graph)),
        expected_strong_components(graph),
    )


def test_hops_to_nearest_on_long_chains_with_alternate_paths_and_ties(spark):
    rng = random.Random(1)
    extra_edges = [(n, n + rng.randrange(-4, 4)) for n in rng.sample(range(4, 300), 60)]
    graph = [
        *chain(0, 300),
        *extra_edges,
        *with_reverse_edges(chain(1000, 80)),
        (300, 2000),
        (3000, 3001),
    ]
    targets = [300, 1000, 1080]
    predecessors = brute_force.adjacency_lists((dst, src) for src, dst in graph)
    dists = {target: brute_force.distances(target, predecessors) for target in targets}

    def find_nearest(vertex):
        return min(
            (
                (hops[vertex], target)
                for target, hops in dists.items()
                if vertex in hops
            ),
            default=(None, None),
        )

    expected = [
        (vertex, *find_nearest(vertex))
        for vertex in {endpoint for edge in graph for endpoint in edge}
    ]
    assert_rows(
        hops_to_nearest(
            make_edges_df(spark, graph), make_ids_df(spark, [*targets, 300, None, -1])
        ),
        expected,
    )


def test_giant_component_is_contracted_before_full_label_propagation(
    spark, monkeypatch
):
    counts, search = [], components._lowest_reaching
    monkeypatch.setattr(
        components,
        "_lowest_reaching",
        lambda *args: counts.append(args[0].count()) or search(*args),
    )
    graph = [(n, (2 * n + bit) % 512) for n in range(512) for bit in (0, 1)]
    assert_rows(
        strong_components(make_edges_df(spark, graph)),
        [(n, 0, 512, True) for n in range(512)],
    )
    assert sum(counts) < len(graph)
