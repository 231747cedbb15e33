import itertools
import random
from collections import Counter
from edgewise.operators.lookalikes import _generate_candidate_pairs, find_similar_pairs
from tests import brute_force
from tests.support import assert_rows, make_edges_df


def compute_peeling_levels(groups):
    """Return the highest k at which each member remains after iteratively removing members in fewer than k groups."""
    levels = {}
    for level in itertools.count(1):
        while True:
            counts = Counter(member for group in groups for member in group)
            if min(counts.values(), default=level) >= level:
                break
            groups = [
                group
                for group in groups
                if all(counts[member] >= level for member in group)
            ]
        if not groups:
            return levels
        levels |= dict.fromkeys(counts, level)


def undirected_edges(graph):
    return {tuple(sorted(edge)) for edge in brute_force.simple_edges(graph)}


def expected_cores(graph):
    degree = Counter(vertex for edge in undirected_edges(graph) for vertex in edge)
    return [
        (vertex, degree[vertex], level)
        for vertex, level in compute_peeling_levels(undirected_edges(graph)).items()
    ]


def expected_trusses(graph):
    edges = undirected_edges(graph)
    higher_neighbors = brute_force.adjacency_lists(edges)
    levels = compute_peeling_levels(
        [
            ((a, b), (b, c), (a, c))
            for a, b in edges
            for c in higher_neighbors.get(b, ())
            if (a, c) in edges
        ]
    )
    return [(*edge, 2 + levels.get(edge, 0)) for edge in edges]


def test_similar_pairs_match_brute_force_with_universal_follower(spark):
    rng = random.Random(0)
    followers = {
        vertex: {99, *rng.sample(range(9), rng.randrange(1, 9))}
        for vertex in range(10, 60)
    }
    expected = [
        (low_id, high_id, len(a & b), len(a & b) / len(a | b))
        for (low_id, a), (high_id, b) in itertools.combinations(followers.items(), 2)
        if len(a & b) >= 3 and 2 * len(a & b) >= len(a | b)
    ]
    assert_rows(
        find_similar_pairs(
            make_edges_df(
                spark, [(src, dst) for dst in followers for src in followers[dst]]
            )
        ),
        expected,
    )


def test_candidate_generation_prunes_most_pairs_with_one_common_follower(spark):
    lines = itertools.product(range(7), repeat=2)
    graph = [
        (7 * x + (slope * x + intercept) % 7, 100 + 7 * slope + intercept)
        for slope, intercept in lines
        for x in range(7)
    ]
    assert _generate_candidate_pairs(make_edges_df(spark, graph), 50, 3).count() < 50
