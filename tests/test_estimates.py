"""Check that each estimate is within its error bound of the exact result."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from edgewise.operators.estimates import (
    estimate_audience_sizes,
    heavy_hitters,
    estimate_triangle_count,
)
from edgewise.plans.sizing import session_settings
from edgewise.plans.workspace import materialize
from edgewise.queries import estimates
from edgewise.queries.inputs import FOLLOW_EDGES_SQL
from tests import brute_force, odd_tables
from tests.support import (
    assert_rows,
    make_edges_df,
    run_sql,
    count_shuffles,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)


@pytest.fixture(scope="module")
def edges(folder):
    return run_sql(folder, FOLLOW_EDGES_SQL)[1]


def fraction_within_tolerance(estimated, exact, rel_tol, abs_tol):
    assert estimated.keys() == exact.keys()
    return np.mean(
        [
            abs(estimated[key] - value) <= max(rel_tol * value, abs_tol)
            for key, value in exact.items()
        ]
    )


def test_distinct_followers(spark, folder, edges):
    rows = estimates.approx_distinct_followers(spark, folder).collect()
    assert {row.account_id: row.edge_rows for row in rows} == Counter(
        dst for _, dst in edges
    )
    estimated = {row.account_id: row.followers_estimate for row in rows}
    exact = Counter(dst for _, dst in set(edges))
    assert fraction_within_tolerance(estimated, exact, 0.05, 1) == 1


def test_hot_accounts(spark, folder, edges):
    rows = estimates.approx_hot_accounts(spark, folder).collect()
    exact = Counter(dst for _, dst in edges)
    assert {
        account for account, count in exact.items() if count >= 0.002 * len(edges)
    } <= {row[0] for row in rows}
    for account, estimate, total_edges in rows:
        assert total_edges == len(edges)
        assert exact[account] >= 0.001 * len(edges) >= abs(estimate - exact[account])


def test_early_heavy_hitter_is_not_evicted_by_many_rare_keys(spark):
    edges = spark.range(400_000).selectExpr(
        "id AS src", "IF(id < 800, -1, IF(id < 1190, -2, id)) AS dst"
    )
    (heavy_hitter,) = heavy_hitters(edges).collect()
    assert heavy_hitter.id == -1
    assert abs(heavy_hitter.edges_estimate - 800) <= 200


def test_degree_quantiles(spark, folder, edges):
    accounts = {vertex for edge in edges for vertex in edge}
    counts = {
        "out": Counter(src for src, _ in edges),
        "in": Counter(dst for _, dst in edges),
    }
    rows = estimates.approx_degree_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (direction, q) for direction in ("in", "out") for q in (500, 900, 990, 999)
    ]
    for direction, permille, degree in rows:
        degrees = np.array([counts[direction][account] for account in accounts])
        assert degree in degrees
        assert (
            np.mean(degrees < degree) - 0.0005
            <= permille / 1000
            <= np.mean(degrees <= degree) + 0.0005
        )


def test_triangle_count(spark, folder, edges):
    exact = len(brute_force.triangles(edges))
    (row,) = estimates.approx_triangle_count(spark, folder).collect()
    assert row.edges == len(brute_force.simple_edges(edges))
    assert abs(row.triangles_estimate - exact) <= max(
        0.05 * exact, 10 * math.sqrt(exact)
    )


def test_triangle_estimate_is_accurate_and_deterministic_with_shared_edge(spark):
    book_graph = [
        (-1, -2),
        *((-2, vertex) for vertex in range(6000)),
        *((vertex, -1) for vertex in range(6000)),
    ]
    row = estimate_triangle_count(make_edges_df(spark, book_graph), enough=100).first()
    assert row.triangles_estimate == pytest.approx(6000, rel=0.15)
    random.Random(1).shuffle(book_graph)
    assert_rows(
        estimate_triangle_count(make_edges_df(spark, book_graph), enough=100),
        [tuple(row)],
    )


def test_sample_size_increases_when_too_few_triangles_are_found(spark):
    graph = [(n, n + 1) for n in range(40_000)] + [(n + 2, n) for n in range(0, 900, 3)]
    assert estimate_triangle_count(make_edges_df(spark, graph), enough=100).first()[
        1
    ] == pytest.approx(300, abs=75)


def test_three_hop_audience(spark, folder, edges):
    followers = brute_force.adjacency_lists(
        (dst, src) for src, dst in brute_force.simple_edges(edges)
    )
    counts = {account: len(follower_ids) for account, follower_ids in followers.items()}
    exact = {
        account: len(brute_force.distances(account, followers, limit=3)) - 1
        for account in counts
    }
    rows = estimates.approx_three_hop_audience(spark, folder).collect()
    assert {row.account_id: row.followers for row in rows} == counts
    estimated = {row.account_id: row.audience_estimate for row in rows}
    assert fraction_within_tolerance(estimated, exact, 0.1, 2) >= 0.99
    assert fraction_within_tolerance(estimated, exact, 0.3, 5) == 1


def test_each_extra_audience_hop_adds_one_shuffle_without_materializing(
    spark, monkeypatch
):
    shuffle_counts = []
    monkeypatch.setattr(
        "edgewise.operators.estimates.materialize",
        lambda df: shuffle_counts.append(count_shuffles(df)) or materialize(df),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = estimate_audience_sizes(
            make_edges_df(spark, [(n, n + 1) for n in range(6)] + [(0, 1), (3, 3)])
        )
    assert_rows(result, [(n, 1, min(n, 3)) for n in range(1, 7)])
    assert shuffle_counts == [2]


def test_three_hop_audience_with_large_data_plans(spark, folder, edges, as_if_large):
    test_three_hop_audience(spark, folder, edges)
