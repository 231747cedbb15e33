"""Operators for directed triangles, defined as cycles a -> b -> c -> a.

All rotations of a cycle count as one triangle, and the reverse direction counts as a separate one. A transitive
triple (a -> b, b -> c, a -> c) is not a triangle. Duplicate edges and self-loops are ignored unless a counting
rule specifies otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from edgewise.operators.degrees import neighbor_counts
from edgewise.operators.edges import drop_self_loops
from edgewise.operators.triads import TriadIndex
from edgewise.plans.frames import repeat_rows, cross_join_summaries, total, union_all
from edgewise.plans.joins import many_to_many_join, lookup_join, filter_by_keys
from edgewise.plans.skew import LEFT_TO_SPARK
from edgewise.plans.workspace import (
    materialize,
    materialize_if_large,
    materialize_with_totals,
)

# SQL for the hits that one closed walk src -> mid -> dst -> src contributes under each counting rule, given the
# edge multiplicities of its three hops. All rules agree on a graph without duplicate edges or self-loops.
HITS_PER_WALK = {
    # Require three distinct vertices and ignore duplicate edges.
    "simple": "IF(src <> mid AND mid <> dst AND dst <> src, 1, 0)",
    # Count every combination of duplicate edges as a separate walk.
    "walks": "first_hop * second_hop * closing_hop",
    # Count the distinct closing vertices for each occurrence of the first hop.
    "set_probe": "first_hop",
    # Count each two-hop path that has a closing edge, excluding round trips.
    "guarded_semi": "IF(src <> dst, first_hop * second_hop, 0)",
    # Same as set_probe, excluding round trips.
    "guarded_probe": "IF(src <> dst, first_hop, 0)",
}

# The closed types of the Holland-Leinhardt triad census.
TRIAD_TYPES = ("030T", "030C", "120D", "120U", "120C", "210", "300")

# Approximate length above which a neighbor list is not collected into an array.
LONG_LIST = 500
SAMPLES_PER_LONG_LIST = 25


def _ensure_index(graph: DataFrame | TriadIndex, strategy: str = "auto") -> TriadIndex:
    return graph if isinstance(graph, TriadIndex) else TriadIndex.of(graph, strategy)


def _canonicalize_cycles(cycles: DataFrame) -> DataFrame:
    """Rotate each cycle (a, b, c) so that it starts at its smallest id."""
    return cycles.selectExpr(
        "least(a, b, c) AS a",
        "CASE least(a, b, c) WHEN a THEN b WHEN b THEN c ELSE a END AS b",
        "CASE least(a, b, c) WHEN a THEN c WHEN b THEN a ELSE b END AS c",
    )


def triangles(graph: DataFrame | TriadIndex, strategy: str = "auto") -> DataFrame:
    """Return one (a, b, c) row per triangle, starting at its smallest id."""
    return _canonicalize_cycles(_ensure_index(graph, strategy).cycles())


def triangle_count(
    graph: DataFrame | TriadIndex, rule: str = "simple", strategy: str = "auto"
) -> DataFrame:
    """Return one row (hits, triangles): the closed-walk count under a ``HITS_PER_WALK`` rule, and hits div 3."""
    return triangle_counts(graph, [rule], strategy).drop("rule")


def triangle_counts(
    graph: DataFrame | TriadIndex,
    rules: Sequence[str] = tuple(HITS_PER_WALK),
    strategy: str = "auto",
) -> DataFrame:
    """Return (rule, hits, triangles), computing ``triangle_count`` for several rules in a single pass."""
    if unknown := set(rules) - set(HITS_PER_WALK):
        raise ValueError(
            f"unknown counting rules {sorted(unknown)}; choose from {list(HITS_PER_WALK)}"
        )
    hits = (
        _ensure_index(graph, strategy)
        .closed_walks()
        .agg(*(total(HITS_PER_WALK[rule], rule) for rule in rules))
    )
    return hits.unpivot([], list(rules), "rule", "hits").selectExpr(
        "*", "hits div 3 AS triangles"
    )


def closure(graph: DataFrame | TriadIndex) -> DataFrame:
    """Return one row (triangles, paths, closure), where closure is the fraction of two-hop paths that are closed."""
    index = _ensure_index(graph)
    triangle_total = index.cycles().selectExpr("count(*) AS triangles")
    path_total = neighbor_counts(index.pairs).agg(total("paths", "paths"))
    return cross_join_summaries(triangle_total, path_total).selectExpr(
        "*", "try_divide(3 * triangles, paths) AS closure"
    )


def closed_paths(graph: DataFrame | TriadIndex, strategy: str = "auto") -> DataFrame:
    """Return the (src, mid, dst) rows of ``paths.two_hop_paths`` with a closing edge, without enumerating the rest."""
    walks = _ensure_index(graph, strategy).closed_walks().filter("src <> dst")
    return repeat_rows(
        walks.selectExpr("src", "mid", "dst", "first_hop * second_hop AS copies"),
        "copies",
    )


def triangles_per_vertex(graph: DataFrame | TriadIndex) -> DataFrame:
    """Return (id, followers, triangles, paths, closure), counting triangles and two-hop paths through each vertex."""
    index = _ensure_index(graph)
    cycle_vertices = index.cycles().selectExpr("explode(array(a, b, c)) AS id")
    cycle_counts = cycle_vertices.groupBy("id").agg(expr("count(*) AS triangles"))
    counts = (
        neighbor_counts(index.pairs)
        .join(cycle_counts, "id", "left")
        .fillna(0, ["triangles"])
    )
    return counts.selectExpr(
        "id",
        "followers",
        "triangles",
        "paths",
        "try_divide(triangles, paths) AS closure",
    )


def triangles_per_edge(graph: DataFrame | TriadIndex) -> DataFrame:
    """Return (src, dst, is_mutual, triangles, detours) for each edge.

    ``triangles`` counts the two-hop paths from dst back to src, and ``detours`` counts those from src to dst.
    """
    index = _ensure_index(graph)
    stack_args = ", ".join(
        f"{a}, {b}, {a}{b} > 0, {b}{c} > 0 AND {c}{a} > 0, {a}{c} > 0 AND {c}{b} > 0"
        for a, b, c in permutations("xyz")
    )
    triad_edges = index.triads().selectExpr(
        f"stack(6, {stack_args}) AS (src, dst, present, leads_back, runs_beside)"
    )
    return (
        union_all(
            [
                index.edges(),
                triad_edges.filter("present AND (leads_back OR runs_beside)"),
            ]
        )
        .groupBy("src", "dst")
        .agg(
            expr("max(is_mutual) AS is_mutual"),
            expr("count_if(leads_back) AS triangles"),
            expr("count_if(runs_beside) AS detours"),
        )
    )


def triad_census(graph: DataFrame | TriadIndex) -> DataFrame:
    """Return (triad_type, triads) with one row for each type in ``TRIAD_TYPES``.

    A triad's edge count determines how many of its pairs are mutual. Types with the same edge count are
    distinguished by whether they have a source (only out-edges) or a sink (only in-edges).
    """
    triad_type_sql = """
        CASE int(xy > 0) + int(yx > 0) + int(xz > 0) + int(zx > 0) + int(yz > 0) + int(zy > 0)
            WHEN 3 THEN IF(has_source, '030T', '030C')
            WHEN 4 THEN IF(has_source, '120D', IF(has_sink, '120U', '120C'))
            WHEN 5 THEN '210'
            ELSE '300'
        END AS triad_type"""
    classified = (
        _ensure_index(graph)
        .triads()
        .selectExpr(
            "*",
            "least(yx + zx, xy + zy, xz + yz) = 0 AS has_source",
            "least(xy + xz, yx + yz, zx + zy) = 0 AS has_sink",
        )
        .selectExpr(triad_type_sql)
    )
    counts = classified.selectExpr(
        *(f"count_if(triad_type = '{name}') AS `{name}`" for name in TRIAD_TYPES)
    )
    return counts.unpivot([], list(TRIAD_TYPES), "triad_type", "triads")


def sweep_id_caps(
    graph: DataFrame | TriadIndex, caps: Sequence[int | None]
) -> DataFrame:
    """Return (cap, accounts, edges, walks, triangles) for each inclusive cap on numeric ids; ``None`` means no cap.

    Triangles are enumerated only once. An edge or triangle is counted if its largest id is within the cap.
    """
    index = _ensure_index(graph)
    filters = {
        "none" if cap is None else str(cap): (
            "true" if cap is None else f"top_id <= {cap}"
        )
        for cap in caps
    }

    endpoints = index.edges().selectExpr(
        "greatest(src, dst) AS top_id",
        "stack(2, src, false, dst, true) AS (id, inward)",
    )
    vertex_degrees = endpoints.groupBy("id").agg(
        *(
            expr(f"count_if({predicate} AND inward) AS `in_{cap}`")
            for cap, predicate in filters.items()
        ),
        *(
            expr(f"count_if({predicate} AND NOT inward) AS `out_{cap}`")
            for cap, predicate in filters.items()
        ),
    )
    graph_stats = vertex_degrees.agg(
        *(
            expr(f"count_if(`in_{cap}` + `out_{cap}` > 0) AS `accounts_{cap}`")
            for cap in filters
        ),
        *(total(f"`in_{cap}`", f"`edges_{cap}`") for cap in filters),
        *(total(f"`in_{cap}` * `out_{cap}`", f"`walks_{cap}`") for cap in filters),
    )
    cycles = index.cycles().selectExpr("greatest(a, b, c) AS top_id")
    cycle_counts = cycles.selectExpr(
        *(
            f"count_if({predicate}) AS `triangles_{cap}`"
            for cap, predicate in filters.items()
        )
    )

    stack_args = ", ".join(
        f"'{cap}', `accounts_{cap}`, `edges_{cap}`, `walks_{cap}`, `triangles_{cap}`"
        for cap in filters
    )
    return cross_join_summaries(graph_stats, cycle_counts).selectExpr(
        f"stack({len(filters)}, {stack_args}) AS (cap, accounts, edges, walks, triangles)"
    )


def neighbor_lists(edges: DataFrame) -> DataFrame:
    """Return (owner, outward, c) rows: per edge, an out-neighbor entry for src and an in-neighbor entry for dst."""
    return drop_self_loops(edges).selectExpr(
        "stack(2, src, true, dst, dst, false, src) AS (owner, outward, c)"
    )


def find_closing_vertices(
    probes: DataFrame, graph: DataFrame, repeats: bool = True
) -> DataFrame:
    """Return (a, b, c) for each probe edge a -> b and each vertex c with edges b -> c and c -> a.

    ``graph`` is an edge table or its ``neighbor_lists``. Set ``repeats=False`` to skip deduplication if its rows are
    already distinct. Probes must be distinct and must not be self-loops, but need not exist in the graph.

    This is the core step of the incremental jobs. Only the neighbor lists of probe endpoints are shuffled. With few
    probes, the scan is also pruned to those lists, provided they are stored sorted by owner. Each probe is joined to
    the shorter of two lists (out-neighbors of b or in-neighbors of a), then a semi join checks the remaining edge.
    """
    keys = ["owner", "outward"]
    adjacency = graph if "owner" in graph.columns else neighbor_lists(graph)
    entries = filter_by_keys(
        adjacency,
        probes.selectExpr("stack(2, dst, true, src, false) AS (owner, outward)"),
        "owner",
    )
    entries = materialize(entries.distinct() if repeats else entries)
    lengths = materialize_if_large(entries.groupBy(*keys).count())

    with_lengths = probes.selectExpr("src AS a", "dst AS b")
    for endpoint, direction in (("b", "outward"), ("a", "NOT outward")):
        endpoint_lengths = lengths.filter(direction).selectExpr(
            f"owner AS {endpoint}", f"count AS {endpoint}_length"
        )
        with_lengths = lookup_join(
            with_lengths, endpoint_lengths, endpoint, salt=LEFT_TO_SPARK
        )
    keyed_probes = with_lengths.selectExpr(
        "a", "b", "b_length <= a_length AS outward"
    ).selectExpr("*", "IF(outward, b, a) AS owner")

    candidates = many_to_many_join(materialize(keyed_probes), entries, keys)
    required_edges = candidates.selectExpr(
        "a", "b", "c", "IF(outward, a, b) AS owner", "NOT outward AS outward"
    )
    return lookup_join(
        required_edges, entries, [*keys, "c"], "left_semi", salt=LEFT_TO_SPARK
    ).select("a", "b", "c")


def find_new_triangles(
    new_edges: DataFrame, graph: DataFrame, repeats: bool = True
) -> DataFrame:
    """Return the triangles that contain at least one of ``new_edges``.

    ``graph`` must already include ``new_edges``. See ``find_closing_vertices`` for the accepted formats.
    """
    return _canonicalize_cycles(
        find_closing_vertices(new_edges, graph, repeats)
    ).distinct()


def find_new_triangles_bulk(new_edges: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute ``find_new_triangles`` for a batch that touches most of the deduplicated ``neighbor_lists``.

    For each edge a -> b, the out-neighbors of b and the in-neighbors of a are intersected as arrays. Only edges that
    involve a long list fall back to ``find_closing_vertices``. Both methods find the same triangles, so it is safe
    to identify long lists from a sample.
    """
    keys = ["owner", "outward"]
    fraction = min(1.0, SAMPLES_PER_LONG_LIST / LONG_LIST)
    lengths = adjacency.sample(fraction=fraction, seed=0).groupBy(*keys).count()
    long_list_keys, totals = materialize_with_totals(
        lengths.filter(col("count") > fraction * LONG_LIST).select(*keys)
    )
    short_lists = lookup_join(
        adjacency,
        long_list_keys,
        keys,
        "left_anti",
        strategy="broadcast",
        salt=LEFT_TO_SPARK,
    )

    with_neighbors = probes = new_edges.selectExpr("src AS a", "dst AS b")
    for endpoint, direction in (("b", "outward"), ("a", "NOT outward")):
        grouped = (
            short_lists.filter(direction)
            .selectExpr(f"owner AS {endpoint}", "c")
            .repartition(endpoint)
            .groupBy(endpoint)
        )
        neighbor_arrays = grouped.agg(
            expr(f"sort_array(collect_list(c)) AS {endpoint}_list")
        )
        with_neighbors = lookup_join(
            with_neighbors, neighbor_arrays, endpoint, keys_like=probes
        )
    cycles = with_neighbors.selectExpr(
        "a", "b", "explode(array_intersect(b_list, a_list)) AS c"
    )
    if totals["rows"]:
        endpoints = new_edges.selectExpr(
            "src", "dst", "stack(2, dst, true, src, false) AS (owner, outward)"
        )
        hub_edges = lookup_join(
            endpoints,
            long_list_keys,
            keys,
            "left_semi",
            strategy="broadcast",
            salt=LEFT_TO_SPARK,
        )
        cycles = cycles.union(
            find_closing_vertices(
                materialize(hub_edges.select("src", "dst").distinct()),
                adjacency,
                repeats=False,
            )
        )
    return _canonicalize_cycles(cycles).distinct()


def filter_triangles_by_edges(triangles_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the triangles that contain at least one of the given distinct edges."""
    triangle_edges = triangles_df.selectExpr(
        "a", "b", "c", "stack(3, a, b, b, c, c, a) AS (src, dst)"
    )
    return (
        filter_by_keys(triangle_edges, edges.select("src", "dst"), "src")
        .select("a", "b", "c")
        .distinct()
    )
