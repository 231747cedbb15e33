"""Weakly and strongly connected components, with no limit on path length."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from edgewise.operators.degrees import degrees
from edgewise.operators.edges import (
    join_vertex_attributes,
    distinct_vertices,
    drop_self_loops,
)
from edgewise.operators.resident import resident_edges
from edgewise.plans.joins import lookup_join
from edgewise.plans.workspace import (
    checkpoint_state,
    materialize,
    materialize_with_totals,
)

# Hops of label propagation per job in the strong component search. Pointer jumping runs between jobs.
HOPS_PER_JOB = 6
# Reset the jump pointers after this many jobs, so labels that reached a chain late also get short jumps.
JOBS_PER_SWEEP = 12
# Initial job limit for a search, after which the components found so far are contracted.
SEARCH_JOBS = 2
# If contraction leaves more than this fraction of the edges, quadruple the job limit for the next search.
POOR_SHRINK = 0.75
# The first search stops once a hop updates at most this fraction of the labels.
FLOOD_END_SHARE = 0.1


def assign_group_ids(members: DataFrame) -> DataFrame:
    """Map materialized (id, label) rows to (id, group_id, group_size), using each group's minimum id as its id."""
    groups = members.groupBy("label").agg(
        expr("min(id) AS group_id"), expr("count(*) AS group_size")
    )
    return lookup_join(members, groups, "label").select("id", "group_id", "group_size")


def weak_components(edges: DataFrame) -> DataFrame:
    """Return (id, component_id, component_size), ignoring edge direction and self-loops.

    Each iteration contracts small connected clusters and keeps only the inter-cluster edges, so the graph shrinks
    geometrically (based on Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). The
    merges are then resolved in reverse order.
    """
    edges = drop_self_loops(edges).select("src", "dst")
    merges = []
    for seed in itertools.count():
        merges.append(_assign_clusters(edges, seed))
        cut_edges = join_vertex_attributes(edges, merges[-1]).filter(
            "src_label <> dst_label"
        )
        cut_edges = cut_edges.selectExpr(
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        )
        edges, totals = materialize_with_totals(cut_edges.distinct())
        if not totals["rows"]:
            break
    return _resolve_merges(merges).toDF("id", "component_id", "component_size")


def _resolve_merges(merges: list[DataFrame]) -> DataFrame:
    """Compose (id, label) mappings, where each one's labels are the next one's ids, and apply ``assign_group_ids``."""
    members = merges[-1]
    for mapping in reversed(merges[:-1]):
        members = materialize(_relabel(mapping, members))
    return assign_group_ids(members)


def _assign_clusters(edges: DataFrame, seed: int) -> DataFrame:
    """Return (id, label) by pointing each vertex to its minimum-hash neighbor and following two more pointers.

    Every pointer chain ends in a 2-cycle, so the label is the smaller of the last two vertices visited.
    """
    neighbors = edges.selectExpr("stack(2, src, dst, dst, src) AS (id, label)")
    pointers = materialize(
        neighbors.groupBy("id").agg(
            expr(f"min_by(label, xxhash64({seed}, label)) AS label")
        )
    )
    visited = lookup_join(
        _relabel(pointers, pointers), pointers.toDF("label", "onward"), "label"
    )
    return materialize(visited.selectExpr("id", "least(label, onward) AS label"))


def _relabel(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Map each label through the (id, label) table ``labels``, leaving unmatched labels unchanged."""
    joined = lookup_join(
        members, labels.selectExpr("id AS label", "label AS onward"), "label", "left"
    )
    return joined.selectExpr("id", "coalesce(onward, label) AS label")


def strong_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return each vertex's strongly connected component as (id, component_id, component_size, is_trap).

    A trap is a component with at least one internal edge and no outgoing edges, which makes it a PageRank sink.
    """
    edges = edges.select("src", "dst")
    all_vertices = (
        distinct_vertices(edges)
        if vertices is None
        else degrees(edges, vertices).select("id")
    )
    members = all_vertices.join(
        _find_cyclic_components(drop_self_loops(edges)), "id", "left"
    )
    members = materialize(
        members.selectExpr(
            "id",
            "coalesce(group_id, id) AS component_id",
            "coalesce(group_size, 1L) AS component_size",
        )
    )
    labeled_edges = join_vertex_attributes(edges, members.select("id", "component_id"))
    traps = labeled_edges.groupBy(col("src_component_id").alias("component_id")).agg(
        expr("every(src_component_id = dst_component_id) AS is_trap")
    )
    flagged = lookup_join(
        members, materialize(traps.filter("is_trap")), "component_id", "left"
    )
    return flagged.selectExpr(
        "id", "component_id", "component_size", "is_trap IS NOT NULL AS is_trap"
    )


def _find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return the strong components in the ``assign_group_ids`` schema. Vertices not on a cycle may be omitted.

    Each iteration indexes the vertices and searches for the minimum index upstream and downstream of each one.
    If the two match, the vertex is in the same component as the vertex with that index and is merged into it. This
    holds even if the search stops early, so bidirectional chains and chains of small cycles shrink geometrically.
    Once a search converges, all members of a component have the same pair of minimums, so edges between vertices
    with different pairs are dropped. The first iteration gives the lowest indices to high-degree vertices to
    contract the giant component early; the order is otherwise random. The first search has no job limit, because
    traversing that component takes more hops in a larger graph.
    """
    merges, edge_count, jobs = [], 0, SEARCH_JOBS
    for seed in itertools.count():
        candidates = degrees(edges).filter("in_degree > 0 AND out_degree > 0")
        sort_keys = [expr(f"xxhash64({seed}, id)"), "id"]
        if not seed:
            sort_keys.insert(
                0, expr("floor(log10(least(in_degree, out_degree)))").desc()
            )
        indices = materialize(
            candidates.orderBy(*sort_keys).select(
                "id", monotonically_increasing_id().alias("n")
            )
        )
        indexed_edges, totals = materialize_with_totals(
            join_vertex_attributes(edges, indices).distinct()
        )
        edges = indexed_edges.select("src", "dst")

        # Skip the expensive search while pruning sources and sinks alone halves the edge count.
        if 2 * totals["rows"] > edge_count:
            count_before = totals["rows"]
            min_labels, converged = _find_min_labels_bidirectional(
                indexed_edges, indices, jobs if seed else None
            )
            merges.append(min_labels.select("id", "label"))
            cut_edges = join_vertex_attributes(edges, min_labels).filter(
                "src_label <> dst_label"
            )
            if converged:
                cut_edges = cut_edges.filter("src_up = dst_up AND src_down = dst_down")
            cut_edges = cut_edges.selectExpr("src_label AS src", "dst_label AS dst")
            edges, totals = materialize_with_totals(cut_edges.distinct())
            jobs *= 4 if totals["rows"] > POOR_SHRINK * count_before else 1
        edge_count = totals["rows"]
        if not edge_count:
            break
    return _resolve_merges(merges or [edges.toDF("id", "label")])


def _find_min_labels_bidirectional(
    indexed: DataFrame, indices: DataFrame, jobs: int | None
) -> tuple[DataFrame, bool]:
    """Return (id, up, down, label) and whether the search converged. ``label`` is the vertex to merge into.

    A single search covers both directions: node 2n searches upstream of n, and node 2n + 1 downstream. Uses
    ``_propagate_min_labels`` if there is no ``jobs`` limit.
    """
    edges = indexed.selectExpr(
        "stack(2, 2 * src_n, 2 * dst_n, 2 * dst_n + 1, 2 * src_n + 1) AS (src, dst)"
    )
    ids = indices.selectExpr("explode(array(2 * n, 2 * n + 1)) AS id")
    labels, converged = (
        _lowest_reaching(edges, ids, jobs)
        if jobs
        else _propagate_min_labels(edges, ids)
    )
    min_labels = labels.groupBy(expr("id div 2 AS n")).agg(
        expr("max(IF(id % 2 = 0, label div 2, NULL)) AS up"),
        expr("max(IF(id % 2 = 1, label div 2, NULL)) AS down"),
    )
    min_labels = materialize(
        indices.join(min_labels, "n").withColumn("n", expr("IF(up = down, up, n)"))
    )
    return (
        materialize(lookup_join(min_labels, indices.toDF("label", "n"), "n").drop("n")),
        converged,
    )


def _propagate_min_labels(edges: DataFrame, ids: DataFrame) -> tuple[DataFrame, bool]:
    """Propagate labels like ``_lowest_reaching`` until few change. Each hop sends only newly updated labels."""
    with resident_edges(edges, distinct=False, vertices=ids) as graph:
        labels = ids.selectExpr("id", "id AS label", "true AS fresh")
        while True:
            messages = (
                graph.send(labels.filter("fresh"))
                .groupBy("id")
                .agg(expr("min(label) AS offer"))
            )
            labels = graph.align(labels, messages)
            labels = labels.selectExpr(
                "id", "least(label, offer) AS label", "offer < label AS fresh"
            )
            labels, (updated_count, vertex_count) = checkpoint_state(
                labels, "count_if(fresh)", "count(*)"
            )
            if updated_count <= FLOOD_END_SHARE * vertex_count:
                return labels.select("id", "label"), not updated_count


def _lowest_reaching(
    edges: DataFrame, ids: DataFrame, jobs: int
) -> tuple[DataFrame, bool]:
    """Return (id, label) with the minimum upstream id found within ``jobs`` jobs, and whether the labels converged.

    Uses pointer jumping: each vertex keeps a ``far`` pointer to an upstream vertex. Between jobs it adopts that
    vertex's pointer and, if lower, its label, so the distance covered along a directed chain doubles with each job.
    """
    # Self-loops send each vertex its own label, so a hop needs only one join and one aggregation.
    edges_with_loops = edges.union(ids.select("id", "id")).selectExpr(
        "*", "src = dst AS own"
    )
    hop_aggs = [
        expr("min(label) AS label"),
        expr("coalesce(min(IF(own, NULL, far)), id) AS far"),
        expr("min(IF(own, label, NULL)) AS before"),
    ]
    with resident_edges(edges_with_loops, distinct=False) as graph:
        labels = ids.selectExpr("id", "id AS label", "id AS far")
        for job in range(1, jobs + 1):
            for _ in range(HOPS_PER_JOB):
                labels = graph.send(labels).groupBy("id").agg(*hop_aggs)
            labels, totals = materialize_with_totals(
                labels, lowered=expr("count_if(label < before)")
            )
            if not totals["lowered"] or job == jobs:
                break
            upstream = lookup_join(
                labels,
                labels.selectExpr("id AS far", "label AS far_label", "far AS farther"),
                "far",
            )
            pointer_col = "farther" if job % JOBS_PER_SWEEP else "id"
            labels = upstream.selectExpr(
                "id", "least(label, far_label) AS label", f"{pointer_col} AS far"
            )
    return labels.select("id", "label"), not totals["lowered"]
