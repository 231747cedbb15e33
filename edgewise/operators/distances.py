"""Shortest path distances, measured in hops."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from edgewise.operators.edges import distinct_vertices, drop_self_loops
from edgewise.operators.paths import two_hop_cardinality
from edgewise.operators.resident import resident_edges
from edgewise.plans.frames import union_all
from edgewise.plans.joins import many_to_many_join, lookup_join
from edgewise.plans.sizing import MAX_TASK_ROWS
from edgewise.plans.workspace import checkpoint_with_totals, materialize

# Number of BFS steps before the visited part of the graph is pruned.
STEPS_PER_PHASE = 8
# Maximum factor by which the stride grows between phases.
STRIDE_GROWTH = 8


@dataclass(frozen=True)
class _Routes:
    """All shortest paths of at most ``stride`` edges as (src, dst, length), directed away from the targets."""

    table: DataFrame
    stride: int = 1


def hops_to_nearest(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (id, hops, nearest_id) with the shortest distance from each vertex to any of the ``targets``.

    ``nearest_id`` is the smallest target id at that distance; both are null if no path exists. Self-loops are
    ignored. Runs a multi-source breadth-first search (BFS) from the targets over reversed edges. The first phase
    covers a typical social graph. Any remainder, such as a long chain, is sparse and is traversed many hops per step.
    """
    routes = _Routes(
        drop_self_loops(edges).selectExpr("dst AS src", "src AS dst", "1 AS length")
    )
    vertices = unvisited = materialize(distinct_vertices(routes.table))
    sources = vertices.join(targets.select("id").distinct(), "id", "left_semi")
    frontier = materialize(sources.selectExpr("id", "0 AS hops", "id AS nearest_id"))
    results, radius = [frontier], 0
    while True:
        visited, radius, finished = _run_bfs_phase(routes, frontier, unvisited, radius)
        results.append(visited)
        if finished:
            return vertices.join(union_all(results), "id", "left")
        unvisited = materialize(
            unvisited.join(visited.unionByName(frontier), "id", "left_anti")
        )
        frontier = visited.filter(col("hops") == radius)
        routes = _extend_stride(_prune_routes(routes, frontier, unvisited))


def _run_bfs_phase(
    routes: _Routes, frontier: DataFrame, unvisited: DataFrame, radius: int
) -> tuple[DataFrame, int, bool]:
    """Run one phase from the frontier at ``radius`` hops. Return (newly visited vertices, new radius, finished)."""
    # At stride 1 all routes have the same length, so a scalar min avoids the sort that a struct min requires.
    nearest_expr = "min(struct(length, nearest_id))"
    if routes.stride == 1:
        nearest_expr = "struct(1 AS length, min(nearest_id) AS nearest_id)"
    layers = []
    with resident_edges(routes.table, distinct=False) as graph:
        unvisited, layer = unvisited.repartition("id"), frontier
        for _ in range(STEPS_PER_PHASE):
            unvisited = graph.align(unvisited, layer, "left_anti")
            nearest = (
                graph.send(frontier).groupBy("id").agg(expr(f"{nearest_expr} AS best"))
            )
            nearest = nearest.selectExpr(
                "id", f"{radius} + best.length AS hops", "best.nearest_id"
            )
            radius += routes.stride
            layer, totals = checkpoint_with_totals(
                graph.align(nearest, unvisited, "left_semi"), farthest=F.max("hops")
            )
            layers.append(layer)
            if totals["farthest"] != radius:
                return union_all(layers), radius, True
            frontier = layer.filter(col("hops") == radius)
    return materialize(union_all(layers).hint("rebalance")), radius, False


def _prune_routes(
    routes: _Routes, frontier: DataFrame, unvisited: DataFrame
) -> _Routes:
    """Keep only the routes from a frontier or unvisited vertex to an unvisited vertex."""
    sources = unvisited.unionByName(frontier.select("id"))
    table = lookup_join(routes.table, unvisited.toDF("dst"), "dst", "left_semi")
    table = lookup_join(
        table, sources.toDF("src"), "src", "left_semi", keys_like=routes.table
    )
    return _Routes(materialize(table.distinct()), routes.stride)


def _extend_stride(routes: _Routes) -> _Routes:
    """Double the stride, within ``STRIDE_GROWTH``, while the routes' self-join fits in one task per core."""
    table, stride = routes.table, routes.stride
    max_join_rows = MAX_TASK_ROWS * table.sparkSession.sparkContext.defaultParallelism
    while (
        stride < routes.stride * STRIDE_GROWTH
        and 0 < two_hop_cardinality(table).first().walks <= max_join_rows
    ):
        first_leg = table.selectExpr("src", "dst AS mid", "length AS first_length")
        joined = many_to_many_join(
            first_leg, table.withColumnRenamed("src", "mid"), "mid"
        ).filter("src <> dst")
        extended = table.unionByName(
            joined.selectExpr("src", "dst", "first_length + length AS length")
        )
        table = materialize(
            extended.groupBy("src", "dst").agg(F.min("length").alias("length"))
        )
        stride = 2 * stride
    return _Routes(table, stride)
