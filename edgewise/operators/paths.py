"""Enumerate two-hop paths, and count paths and longer walks without enumerating them.

A *walk* is any sequence of consecutive edges. A *path* is a two-hop walk that does not return to its start.
Unless documented otherwise, duplicate edges produce separate walks and self-loops are treated as ordinary edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from edgewise.operators.degrees import degrees
from edgewise.operators.edges import (
    adjacency_lists,
    distinct_edges,
    linked_pairs,
    reverse_edges,
)
from edgewise.plans.frames import top_rows, total, union_all
from edgewise.plans.joins import many_to_many_join, list_lookup_join, lookup_join
from edgewise.plans.workspace import materialize


def two_hop_paths(
    edges: DataFrame,
    round_trips: bool = False,
    strategy: str = "auto",
    onward: DataFrame | None = None,
) -> DataFrame:
    """Return (src, mid, dst) for each pair of consecutive edges, including a -> b -> a if ``round_trips`` is set.

    If provided, ``onward`` supplies the edges for the second hop.
    """
    onward = edges if onward is None else onward
    first_hop = edges.selectExpr("src", "dst AS mid")
    second_hop = onward.selectExpr("src AS mid", "dst")
    walks = many_to_many_join(first_hop, second_hop, "mid", strategy).select(
        "src", "mid", "dst"
    )
    return walks if round_trips else walks.filter("src <> dst")


def two_hop_pair_counts(edges: DataFrame, strategy: str = "auto") -> DataFrame:
    """Return (src, dst, paths) for every pair with a path. Duplicate edges collapse into weights before the join."""
    weighted = materialize(distinct_edges(edges))
    first_hop = weighted.selectExpr("src", "dst AS mid", "copies AS first_copies")
    second_hop = weighted.selectExpr("src AS mid", "dst", "copies AS second_copies")
    paths = many_to_many_join(first_hop, second_hop, "mid", strategy).filter(
        "src <> dst"
    )
    return paths.groupBy("src", "dst").agg(
        F.expr("sum(first_copies * second_copies) AS paths")
    )


def two_hop_neighbors(edges: DataFrame) -> DataFrame:
    """Return (src, mid, neighbors): each edge with its target's adjacency list. Drops edges to dangling vertices."""
    adjacency = adjacency_lists(edges).withColumnRenamed("id", "mid")
    joined = list_lookup_join(
        edges.selectExpr("src", "dst AS mid"),
        adjacency,
        "mid",
        edges.selectExpr("src AS mid"),
    )
    return joined.select("src", "mid", "neighbors")


def mark_closed(
    paths: DataFrame, edges: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Add a ``closed`` flag that is true if an edge leads from the path's ``dst`` back to its ``src``."""
    closing_edges = (
        reverse_edges(edges)
        .select("src", "dst")
        .distinct()
        .withColumn("closed", lit(True))
    )
    joined = lookup_join(
        paths, closing_edges, ["src", "dst"], "left", strategy=strategy
    )
    return joined.select(*paths.columns, col("closed").isNotNull().alias("closed"))


def two_hop_cardinality(edges: DataFrame) -> DataFrame:
    """Return one row (edges, walks), counting two-hop walks as sum(in_degree * out_degree) to avoid a join."""
    return degrees(edges).agg(
        total("in_degree", "edges"), total("in_degree * out_degree", "walks")
    )


def two_hop_path_count(edges: DataFrame) -> DataFrame:
    """Return one row (paths): the sum over all edges of the target's distinct out-neighbors other than the source."""
    return count_paths_from_pairs(linked_pairs(edges))


def count_paths_from_pairs(pairs: DataFrame) -> DataFrame:
    """Compute ``two_hop_path_count`` from ``linked_pairs``: in-degree times distinct targets, minus round trips."""
    rows = pairs.selectExpr(
        "stack(2, u, vu, uv > 0, true, v, uv, vu > 0, u <> v) AS (id, arrivals, onward, counts)"
    )
    paths_expr = (
        "sum(arrivals) * count_if(onward) - sum(IF(onward, arrivals, 0)) AS paths"
    )
    return (
        rows.filter("counts")
        .groupBy("id")
        .agg(F.expr(paths_expr))
        .agg(total("paths", "paths"))
    )


def two_hop_hubs(edges: DataFrame, count: int = 100) -> DataFrame:
    """Return (place, id, in_degree, out_degree, walks, running_share) for the top middle vertices by walk count."""
    mid_vertices = (
        degrees(edges)
        .selectExpr("*", "in_degree * out_degree AS walks")
        .filter("walks > 0")
    )
    total_walks = mid_vertices.agg(F.sum("walks")).scalar()
    top = top_rows(mid_vertices, count, desc("walks"), "id")
    return top.withColumn(
        "running_share", F.sum("walks").over(Window.orderBy("place")) / total_walks
    )


def walk_counts(edges: DataFrame, max_hops: int = 4) -> DataFrame:
    """Return (hops, walks) for 1 to ``max_hops`` hops, with counts as exact decimals.

    The only state is the number of walks ending at each vertex, so each hop costs one pass over the edges
    regardless of the number of walks.
    """
    sources = degrees(edges).filter("out_degree > 0")
    sources = materialize(
        sources.selectExpr(
            "id", "out_degree", "CAST(in_degree AS decimal(38, 0)) AS ending"
        )
    )

    def sum_walks(hops: int, vertices: DataFrame, expr: str) -> DataFrame:
        return vertices.selectExpr(
            f"{hops} AS hops",
            f"CAST(coalesce(sum({expr}), 0) AS decimal(38, 0)) AS walks",
        )

    counts = [sum_walks(1, sources, "out_degree")]
    frontier = sources
    for hops in range(2, max_hops + 1):
        if hops > 2:
            messages = lookup_join(
                edges, frontier.selectExpr("id AS src", "ending"), "src"
            )
            incoming_counts = messages.groupBy(col("dst").alias("id")).agg(
                F.expr("sum(ending) AS ending")
            )
            frontier = incoming_counts.join(sources.drop("ending"), "id")
            if hops < max_hops:
                frontier = materialize(frontier)
        counts.append(sum_walks(hops, frontier, "ending * out_degree"))
    return union_all(counts)
