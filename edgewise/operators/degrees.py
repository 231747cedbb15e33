"""Follower counts and other degree statistics. Map-side aggregation prevents skew from high-degree vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr

from edgewise.operators.edges import as_edges, linked_pairs, drop_self_loops
from edgewise.plans.frames import cross_join_summaries, top_rows, total
from edgewise.plans.joins import lookup_join


def follower_counts(edges: DataFrame, with_distinct: bool = False) -> DataFrame:
    """Return (id, followers) for each vertex with incoming edges, counting duplicates and self-loops.

    ``with_distinct`` adds ``distinct_followers``, the number of distinct sources.
    """
    aggs = [expr("count(*) AS followers")]
    if with_distinct:
        aggs.append(expr("count(DISTINCT src) AS distinct_followers"))
    return edges.groupBy(col("dst").alias("id")).agg(*aggs)


def _edge_endpoints(edges: DataFrame, vertices: DataFrame | None) -> DataFrame:
    """Return (id, incoming) for both endpoints of every edge. ``incoming`` is null for rows from ``vertices``."""
    endpoints = edges.selectExpr("stack(2, src, false, dst, true) AS (id, incoming)")
    return (
        endpoints
        if vertices is None
        else endpoints.unionByName(vertices.select("id"), allowMissingColumns=True)
    )


def degrees(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return (id, in_degree, out_degree) for every id in ``edges`` or ``vertices``, counting duplicate edges."""
    grouped = _edge_endpoints(edges, vertices).groupBy("id")
    return grouped.agg(
        expr("count_if(incoming) AS in_degree"),
        expr("count_if(NOT incoming) AS out_degree"),
    )


def neighbor_counts(pairs: DataFrame) -> DataFrame:
    """Count each vertex's distinct neighbors from the output of ``linked_pairs``, excluding self-loops.

    Returns (id, followers, following, mutual, paths), where ``paths`` counts the two-hop paths through the vertex
    that have distinct endpoints.
    """
    rows = pairs.filter("u <> v").selectExpr(
        "stack(2, u, vu > 0, uv > 0, v, uv > 0, vu > 0) AS (id, inward, outward)"
    )
    counts = rows.groupBy("id").agg(
        expr("count_if(inward) AS followers"),
        expr("count_if(outward) AS following"),
        expr("count_if(inward AND outward) AS mutual"),
    )
    return counts.selectExpr("*", "followers * following - mutual AS paths")


def dangling_vertices(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return (id, in_degree, is_listed) for every id in ``edges`` or ``vertices`` that has no outgoing edges."""
    counts = (
        _edge_endpoints(edges, vertices)
        .groupBy("id")
        .agg(
            expr("count_if(incoming) AS in_degree"),
            expr("count_if(NOT incoming) AS out_degree"),
            expr("any(incoming IS NULL) AS is_listed"),
        )
    )
    return counts.filter("out_degree = 0").drop("out_degree")


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return the degree histogram with reverse cumulative counts: (direction, degree, accounts, accounts_at_least).

    The window input is small: one row per distinct degree, which is at most sqrt(2E) + 1 rows for E edges.
    """
    unpivoted = degrees(edges).selectExpr(
        "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
    )
    histogram = unpivoted.groupBy("direction", "degree").agg(
        expr("count(*) AS accounts")
    )
    degree_window = Window.partitionBy("direction").orderBy(desc("degree"))
    return histogram.withColumn(
        "accounts_at_least", F.sum("accounts").over(degree_window)
    )


def top_followed(edges: DataFrame, count: int = 100) -> DataFrame:
    """Return (place, id, followers, edge_share) for the most followed vertices, breaking ties by ascending id."""
    counts = follower_counts(edges)
    total_edges = counts.agg(F.sum("followers")).scalar()
    top = top_rows(counts, count, desc("followers"), "id")
    return top.withColumn("edge_share", col("followers") / total_edges)


def with_follower_rank(vertices: DataFrame, all_vertices: DataFrame) -> DataFrame:
    """Add the rank ``follower_place``: 1 plus the number of rows in ``all_vertices`` with more ``followers``.

    Ranks are computed from a histogram of follower counts, which is as small as the one in ``degree_distribution``.
    """
    histogram = all_vertices.groupBy("followers").count()
    cumulative_count = F.sum("count").over(Window.orderBy(desc("followers")))
    ranks = histogram.select(
        "followers", (cumulative_count - col("count") + 1).alias("follower_place")
    )
    return lookup_join(vertices, ranks, "followers")


def profile_edge_table(table: DataFrame, src: str, dst: str) -> DataFrame:
    """Return a one-row profile that reconciles a raw table's row counts and summarizes the cleaned simple graph."""
    row_stats = table.agg(
        expr("count(*) AS total_rows"),
        count_if(col(src).isNull() | col(dst).isNull()).alias("null_rows"),
        count_if(col(src) == col(dst)).alias("self_rows"),
    )
    graph_stats = neighbor_counts(
        linked_pairs(drop_self_loops(as_edges(table, src, dst)))
    ).agg(
        total("followers", "edges"),
        total("mutual", "returned_edges"),
        expr("count(*) AS accounts"),
        expr("count_if(followers = 0) AS without_followers"),
        expr("count_if(following = 0) AS following_nobody"),
    )
    return cross_join_summaries(row_stats, graph_stats).selectExpr(
        "total_rows",
        "null_rows",
        "self_rows",
        "total_rows - null_rows - self_rows - edges AS repeated_rows",
        "edges",
        "accounts",
        "without_followers",
        "following_nobody",
        "try_divide(returned_edges, edges) AS reciprocity",
    )
