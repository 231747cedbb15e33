"""Approximations of metrics that are expensive to compute exactly. All sketches are bounded-size Spark built-ins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
)

from edgewise.operators.degrees import degree_distribution
from edgewise.operators.edges import simple_edges, drop_self_loops
from edgewise.operators.resident import resident_edges
from edgewise.operators.triads import TriadIndex
from edgewise.plans.frames import create_local_df
from edgewise.plans.joins import lookup_join
from edgewise.plans.sizing import MAX_SKETCH_TASKS, fits_broadcast
from edgewise.plans.workspace import checkpoint, materialize

# A sample with this many triangles has a relative standard error of at most 1%.
TARGET_SAMPLED_TRIANGLES = 20_000
# At a sampling rate of 1 in 3, the standard error is at most twice the square root of the count, even for small counts.
MAX_SAMPLE_DENSITY = 3
# Reduce the edges per task by this factor when each edge carries a sketch.
SKETCH_WEIGHT = 8


def estimate_distinct_followers(edges: DataFrame, precision: int = 14) -> DataFrame:
    """Return (id, edge_rows, followers_estimate) in one shuffle, using HyperLogLog sketches of 2^precision buckets."""
    estimate = hll_sketch_estimate(hll_sketch_agg("src", precision))
    return edges.groupBy(col("dst").alias("id")).agg(
        expr("count(*) AS edge_rows"),
        least(estimate, expr("count(*)")).alias("followers_estimate"),
    )


def heavy_hitters(edges: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return (id, edges_estimate, total_edges) for targets of at least ``min_share`` of the edges, in a single pass.

    The frequent-items sketch has an error below ``min_share / 4`` for any row order, so there are no false
    negatives, and no false positives below ``min_share / 2``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    sketch = f"approx_top_k(dst, {top_k}, {max_items_tracked}) AS top"
    summary = edges.coalesce(MAX_SKETCH_TASKS).selectExpr(
        sketch, "count(*) AS total_edges"
    )
    candidates = summary.selectExpr(
        "inline(top) AS (id, edges_estimate)", "total_edges"
    )
    return candidates.filter(
        col("edges_estimate") >= 0.75 * min_share * col("total_edges")
    )


def degree_quantiles(
    edges: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return (direction, permille, degree) with the nearest-rank degree quantile for each permille.

    Results are exact because they use the degree histogram, which is smaller than a quantile sketch would be.
    """
    vertex_count = F.max("accounts_at_least").over(Window.partitionBy("direction"))
    return (
        degree_distribution(edges)
        .withColumn("everyone", vertex_count)
        .withColumn("permille", explode(lit(list(permilles))))
        .filter(
            "1000 * (everyone - accounts_at_least + accounts) >= permille * everyone"
        )
        .groupBy("direction", "permille")
        .agg(expr("min(degree) AS degree"))
    )


def estimate_triangle_count(
    edges: DataFrame, seed: int = 42, enough: int = TARGET_SAMPLED_TRIANGLES
) -> DataFrame:
    """Return one row (edges, triangles_estimate) for the simple graph, based on a random sample of its triads.

    Edge sampling would make the estimate depend on the few edges shared by most triangles; see
    ``TriadIndex.sampled_cycles`` for the method used instead. On a large graph the sampling rate starts low and
    increases until the sample contains ``enough`` triangles or the maximum rate is reached.
    """
    index = TriadIndex.of(edges)
    edge_count = index.edge_count
    scale = max(MAX_SAMPLE_DENSITY, edge_count // (20 * enough))
    while (
        sampled := index.sampled_cycles(scale, seed)
    ) < enough and scale > MAX_SAMPLE_DENSITY:
        scale = max(MAX_SAMPLE_DENSITY, scale * max(sampled, 1) // (2 * enough))
    return create_local_df(
        edges.sparkSession,
        [(edge_count, sampled * scale)],
        "edges bigint, triangles_estimate bigint",
    )


def estimate_audience_sizes(
    edges: DataFrame, hops: int = 3, precision: int = 11
) -> DataFrame:
    """Estimate how many other vertices can reach each followed vertex within ``hops`` edges.

    Returns (id, followers, audience_estimate). Each vertex keeps a HyperLogLog sketch of itself and its audience,
    and merges in its followers' sketches once per hop, so paths are never enumerated (Boldi, Rosa and Vigna,
    "HyperANF", 2011). Small graphs use a lookup join against materialized sketches. For large graphs, edges and
    sketches stay co-partitioned and only the messages are shuffled.
    """

    def build_sketches(members: DataFrame) -> DataFrame:
        sketch = hll_sketch_agg("member", precision).alias("sketch")
        return members.groupBy("id").agg(
            sketch, expr("count_if(is_follower) AS followers")
        )

    def merge_sketches(current: DataFrame, messages: DataFrame) -> DataFrame:
        grouped = current.unionByName(messages, allowMissingColumns=True).groupBy("id")
        return grouped.agg(
            hll_union_agg("sketch").alias("sketch"), expr("max(followers) AS followers")
        )

    def compute_estimates(sketches: DataFrame) -> DataFrame:
        estimate = (
            "greatest(hll_sketch_estimate(sketch) - 1, followers) AS audience_estimate"
        )
        return sketches.filter("followers > 0").selectExpr("id", "followers", estimate)

    if fits_broadcast(edges):
        edges = materialize(simple_edges(edges))
        rows = edges.selectExpr(
            "stack(2, dst, src, true, src, src, false) AS (id, member, is_follower)"
        )
        sketches = build_sketches(
            rows.unionByName(
                edges.selectExpr("dst AS id", "dst AS member", "false AS is_follower")
            )
        )
        for _ in range(hops - 1):
            sketches = materialize(sketches)
            messages = lookup_join(
                edges, sketches.selectExpr("id AS src", "sketch"), "src"
            )
            sketches = merge_sketches(
                sketches, messages.selectExpr("dst AS id", "sketch")
            )
        return compute_estimates(sketches)

    with resident_edges(
        drop_self_loops(edges).select("src", "dst"), weight=SKETCH_WEIGHT
    ) as graph:
        members_expr = "stack(3, dst, src, true, dst, dst, false, src, src, false) AS (id, member, is_follower)"
        sketches = one_hop_sketches = checkpoint(
            build_sketches(graph.edges.selectExpr(members_expr))
        )
        for _ in range(hops - 1):
            # Followers' sketches cover everything but the vertex itself, so merging its small one-hop sketch suffices.
            sketches = merge_sketches(
                one_hop_sketches, graph.send(sketches.select("id", "sketch"))
            )
        return materialize(compute_estimates(sketches))
