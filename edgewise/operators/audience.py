"""Neighborhood operators: follow suggestions, second-degree audiences and follower overlap.

These operators ignore duplicate edges and self-loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from edgewise.operators.edges import simple_edges, drop_self_loops
from edgewise.operators.paths import two_hop_paths
from edgewise.plans.joins import lookup_join
from edgewise.plans.workspace import materialize, materialize_with_totals


def _within_two_hops(edges: DataFrame) -> DataFrame:
    """Return (src, dst, paths, direct) for each vertex pair at most two hops apart.

    Direct edges and two-hop paths are aggregated together to avoid an anti join.
    """
    edges = materialize(simple_edges(edges))
    indirect_paths = two_hop_paths(edges).selectExpr("src", "dst", "false AS direct")
    all_paths = indirect_paths.unionByName(
        edges.selectExpr("src", "dst", "true AS direct")
    )
    return all_paths.groupBy("src", "dst").agg(
        expr("count_if(NOT direct) AS paths"), expr("max(direct) AS direct")
    )


def follow_suggestions(edges: DataFrame, top_k: int = 5) -> DataFrame:
    """Suggest to each vertex the ``top_k`` vertices that it does not follow yet, ranked by two-hop path count.

    Returns (id, place, suggested_id, paths). Spark applies the limit on ``place`` in every task before the shuffle,
    so a vertex's full candidate set is never shuffled to a single partition.
    """
    rank_window = Window.partitionBy("src").orderBy(desc("paths"), "dst")
    ranked = (
        _within_two_hops(edges)
        .filter("NOT direct")
        .withColumn("place", row_number().over(rank_window))
    )
    return ranked.filter(col("place") <= top_k).selectExpr(
        "src AS id", "place", "dst AS suggested_id", "paths"
    )


def two_hop_audience(edges: DataFrame) -> DataFrame:
    """Count the distinct vertices exactly one hop and exactly two hops upstream of each vertex.

    Returns (id, followers, second_degree, audience).
    """
    counts = (
        _within_two_hops(edges)
        .groupBy(col("dst").alias("id"))
        .agg(
            expr("count_if(direct) AS followers"),
            expr("count_if(NOT direct) AS second_degree"),
        )
    )
    return counts.selectExpr("*", "followers + second_degree AS audience")


def audience_overlap(edges: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of the follower sets of each pair of ``watchlist`` ids.

    Returns (low_id, high_id, common_followers, overlap).

    Follower pairs are never generated. Each follower is reduced to the set of watchlist ids that it follows, and
    identical sets are aggregated. The size of each set, like that of the indexed watchlist, is at most about the
    square root of the output row count.
    """
    ids = watchlist.select("id").dropna().distinct()
    indexed_ids, totals = materialize_with_totals(
        ids.withColumn("slot", row_number().over(Window.orderBy("id")))
    )

    follows = lookup_join(
        drop_self_loops(edges), indexed_ids.withColumnRenamed("id", "dst"), "dst"
    )
    followed_sets = follows.groupBy("src").agg(
        expr("sort_array(collect_set(slot)) AS slots")
    )
    # Keep self-pairs (low = high): they give each account's total follower count.
    pair_counts = materialize(
        followed_sets.groupBy("slots")
        .count()
        .selectExpr("slots", "count", "posexplode(slots) AS (position, low)")
        .selectExpr(
            "low", "count", "explode(slice(slots, position + 1, size(slots))) AS high"
        )
        .groupBy("low", "high")
        .agg(expr("sum(count) AS common_followers"))
    )

    pairs = indexed_ids.selectExpr(
        "slot AS low", f"explode(sequence(slot, {totals['rows']})) AS high"
    )
    pairs = pairs.filter("low < high").join(pair_counts, ["low", "high"], "left")
    for side in ("low", "high"):
        follower_counts = pair_counts.filter("low = high").selectExpr(
            side, f"common_followers AS {side}_followers"
        )
        pairs = pairs.join(
            indexed_ids.selectExpr(f"slot AS {side}", f"id AS {side}_id"), side
        )
        pairs = pairs.join(follower_counts, side, "left")
    return pairs.fillna(
        0, ["common_followers", "low_followers", "high_followers"]
    ).selectExpr(
        "low_id",
        "high_id",
        "common_followers",
        "try_divide(common_followers, low_followers + high_followers - common_followers) AS overlap",
    )
