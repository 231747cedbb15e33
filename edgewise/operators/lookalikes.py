"""Find vertices with similar follower sets. Duplicate edges and self-loops are ignored.

A naive self-join on follower is quadratic in the maximum out-degree. Prefix filtering avoids this: with followers
ordered by ascending out-degree, two sufficiently similar vertices must share a follower in their prefixes (Bayardo,
Ma and Srikant, "Scaling up all pairs similarity search", 2007). Only prefix followers generate candidate pairs,
which are then verified against the full follower sets.

A bitmap filter prunes most candidates before verification. Each follower sets one of 64 bits in a vertex's signature,
and each bit that differs between two signatures implies an unshared follower (Sandes, Teodoro and Melo, "Bitmap
filter", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, desc, expr

from edgewise.operators.edges import simple_edges
from edgewise.plans.joins import many_to_many_join, lookup_join, filter_by_keys
from edgewise.plans.skew import LEFT_TO_SPARK
from edgewise.plans.workspace import materialize


def find_similar_pairs(
    edges: DataFrame, percent: int = 50, min_common: int = 3
) -> DataFrame:
    """Return (low_id, high_id, common_followers, similarity) for every pair of vertices with similar followers.

    A pair must have at least ``min_common`` common followers and a Jaccard similarity of at least ``percent`` percent.
    """
    if not 0 < percent <= 100 or min_common < 1:
        raise ValueError("percent must be between 1 and 100, and min_common positive")
    edges = materialize(simple_edges(edges))
    candidates = materialize(_generate_candidate_pairs(edges, percent, min_common))
    edges = materialize(
        filter_by_keys(
            edges, candidates.selectExpr("explode(array(small, large)) AS dst"), "dst"
        )
    )
    edges = edges.select("src", "dst")

    followers = many_to_many_join(candidates, edges.toDF("src", "small"), "small")
    shared = lookup_join(
        followers,
        edges.toDF("src", "large"),
        ["src", "large"],
        "left_semi",
        salt=LEFT_TO_SPARK,
    )
    overlaps = shared.groupBy("small", "large").agg(
        expr("count(*) AS common"),
        expr("max(small_size + large_size) - count(*) AS either"),
    )
    return overlaps.filter(
        f"common >= {min_common} AND 100 * common >= {percent} * either"
    ).selectExpr(
        "least(small, large) AS low_id",
        "greatest(small, large) AS high_id",
        "common AS common_followers",
        "common / either AS similarity",
    )


def _generate_candidate_pairs(
    edges: DataFrame, percent: int, min_common: int
) -> DataFrame:
    """Return (small, small_size, large, large_size) for candidate pairs that pass the size and bitmap filters."""
    prefixes = materialize(_select_prefix_followers(edges, percent, min_common))
    sides = [
        prefixes.toDF("src", side, f"{side}_size", f"{side}_bits")
        for side in ("small", "large")
    ]
    bounds = "small_size - bit_count(small_bits & ~large_bits), large_size - bit_count(large_bits & ~small_bits)"
    return (
        many_to_many_join(*sides, "src")
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .withColumn("most", expr(f"least({bounds})"))
        .filter(
            f"most >= {min_common} AND 100 * most >= {percent} * (small_size + large_size - most)"
        )
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )


def _select_prefix_followers(
    edges: DataFrame, percent: int, min_common: int
) -> DataFrame:
    """Return (src, dst, size, bits) for the followers in each vertex's prefix.

    A follower is in the prefix if enough followers of equal or higher out-degree remain to meet the thresholds.
    Ranking uses an out-degree histogram, so a high-degree vertex's followers are never sorted in a single task.
    """
    out_degrees = edges.groupBy("src").agg(expr("count(*) AS busyness"))
    edges_with_degree = materialize(lookup_join(edges, out_degrees, "src"))
    signature = expr("bit_or(shiftleft(1L, int(pmod(xxhash64(src), 64)))) AS bits")
    vertex_window = Window.partitionBy("dst")
    buckets = edges_with_degree.groupBy("dst", "busyness").agg(
        expr("count(*) AS count"), signature
    )
    buckets = buckets.select(
        "dst",
        "busyness",
        F.sum("count").over(vertex_window.orderBy(desc("busyness"))).alias("rest"),
        F.sum("count").over(vertex_window).alias("size"),
        bit_or("bits").over(vertex_window).alias("bits"),
    )
    prefix_buckets = buckets.filter(
        f"busyness > 1 AND rest >= {min_common} AND 100 * rest >= {percent} * size"
    )
    cutoffs = materialize(
        prefix_buckets.groupBy("dst", "size", "bits").agg(
            expr("max(busyness) AS busiest")
        )
    )
    edges_with_cutoff = lookup_join(
        edges_with_degree.filter("busyness > 1"), cutoffs, "dst"
    )
    return edges_with_cutoff.filter("busyness <= busiest").select(
        "src", "dst", "size", "bits"
    )
