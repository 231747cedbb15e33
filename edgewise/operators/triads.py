"""Enumeration of triads (triples of pairwise adjacent vertices), the basis of all triangle operators.

A three-way self-join of the edges would enumerate every two-hop path, and a hub has in-degree times out-degree
of those. Instead, vertices are ordered by degree and each triad is generated only from its lowest-ordered vertex,
using its higher-ordered neighbors. With E edges, no vertex has more than sqrt(2E) such neighbors and a hub has
almost none, so the cost is O(E^1.5) for any graph and near linear for social graphs (Suri and Vassilvitskii,
"Counting triangles and the curse of the last reducer", 2011).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from edgewise.functions import draws
from edgewise.operators.degrees import degrees
from edgewise.operators.edges import join_vertex_attributes
from edgewise.plans.frames import total
from edgewise.plans.joins import many_to_many_join, lookup_join
from edgewise.plans.skew import LEFT_TO_SPARK, Salt
from edgewise.plans.workspace import (
    materialize,
    materialize_if_large,
    materialize_with_totals,
)

# Vertices up to this degree are ordered by id alone, which keeps most vertices out of the degree table.
LOW_DEGREE_THRESHOLD = 16


@dataclass(frozen=True)
class TriadIndex:
    """A materialized graph index for triad enumeration. Build it once with ``of`` and reuse it across queries.

    ``pairs`` has the columns of ``edges.linked_pairs``, except that ``u`` is the lower endpoint in degree order.
    ``edge_count`` excludes duplicate edges and self-loops. ``strategy`` is a join strategy from ``plans.joins``.
    """

    pairs: DataFrame
    pair_count: int
    edge_count: int
    strategy: str = "auto"

    @classmethod
    def of(cls, edges: DataFrame, strategy: str = "auto") -> TriadIndex:
        edges = edges.select("src", "dst")
        high_degrees = degrees(edges).selectExpr(
            "id", "in_degree + out_degree AS degree"
        )
        high_degrees = materialize_if_large(
            high_degrees.filter(col("degree") > LOW_DEGREE_THRESHOLD)
        )
        pairs, totals = materialize_with_totals(
            join_vertex_attributes(edges, high_degrees, "left")
            .fillna(0, ["src_degree", "dst_degree"])
            .selectExpr(
                "*",
                "src_degree < dst_degree OR (src_degree = dst_degree AND src <= dst) AS upward",
            )
            .groupBy(
                expr("IF(upward, src, dst) AS u"), expr("IF(upward, dst, src) AS v")
            )
            .agg(
                expr("count_if(upward) AS uv"),
                expr("count_if(NOT upward OR src = dst) AS vu"),
                expr("max(least(src_degree, dst_degree)) AS u_degree"),
                expr("max(greatest(src_degree, dst_degree)) AS v_degree"),
            ),
            edges=total("IF(u = v, 0, int(uv > 0) + int(vu > 0))", "edges"),
        )
        return cls(pairs, totals["rows"], totals["edges"], strategy)

    def edges(self) -> DataFrame:
        """Return (src, dst, is_mutual) for each distinct edge, excluding self-loops."""
        directions_sql = "stack(2, u, v, uv > 0, vu > 0, v, u, vu > 0, uv > 0) AS (src, dst, present, is_mutual)"
        return (
            self.pairs.filter("u <> v")
            .selectExpr(directions_sql)
            .filter("present")
            .drop("present")
        )

    def triads(self, only: str = "true") -> DataFrame:
        """Return (x, y, z, xy, yx, xz, zx, yz, zy) per triad, with the multiplicities of its six possible edges.

        ``only`` is a SQL predicate on the edges of x, applied before the join that looks up the third pair.
        """
        pairs = self.pairs.filter("u <> v")
        xy_pairs = pairs.selectExpr(
            "u AS x", "v AS y", "uv AS xy", "vu AS yx", "v_degree AS y_degree"
        )
        xz_pairs = pairs.selectExpr(
            "u AS x", "v AS z", "uv AS xz", "vu AS zx", "v_degree AS z_degree"
        )
        wedges = (
            many_to_many_join(xy_pairs, xz_pairs, "x", self.strategy, mirrored=True)
            .filter("y_degree < z_degree OR (y_degree = z_degree AND y < z)")
            .filter(only)
            .drop("z_degree")
        )
        # A pair closes at most one wedge per neighbor of y, so y_degree identifies hot keys without counting wedges.
        yz_pairs = pairs.selectExpr(
            "u AS y", "v AS z", "uv AS yz", "vu AS zy", "u_degree AS y_degree"
        )
        salt = Salt.for_at_most(pairs.sparkSession, "y_degree", self.pair_count)
        closed_wedges = lookup_join(
            wedges, yz_pairs, ["y", "z"], strategy=self.strategy, salt=salt
        )
        return closed_wedges.select("x", "y", "z", "xy", "yx", "xz", "zx", "yz", "zy")

    def cycles(self) -> DataFrame:
        """Return (a, b, c, ab, bc, ca) once per directed cycle of three distinct vertices, in arbitrary rotation."""
        directions_sql = "stack(2, x, y, z, xy, yz, zx, x, z, y, xz, zy, yx) AS (a, b, c, ab, bc, ca)"
        candidates = self.triads(only="(zx > 0 AND xy > 0) OR (yx > 0 AND xz > 0)")
        return candidates.selectExpr(directions_sql).filter(
            "ab > 0 AND bc > 0 AND ca > 0"
        )

    def sampled_cycles(self, num_buckets: int, seed: int) -> int:
        """Count the ``cycles`` in a random sample of about 1 / ``num_buckets`` of the triads.

        Pairs are assigned to random buckets and combined only within a bucket, so triads are sampled pairwise
        independently. The pairs are shuffled once. The few sampled wedges are then broadcast and joined to the
        pairs that could close them.
        """
        buckets = self.pairs.filter("u <> v").groupBy(
            "u", draws.random_bucket(num_buckets, seed, "u", "v")
        )
        buckets = buckets.agg(
            expr(
                "sort_array(collect_list(struct(v_degree, v, uv > 0 AS to, vu > 0 AS fro))) AS later"
            )
        )
        wedges = (
            buckets.filter("size(later) > 1")
            .selectExpr("later", "posexplode(later) AS (place, y)")
            .selectExpr("y", "explode(slice(later, place + 2, size(later))) AS z")
            .selectExpr(
                "y.v AS u",
                "z.v AS v",
                "z.fro AND y.to AS lacks_uv",
                "y.fro AND z.to AS lacks_vu",
            )
            .filter("lacks_uv OR lacks_vu")
            .groupBy("u", "v")
            .agg(
                expr("count_if(lacks_uv) AS lack_uv"),
                expr("count_if(lacks_vu) AS lack_vu"),
            )
        )
        closing_pairs = lookup_join(
            self.pairs,
            materialize(wedges),
            ["u", "v"],
            strategy="broadcast",
            salt=LEFT_TO_SPARK,
        )
        return (
            closing_pairs.agg(
                total("IF(uv > 0, lack_uv, 0) + IF(vu > 0, lack_vu, 0)", "cycles")
            )
            .first()
            .cycles
        )

    def closed_walks(self) -> DataFrame:
        """Return each distinct closed walk src -> mid -> dst -> src, with the edge multiplicity of each hop.

        The columns are (src, mid, dst, first_hop, second_hop, closing_hop). Besides all rotations of the cycles,
        this includes walks with a self-loop: one loop plus a round trip to a mutual neighbor, or three loops.
        """
        self_loops = self.pairs.filter("u = v").selectExpr("u AS a", "uv AS ab")
        mutual_pairs = self.pairs.filter("u <> v AND uv > 0 AND vu > 0")
        round_trips = mutual_pairs.selectExpr(
            "stack(2, u, v, uv, vu, v, u, vu, uv) AS (a, c, bc, ca)"
        )
        self_loop_walks = lookup_join(round_trips, self_loops, "a").withColumn(
            "b", col("a")
        )
        rotations_sql = (
            "stack(3, a, b, c, ab, bc, ca, b, c, a, bc, ca, ab, c, a, b, ca, ab, bc)"
            " AS (src, mid, dst, first_hop, second_hop, closing_hop)"
        )
        walks = self.cycles().unionByName(self_loop_walks).selectExpr(rotations_sql)
        return walks.union(self_loops.select("a", "a", "a", "ab", "ab", "ab"))
