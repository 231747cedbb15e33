"""Directed triangle queries on the ``follows`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators import triangles
from edgewise.queries.inputs import (
    DEGREES_SQL,
    FOLLOW_EDGES_SQL,
    SIMPLE_FOLLOW_EDGES_SQL,
    TRIANGLES_SQL,
    read_follow_edges,
)

USUAL_CAPS = (1_000, 10_000, 50_000, None)


def triangle_list(spark: SparkSession, folder: str) -> DataFrame:
    """List each directed triangle once, starting at its smallest vertex ID."""
    return triangles.triangles(read_follow_edges(spark, folder))


TRIANGLE_LIST_SQL = f"WITH edges AS ({SIMPLE_FOLLOW_EDGES_SQL}) {TRIANGLES_SQL}"


def triangle_count_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Return the directed triangle count and the fraction of two-hop paths that are closed."""
    return triangles.closure(read_follow_edges(spark, folder))


# All two-hop paths in a table or view named ``edges``, each flagged with whether a closing edge exists.
MARKED_PATHS_SQL = """
    SELECT x.src, x.dst AS mid, y.dst, z.src IS NOT NULL AS closed
    FROM edges x JOIN edges y ON x.dst = y.src
        LEFT JOIN (SELECT DISTINCT * FROM edges) z ON z.src = y.dst AND z.dst = x.src
    WHERE x.src <> y.dst"""

TRIANGLE_COUNT_SIMPLE_SQL = f"""
    WITH edges AS ({SIMPLE_FOLLOW_EDGES_SQL})
    SELECT count(*) FILTER (closed) // 3 AS triangles, count(*) AS paths, avg(closed::INT) AS closure
    FROM ({MARKED_PATHS_SQL})"""


def triangle_counts_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Count triangles under each counting rule to show how duplicate edges and self-loops distort the result."""
    return triangles.triangle_counts(read_follow_edges(spark, folder))


# The number of join matches under each counting rule, for a table or view named ``edges``.
HITS_BY_RULE_SQL = """
    WITH once AS (SELECT DISTINCT * FROM edges), plain AS (SELECT * FROM once WHERE src <> dst)
    SELECT 'simple' AS rule, count(*) AS hits FROM plain x JOIN plain y ON x.dst = y.src
        JOIN plain z ON z.src = y.dst AND z.dst = x.src
    UNION ALL SELECT 'walks', count(*) FROM edges x JOIN edges y ON x.dst = y.src
        JOIN edges z ON z.src = y.dst AND z.dst = x.src
    UNION ALL SELECT 'set_probe', count(*) FROM edges x JOIN once y ON x.dst = y.src
        JOIN once z ON z.src = y.dst AND z.dst = x.src
    UNION ALL SELECT 'guarded_semi', count(*) FROM edges x JOIN edges y ON x.dst = y.src
        JOIN plain z ON z.src = y.dst AND z.dst = x.src
    UNION ALL SELECT 'guarded_probe', count(*) FROM edges x JOIN once y ON x.dst = y.src
        JOIN plain z ON z.src = y.dst AND z.dst = x.src"""

TRIANGLE_COUNTS_BY_RULE_SQL = f"""
    WITH edges AS ({FOLLOW_EDGES_SQL})
    SELECT rule, hits, hits // 3 AS triangles FROM ({HITS_BY_RULE_SQL})"""


def closed_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the two-hop paths that are closed by an edge from the destination back to the source."""
    return triangles.closed_paths(read_follow_edges(spark, folder))


CLOSED_PATHS_SQL = f"""
    WITH edges AS ({FOLLOW_EDGES_SQL})
    SELECT src, mid, dst FROM ({MARKED_PATHS_SQL}) WHERE closed"""


def triangles_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's triangle count and the fraction of two-hop paths through it that are closed."""
    counts = triangles.triangles_per_vertex(read_follow_edges(spark, folder))
    return counts.selectExpr("id AS account_id", "triangles", "paths", "closure")


TRIANGLES_PER_ACCOUNT_SQL = f"""
    WITH edges AS ({SIMPLE_FOLLOW_EDGES_SQL})
    SELECT id AS account_id, count(*) FILTER (closed) AS triangles, count(mid) AS paths, avg(closed::INT) AS closure
    FROM ({DEGREES_SQL}) LEFT JOIN ({MARKED_PATHS_SQL}) ON mid = id GROUP BY id"""


def triangles_per_edge(spark: SparkSession, folder: str) -> DataFrame:
    """Measure embeddedness: count each edge's triangles and the two-hop paths from its source to its destination."""
    counts = triangles.triangles_per_edge(read_follow_edges(spark, folder))
    return counts.selectExpr(
        "src AS follower_id", "dst AS followed_id", "triangles", "detours"
    )


TRIANGLES_PER_EDGE_SQL = f"""
    WITH edges AS ({SIMPLE_FOLLOW_EDGES_SQL}),
    routes AS (SELECT x.src, y.dst, count(*) AS paths FROM edges x JOIN edges y ON x.dst = y.src GROUP BY ALL)
    SELECT e.src AS follower_id, e.dst AS followed_id,
        coalesce(back.paths, 0) AS triangles, coalesce(beside.paths, 0) AS detours
    FROM edges e LEFT JOIN routes back ON back.src = e.dst AND back.dst = e.src
        LEFT JOIN routes beside ON beside.src = e.src AND beside.dst = e.dst"""


def closed_triad_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count closed triads by type, to compare cyclic, transitive and mutual follow patterns."""
    return triangles.triad_census(read_follow_edges(spark, folder))


# Each triad type is a two-hop path pattern plus the direction of the tie between its endpoints. Materialize the paths
# first, or the optimizer may reorder the joins and enumerate all pairs of a hub's followers.
CLOSED_TRIAD_CENSUS_SQL = f"""
    WITH edges AS ({SIMPLE_FOLLOW_EDGES_SQL}),
    ties AS (
        SELECT src, dst, if(count(*) = 2, 'mutual', min(way)) AS way
        FROM (SELECT src, dst, 'forward' AS way FROM edges UNION ALL SELECT dst, src, 'back' FROM edges) GROUP BY ALL
    ),
    paths AS MATERIALIZED (
        SELECT x.src, y.dst, x.way AS first_way, y.way AS second_way
        FROM ties x JOIN ties y ON x.dst = y.src WHERE x.way <> 'back' AND y.way <> 'back'
    ),
    kinds AS (
        SELECT first_way, second_way, way, count(*) AS found FROM paths JOIN ties USING (src, dst) GROUP BY ALL
    )
    SELECT triad_type, coalesce(found, 0) // paths_per_triad AS triads
    FROM (VALUES
        ('030C', 'forward', 'forward', 'back', 3), ('030T', 'forward', 'forward', 'forward', 1),
        ('120D', 'forward', 'mutual', 'forward', 2), ('120U', 'mutual', 'forward', 'forward', 2),
        ('120C', 'forward', 'forward', 'mutual', 1), ('210', 'mutual', 'mutual', 'forward', 1),
        ('300', 'mutual', 'mutual', 'mutual', 6)
    ) shapes(triad_type, first_way, second_way, way, paths_per_triad)
    LEFT JOIN kinds USING (first_way, second_way, way)"""


def id_cap_sweep(
    spark: SparkSession, folder: str, caps: Sequence[int | None] = USUAL_CAPS
) -> DataFrame:
    """Count the edges, two-hop walks and triangles under each ID cap, for comparison with the uncapped graph."""
    return triangles.sweep_id_caps(read_follow_edges(spark, folder), caps)


ID_CAP_SWEEP_SQL = " UNION ALL ".join(f"""(
    WITH edges AS (SELECT * FROM ({SIMPLE_FOLLOW_EDGES_SQL}) WHERE greatest(src, dst) <= {cap or 2**63 - 1})
    SELECT '{cap or "none"}' AS cap, count(*) AS accounts, (SELECT count(*) FROM edges) AS edges,
        (SELECT count(*) FROM edges x JOIN edges y ON x.dst = y.src) AS walks,
        (SELECT count(*) FROM ({TRIANGLES_SQL})) AS triangles
    FROM ({DEGREES_SQL}))""" for cap in USUAL_CAPS)
