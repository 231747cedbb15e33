"""HITS hub and authority scores (Kleinberg, "Authoritative sources in a hyperlinked environment", 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from edgewise.operators.degrees import degrees
from edgewise.operators.edges import reverse_edges
from edgewise.operators.pagerank import require_iterations
from edgewise.operators.resident import CachedEdges, resident_edges
from edgewise.plans.workspace import checkpoint, checkpoint_with_totals


def hubs_and_authorities(
    edges: DataFrame, iterations: int = 10, vertices: DataFrame | None = None
) -> DataFrame:
    """Return (id, hub_score, authority_score). Each score sums to 1 if any edge exists. Duplicate edges count once.

    Each iteration sets a vertex's authority score to the sum of its in-neighbors' hub scores, then its hub score to
    the sum of its out-neighbors' authority scores. The edges are cached twice, partitioned by source and by target.
    """
    require_iterations(iterations, at_least=1)
    edges = edges.select("src", "dst")
    with resident_edges(edges) as forward, resident_edges(
        reverse_edges(edges)
    ) as backward:
        all_vertices = checkpoint(degrees(forward.edges, vertices).select("id"))
        hubs = all_vertices.withColumn("score", lit(1.0))
        for _ in range(iterations):
            authorities = _sum_incoming_scores(forward, hubs)
            hubs = _normalize_scores(_sum_incoming_scores(backward, authorities))
        authorities = _normalize_scores(authorities)
    scored = all_vertices.join(hubs.toDF("id", "hub_score"), "id", "left")
    scored = scored.join(authorities.toDF("id", "authority_score"), "id", "left")
    return scored.fillna(0.0, ["hub_score", "authority_score"])


def _sum_incoming_scores(graph: CachedEdges, scores: DataFrame) -> DataFrame:
    return graph.send(scores).groupBy("id").agg(expr("sum(score) AS score"))


def _normalize_scores(scores: DataFrame) -> DataFrame:
    scores, totals = checkpoint_with_totals(
        scores, total=expr("coalesce(sum(score), 1D)")
    )
    return scores.withColumn("score", col("score") / totals["total"])
