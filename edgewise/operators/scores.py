"""Utilities for loading and inspecting rank vectors: (id, rank) DataFrames with one row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from edgewise.operators.degrees import degrees, with_follower_rank
from edgewise.operators.edges import drop_self_loops
from edgewise.operators.pagerank import DAMPING, pagerank
from edgewise.operators.triads import TriadIndex
from edgewise.operators.triangles import triangles_per_vertex
from edgewise.plans.frames import top_rows, total
from edgewise.plans.joins import lookup_join
from edgewise.plans.workspace import materialize

# Fallback for pages with a missing or invalid rank.
DEFAULT_RANK = 1.0


def as_ranks(df: DataFrame, id_column: str, score_column: str) -> DataFrame:
    """Convert stored scores to a rank vector, replacing null, negative and non-finite scores with the default."""
    score = col(score_column)
    rank = when((score >= 0) & (score < float("inf")), score).otherwise(DEFAULT_RANK)
    return df.select(col(id_column).alias("id"), rank.alias("rank"))


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return (src, dst, contribution), splitting each source's rank evenly across its distinct out-links."""
    links = edges.select("src", "dst").distinct()
    sources = links.groupBy(col("src").alias("id")).count().join(ranks, "id", "left")
    contributions = sources.fillna(DEFAULT_RANK, ["rank"]).selectExpr(
        "id AS src", "rank / count AS contribution"
    )
    return lookup_join(links, materialize(contributions), "src", keys_like=edges)


def dangling_mass(
    edges: DataFrame, ranks: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Return one row (page_count, dangling_count, mass, share_per_page) for the rank on pages without out-links.

    Pages are all edge endpoints plus the ids in ``ranks``. ``share_per_page`` is the rank that one iteration
    redistributes to each page.
    """
    pages = (
        degrees(edges)
        .join(ranks, "id", "full")
        .fillna({"out_degree": 0, "rank": DEFAULT_RANK})
    )
    totals = pages.agg(
        expr("count(*) AS page_count"),
        expr("count_if(out_degree = 0) AS dangling_count"),
        total("IF(out_degree = 0, rank, 0D)", "mass"),
    )
    return totals.withColumn(
        "share_per_page", try_divide(damping * col("mass"), col("page_count"))
    )


def lookup_ranks(ranks: DataFrame, ids: DataFrame) -> DataFrame:
    """Return (id, rank) for each distinct requested id. Unknown ids get a null rank."""
    ids = ids.select("id").dropna().distinct()
    return ids.join(ranks.join(ids, "id", "left_semi"), "id", "left")


def first_by_id(ranks: DataFrame, count: int = 100) -> DataFrame:
    """Return the ``count`` rows with the lowest ids, regardless of rank."""
    return ranks.orderBy("id").limit(count)


def rank_checksum(ranks: DataFrame, count: int | None = 100) -> DataFrame:
    """Return one row (total) with the rank sum of the ``count`` lowest ids, or of all pages if it is ``None``."""
    return (ranks if count is None else first_by_id(ranks, count)).agg(
        total("rank", "total")
    )


def head_with_totals(ranks: DataFrame, count: int = 100) -> DataFrame:
    """Return ``first_by_id`` with the rank sum of those rows (``head_total``) and of all rows (``grand_total``)."""
    return first_by_id(ranks, count).withColumns(
        {
            "head_total": F.sum("rank").over(Window.partitionBy()),
            "grand_total": rank_checksum(ranks, None).scalar(),
        }
    )


def rank_influencers(
    edges: DataFrame, count: int = 100, iterations: int = 10
) -> DataFrame:
    """Return (place, id, rank, followers, follower_place, triangles) for the simple graph's top-ranked vertices.

    Ranks are compared at six decimal places so that floating-point summation order cannot break ties.
    """
    edges = drop_self_loops(edges)
    vertex_stats = materialize(
        triangles_per_vertex(TriadIndex.of(edges)).select(
            "id", "followers", "triangles"
        )
    )
    top_vertices = top_rows(
        pagerank(edges, iterations), count, F.round("rank", 6).desc(), "id"
    )
    report = with_follower_rank(top_vertices.join(vertex_stats, "id"), vertex_stats)
    return report.select(
        "place", "id", "rank", "followers", "follower_place", "triangles"
    )
