"""Build, clean and reshape edge tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType

from edgewise.functions.parsing import to_long
from edgewise.plans.joins import lookup_join
from edgewise.plans.workspace import materialize_if_large


def as_edges(table: DataFrame, src: str, dst: str) -> DataFrame:
    """Build an edge table from two columns of any table, dropping rows with a null id."""
    return table.select(col(src).alias("src"), col(dst).alias("dst")).filter(
        "src IS NOT NULL AND dst IS NOT NULL"
    )


def cap_ids(edges: DataFrame, max_id: int | None, inclusive: bool = True) -> DataFrame:
    """Keep edges with both ids at most ``max_id`` (below it if not ``inclusive``), or all edges if it is None.

    String ids are compared numerically but returned unchanged. Non-numeric ids are dropped whenever a cap is set.
    """
    if max_id is None:
        return edges

    def is_within_cap(name: str) -> Column:
        numeric_id = (
            to_long(col(name))
            if isinstance(edges.schema[name].dataType, StringType)
            else col(name)
        )
        return numeric_id <= max_id if inclusive else numeric_id < max_id

    return edges.filter(is_within_cap("src") & is_within_cap("dst"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges into (src, dst, copies), where ``copies`` is the edge's input row count."""
    return edges.groupBy("src", "dst").agg(expr("count(*) AS copies"))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop edges from a vertex to itself."""
    return edges.filter("src <> dst")


def simple_edges(edges: DataFrame) -> DataFrame:
    """Return (src, dst) without duplicate edges or self-loops."""
    return drop_self_loops(edges).select("src", "dst").distinct()


def distinct_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as (id)."""
    return edges.selectExpr("explode(array(src, dst)) AS id").distinct()


def join_vertex_attributes(
    edges: DataFrame,
    attributes: DataFrame,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join vertex attributes to both endpoints of each edge, as ``src_<name>`` and ``dst_<name>``.

    ``how`` and ``keys_like`` are passed to ``joins.lookup_join``.
    """
    attr_cols = [name for name in attributes.columns if name != "id"]
    keys_like = edges if keys_like is None else keys_like
    for endpoint in ("src", "dst"):
        renamed = attributes.selectExpr(
            f"id AS {endpoint}", *(f"{name} AS {endpoint}_{name}" for name in attr_cols)
        )
        edges = lookup_join(edges, renamed, endpoint, how, keys_like=keys_like)
    return edges


def linked_pairs(edges: DataFrame) -> DataFrame:
    """Return one (u, v, uv, vu) row per pair of adjacent vertices, with the edge count in each direction.

    ``u`` is the smaller id. A self-loop is counted in both directions.
    """
    return edges.groupBy(
        expr("least(src, dst) AS u"), expr("greatest(src, dst) AS v")
    ).agg(expr("count_if(src <= dst) AS uv"), expr("count_if(src >= dst) AS vu"))


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Return (low_id, high_id) for pairs of distinct vertices with an edge in both directions."""
    pairs = linked_pairs(drop_self_loops(edges))
    return pairs.filter("uv > 0 AND vu > 0").selectExpr("u AS low_id", "v AS high_id")


def adjacency_lists(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return (id, neighbors) with the distinct targets of each source in ascending order.

    Ids in ``vertices`` get a row even if they have no targets. Each list must fit in one row, so this is an export
    format; the other operators keep one row per edge. See ``adjacency_blocks`` for lists of any length.
    """
    rows = edges.selectExpr("src AS id", "dst")
    if vertices is not None:
        rows = rows.unionByName(vertices.select("id"), allowMissingColumns=True)
    return rows.groupBy("id").agg(expr("sort_array(collect_set(dst)) AS neighbors"))


def adjacency_blocks(edges: DataFrame, block_size: int = 1_000) -> DataFrame:
    """Return (id, block, blocks, neighbors): like ``adjacency_lists``, with long lists split into ``blocks`` rows.

    Targets are bucketed by hash, so ``block_size`` is an approximate limit. Each block is sorted in ascending order.
    """
    edges = edges.select("src", "dst")
    deduped = edges.distinct()
    block_counts = deduped.groupBy("src").agg(
        expr(f"int(ceil(count(*) / {block_size})) AS blocks")
    )
    rows = lookup_join(
        deduped,
        materialize_if_large(block_counts.filter("blocks > 1")),
        "src",
        "left",
        keys_like=edges,
    )
    return (
        rows.fillna(1, ["blocks"])
        .groupBy(
            col("src").alias("id"),
            expr("int(pmod(xxhash64(dst), blocks)) AS block"),
            "blocks",
        )
        .agg(expr("sort_array(collect_list(dst)) AS neighbors"))
    )


def chain_graph(spark: SparkSession, k: int) -> tuple[DataFrame, DataFrame]:
    """Generate the vertices and edges of k chains of k pages: ids 1 to k*k, with i -> i+1 unless k divides i.

    Every chain ends in a dangling page and all chains have identical ranks, so results are easy to verify at any scale.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, but is {k}")
    vertices = spark.range(1, k * k + 1)
    return vertices, vertices.filter(f"try_mod(id, {k}) <> 0").selectExpr(
        "id AS src", "id + 1 AS dst"
    )
