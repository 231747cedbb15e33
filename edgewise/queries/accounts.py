"""Edge, follower count and degree queries over the ``follows`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators import degrees, edges
from edgewise.queries.inputs import (
    DEGREES_SQL,
    FOLLOW_EDGES_SQL,
    SIMPLE_FOLLOW_EDGES_SQL,
    read_follow_edges,
)
from edgewise.sources.tables import read_table


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count followers per account, with and without duplicate edges."""
    counts = degrees.follower_counts(
        read_follow_edges(spark, folder), with_distinct=True
    )
    return counts.withColumnRenamed("id", "account_id")


FOLLOWER_COUNTS_SQL = f"""
    SELECT dst AS account_id, count(*) AS followers, count(DISTINCT src) AS distinct_followers
    FROM ({FOLLOW_EDGES_SQL}) GROUP BY dst"""


def account_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's in-degree and out-degree, including duplicate edges and self-follows."""
    return degrees.degrees(read_follow_edges(spark, folder)).withColumnRenamed(
        "id", "account_id"
    )


ACCOUNT_DEGREES_SQL = f"""
    WITH edges AS ({FOLLOW_EDGES_SQL})
    SELECT id AS account_id, in_degree, out_degree FROM ({DEGREES_SQL})"""


def distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate edges and count the occurrences of each."""
    return edges.distinct_edges(read_follow_edges(spark, folder)).toDF(
        "follower_id", "followed_id", "copies"
    )


DISTINCT_EDGES_SQL = f"""
    SELECT src AS follower_id, dst AS followed_id, count(*) AS copies FROM ({FOLLOW_EDGES_SQL}) GROUP BY src, dst"""


def reverse_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Reverse the edges so that they point from followed account to follower, the direction posts propagate."""
    return edges.reverse_edges(read_follow_edges(spark, folder))


REVERSE_EDGES_SQL = f"SELECT e.dst AS src, e.src AS dst FROM ({FOLLOW_EDGES_SQL}) e"


def cap_ids_exclusive(
    spark: SparkSession, folder: str, below_id: int = 10_000
) -> DataFrame:
    """Return the subgraph of the oldest accounts: edges with both ids strictly less than ``below_id``."""
    return edges.cap_ids(
        read_follow_edges(spark, folder), below_id, inclusive=False
    ).toDF("follower_id", "followed_id")


CAP_IDS_EXCLUSIVE_SQL = "SELECT follower_id, followed_id FROM follows WHERE follower_id < 10000 AND followed_id < 10000"


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the set of accounts that each account follows."""
    return edges.adjacency_lists(read_follow_edges(spark, folder)).withColumnRenamed(
        "id", "account_id"
    )


ADJACENCY_LISTS_SQL = f"""
    SELECT src AS account_id, list_sort(list(DISTINCT dst)) AS neighbors FROM ({FOLLOW_EDGES_SQL}) GROUP BY src"""


def adjacency_blocks(
    spark: SparkSession, folder: str, block_size: int = 1_000
) -> DataFrame:
    """Split adjacency lists into blocks of bounded size to avoid oversized rows for high-degree accounts."""
    return edges.adjacency_blocks(
        read_follow_edges(spark, folder), block_size
    ).withColumnRenamed("id", "account_id")


def mutual_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs of accounts that follow each other."""
    return edges.mutual_pairs(read_follow_edges(spark, folder))


MUTUAL_FOLLOWS_SQL = f"""
    WITH edges AS ({SIMPLE_FOLLOW_EDGES_SQL})
    SELECT x.src AS low_id, x.dst AS high_id
    FROM edges x JOIN edges y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst"""


def follow_graph_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality metrics for the edge table and summary statistics for the cleaned graph."""
    return degrees.profile_edge_table(
        read_table(spark, folder, "follows"), "follower_id", "followed_id"
    )


FOLLOW_GRAPH_AUDIT_SQL = f"""
    WITH edges AS ({SIMPLE_FOLLOW_EDGES_SQL}), degrees AS ({DEGREES_SQL})
    SELECT count(*) AS total_rows,
        count(*) FILTER (follower_id IS NULL OR followed_id IS NULL) AS null_rows,
        count(*) FILTER (follower_id = followed_id) AS self_rows,
        count(*) FILTER (follower_id <> followed_id) - (SELECT count(*) FROM edges) AS repeated_rows,
        (SELECT count(*) FROM edges) AS edges,
        (SELECT count(*) FROM degrees) AS accounts,
        (SELECT count(*) FROM degrees WHERE in_degree = 0) AS without_followers,
        (SELECT count(*) FROM degrees WHERE out_degree = 0) AS following_nobody,
        (SELECT avg((y.src IS NOT NULL)::INT) FROM edges x LEFT JOIN edges y ON x.src = y.dst AND x.dst = y.src)
            AS reciprocity
    FROM follows"""


def top_followed_accounts(
    spark: SparkSession, folder: str, count: int = 100
) -> DataFrame:
    """Return the most followed accounts and their share of all follows."""
    top_accounts = degrees.top_followed(
        edges.simple_edges(read_follow_edges(spark, folder)), count
    )
    return top_accounts.withColumnRenamed("id", "account_id")


TOP_FOLLOWED_ACCOUNTS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY count(*) DESC, dst))::INT AS place, dst AS account_id,
        count(*) AS followers, count(*) / sum(count(*)) OVER () AS edge_share
    FROM ({SIMPLE_FOLLOW_EDGES_SQL}) GROUP BY dst QUALIFY place <= 100"""


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions, with cumulative tail counts."""
    return degrees.degree_distribution(
        edges.simple_edges(read_follow_edges(spark, folder))
    )


DEGREE_DISTRIBUTION_SQL = f"""
    WITH edges AS ({SIMPLE_FOLLOW_EDGES_SQL}), degrees AS ({DEGREES_SQL})
    SELECT direction, degree, count(*) AS accounts,
        (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS accounts_at_least
    FROM (SELECT 'in' AS direction, in_degree AS degree FROM degrees UNION ALL SELECT 'out', out_degree FROM degrees)
    GROUP BY direction, degree"""
