"""Approximate queries over the ``follows`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators import estimates
from edgewise.queries.inputs import read_follow_edges


def approx_distinct_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each account's distinct follower count without deduplicating edges first."""
    return estimates.estimate_distinct_followers(
        read_follow_edges(spark, folder)
    ).withColumnRenamed("id", "account_id")


def approx_hot_accounts(
    spark: SparkSession, folder: str, share: float = 0.002
) -> DataFrame:
    """Find accounts that receive a large share of all edges (heavy hitters) without a full per-account count."""
    return estimates.heavy_hitters(
        read_follow_edges(spark, folder), share
    ).withColumnRenamed("id", "account_id")


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of follower and following counts."""
    return estimates.degree_quantiles(read_follow_edges(spark, folder))


def approx_triangle_count(
    spark: SparkSession, folder: str, seed: int = 42
) -> DataFrame:
    """Estimate the full graph's directed triangle count by sampling, avoiding the bias of an id cap."""
    return estimates.estimate_triangle_count(read_follow_edges(spark, folder), seed)


def approx_three_hop_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each account's audience size within three hops, where enumerating paths is too expensive."""
    return estimates.estimate_audience_sizes(
        read_follow_edges(spark, folder), hops=3
    ).withColumnRenamed("id", "account_id")
