"""Follower counts, paths, triangles, PageRank and decision trees on Apache Spark."""

__version__ = "0.1.0"
