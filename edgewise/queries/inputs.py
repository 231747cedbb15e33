"""Readers that adapt a data folder's tables to operator and job inputs, and their SQL equivalents."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from edgewise.learning.trees import NoExamplesError
from edgewise.operators.edges import as_edges
from edgewise.operators.scores import as_ranks
from edgewise.plans.workspace import new_scratch_path
from edgewise.sources.quarantine import BadLinePolicy
from edgewise.sources.tables import read_table
from edgewise.sources.writers import write_lines

log = logging.getLogger(__name__)


def read_follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Read edges from follower to followed account, including duplicates and self-follows."""
    return as_edges(read_table(spark, folder, "follows"), "follower_id", "followed_id")


def read_watchlist_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the watchlist as a single ``id`` column, including nulls and duplicates."""
    return read_table(spark, folder, "watchlist").toDF("id")


def read_page_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Read edges from each page to its link targets, including duplicates and self-links."""
    return as_edges(read_table(spark, folder, "page_links"), "from_page", "to_page")


def read_page_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read every crawled page and its stored score as ``(id, rank)``."""
    return as_ranks(
        read_table(spark, folder, "crawled_pages"), "page_id", "start_score"
    )


def compute_chain_length(spark: SparkSession, folder: str) -> int:
    """Return the largest k such that k chains of k pages do not exceed the crawled page count."""
    return math.isqrt(read_table(spark, folder, "crawled_pages").count())


def unpack_text_files(
    spark: SparkSession, folder: str, table_name: str, ordered: bool = False
) -> str:
    """Write a table of archived lines to scratch text files for the file-based jobs and return the directory."""
    path = new_scratch_path(spark, table_name)
    write_lines(read_table(spark, folder, table_name), path, ordered)
    return path


def scratch_quarantine(spark: SparkSession) -> BadLinePolicy:
    """Return a policy that quarantines malformed lines in a scratch path, since the archive retains them anyway."""
    return BadLinePolicy(new_scratch_path(spark, "quarantine"))


@contextmanager
def if_examples_exist() -> Iterator[None]:
    """Suppress ``NoExamplesError`` with a warning so that a query can report that it had no training examples."""
    try:
        yield
    except NoExamplesError as error:
        log.warning("nothing is predicted: %s", error)


FOLLOW_EDGES_SQL = """
    SELECT follower_id AS src, followed_id AS dst FROM follows
    WHERE follower_id IS NOT NULL AND followed_id IS NOT NULL"""

SIMPLE_FOLLOW_EDGES_SQL = """
    SELECT DISTINCT follower_id AS src, followed_id AS dst FROM follows WHERE follower_id <> followed_id"""

LINE_FIELDS_SQL = """
    SELECT *, split_part(line_text, ',', 1) AS src, split_part(line_text, ',', 2) AS dst FROM edge_lines"""

LINE_EDGES_SQL = (
    f"SELECT src, dst FROM ({LINE_FIELDS_SQL}) WHERE src <> '' AND dst <> ''"
)

PAGE_EDGES_SQL = """
    SELECT DISTINCT from_page AS src, to_page AS dst FROM page_links
    WHERE from_page IS NOT NULL AND to_page IS NOT NULL"""

PAGE_SCORES_SQL = """
    SELECT page_id AS id, CASE WHEN isfinite(start_score) AND start_score >= 0 THEN start_score ELSE 1 END AS score
    FROM crawled_pages"""

# DEGREES_SQL and TRIANGLES_SQL require a table or view named ``edges``.
DEGREES_SQL = """
    SELECT id, sum(incoming)::BIGINT AS in_degree, sum(1 - incoming)::BIGINT AS out_degree
    FROM (SELECT src AS id, 0 AS incoming FROM edges UNION ALL SELECT dst, 1 FROM edges) GROUP BY id"""

TRIANGLES_SQL = """
    SELECT x.src AS a, y.src AS b, z.src AS c
    FROM edges x JOIN edges y ON x.dst = y.src JOIN edges z ON y.dst = z.src AND z.dst = x.src
    WHERE x.src < y.src AND x.src < z.src AND y.src <> z.src"""

USABLE_CHANGES_SQL = """
    SELECT DISTINCT change_id, follower_id AS src, followed_id AS dst, change_kind = 'follow' AS is_follow,
        changed_at, logged_at
    FROM follow_changes
    WHERE follower_id IS NOT NULL AND followed_id IS NOT NULL AND changed_at IS NOT NULL
        AND change_kind IN ('follow', 'unfollow')"""

DECIDING_CHANGES_SQL = f"""
    SELECT * FROM ({USABLE_CHANGES_SQL})
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1"""
