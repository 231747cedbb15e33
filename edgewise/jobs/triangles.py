"""Triangle counts from raw edge files. Parsed edges are materialized first because they are scanned several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs.paths import build_path_lineage, read_capped_edges
from edgewise.operators.paths import mark_closed, count_paths_from_pairs, two_hop_paths
from edgewise.operators.triads import TriadIndex
from edgewise.operators.triangles import triangle_count
from edgewise.plans.frames import collect_summary, cross_join_summaries
from edgewise.sources import attempts, readers, writers
from edgewise.sources.quarantine import QUARANTINE, BadLinePolicy


def count_triangles(
    spark: SparkSession,
    source: str,
    rule: str = "walks",
    below_id: int | None = None,
    strategy: str = "auto",
    bad_lines: BadLinePolicy = QUARANTINE,
) -> DataFrame:
    """Print and return (hits, triangles) for ids strictly below ``below_id``, using the given counting rule."""
    edges = read_capped_edges(spark, source, below_id, bad_lines, inclusive=False)
    return _report_counts(triangle_count(edges, rule, strategy))


def count_paths_and_triangles(
    spark: SparkSession,
    source: str,
    max_id: int | None = None,
    strategy: str = "auto",
    bad_lines: BadLinePolicy = QUARANTINE,
) -> DataFrame:
    """Print and return (paths, hits, triangles) for ids up to ``max_id``, using the ``guarded_probe`` rule.

    The path count is derived from vertex degrees, without enumerating or storing the paths.
    """
    index = TriadIndex.of(read_capped_edges(spark, source, max_id, bad_lines), strategy)
    return _report_counts(
        cross_join_summaries(
            count_paths_from_pairs(index.pairs), triangle_count(index, "guarded_probe")
        )
    )


def count_triangles_staged(
    spark: SparkSession,
    source: str,
    path_folder: str,
    output: str,
    max_id: int | None = None,
    strategy: str = "auto",
    bad_lines: BadLinePolicy = QUARANTINE,
) -> DataFrame:
    """Write all two-hop paths, then count those closed by an edge (the ``guarded_semi`` rule).

    Prints and returns (paths, hits, triangles), and writes them to the new folder ``output``. Use this when the
    paths are also needed. A completed ``path_folder`` is reused if it was built from the same edges; otherwise
    the job fails. If it is incomplete or has no lineage metadata, the paths are recomputed.
    """
    if attempts.find_completed_attempt(spark, output):
        raise FileExistsError(f"output path already holds a result: {output}")
    edges = read_capped_edges(spark, source, max_id, bad_lines)
    lineage = build_path_lineage(edges, max_id)
    if attempt_folder := attempts.find_completed_attempt(
        spark, path_folder, attempts.METADATA_FILE
    ):
        attempts.require_matching_origin(spark, attempt_folder, lineage)
    else:
        attempt_folder = attempts.next_attempt(spark, path_folder)
        writers.write_paths(two_hop_paths(edges, strategy=strategy), attempt_folder)
        attempts.mark_complete(spark, attempt_folder, lineage)

    paths = mark_closed(readers.read_paths(spark, attempt_folder), edges, strategy)
    counts = _report_counts(
        paths.selectExpr(
            "count(*) AS paths", "count_if(closed) AS hits", "hits div 3 AS triangles"
        )
    )
    writers.write_delimited(
        counts.unpivot([], counts.columns, "name", "count"),
        attempts.next_attempt(spark, output),
    )
    return counts


def _report_counts(counts: DataFrame) -> DataFrame:
    counts, row = collect_summary(counts)
    print(f"triangles: {row.triangles}")
    return counts
