"""File-based PageRank that writes a ``page score links`` text snapshot after each iteration.

Scores match ``pagerank.deferred_pagerank``. The dangling mass that has not been redistributed yet is stored in the
snapshot metadata, so a run can resume from any snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from edgewise.functions.parsing import INFINITY
from edgewise.operators.edges import adjacency_lists, chain_graph
from edgewise.operators.pagerank import rank_graph, require_iterations
from edgewise.plans.frames import union_all
from edgewise.plans.workspace import checkpoint, materialize
from edgewise.sources import attempts, files, lines, readers, writers
from edgewise.sources.quarantine import QUARANTINE, STRICT, BadLinePolicy

INITIAL_SCORE = 1.0


def export_adjacency(
    edges: DataFrame, output: str, vertices: DataFrame | None = None
) -> None:
    """Write a graph as an initial snapshot to the new folder ``output``, including a line for every link target."""
    files.require_absent(edges.sparkSession, output)
    vertex_ids = edges.select(col("dst").alias("id"))
    if vertices is not None:
        vertex_ids = vertex_ids.unionByName(vertices.select("id"))
    pages = adjacency_lists(edges, vertex_ids).withColumnRenamed("neighbors", "links")
    writers.write_adjacency(pages.withColumn("score", lit(INITIAL_SCORE)), output)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot as (id, score, links). Unlike raw input, a snapshot has exactly one valid line per page."""
    return lines.parse_adjacency(readers.read_lines(spark, path), INFINITY).select(
        "id", "score", "links"
    )


def rank_adjacency_files(
    spark: SparkSession,
    source: str,
    folder: str,
    iterations: int,
    bad_lines: BadLinePolicy = QUARANTINE,
) -> list[str]:
    """Run PageRank from the scores in adjacency files and return the snapshot paths, ``<folder>/<iteration>``.

    Duplicate links are counted separately, and pages that appear only as link targets start at score 0. A failed
    iteration aborts the job. A rerun on the same folder resumes after the last completed snapshot.
    """
    require_iterations(iterations, at_least=1)
    lineage = {"source": files.qualify_path(spark, source)}
    snapshots = attempts.NumberedFolders(spark, folder, noted=True)
    snapshot_paths = snapshots.unbroken_run(1, iterations)
    if snapshot_paths:
        attempts.require_matching_origin(spark, snapshot_paths[-1], lineage)
    if len(snapshot_paths) >= iterations:
        return snapshot_paths

    pages, pending_share = _load_initial_state(
        spark, snapshot_paths[-1] if snapshot_paths else source, bad_lines
    )
    edges = pages.selectExpr("id AS src", "explode(links) AS dst")
    with rank_graph(edges, pages, distinct=False) as graph:
        adjacency = checkpoint(pages.select("id", "links").repartition("id"))
        state = graph.start_deferred(pages, pending_share)
        for iteration in range(len(snapshot_paths) + 1, iterations + 1):
            state = graph.advance_deferred(state)
            snapshot_paths.append(snapshots.next_attempt(iteration))
            writers.write_adjacency(
                graph.links.align(adjacency, state.pages, "right"), snapshot_paths[-1]
            )
            metadata = {
                **lineage,
                "iteration": iteration,
                "pages": graph.page_count,
                "dangling_total": state.dangling_total,
                "pending_share": state.pending_share,
            }
            attempts.mark_complete(spark, snapshot_paths[-1], metadata)
            print(
                f"iteration {iteration}: dangling total {state.dangling_total}, {graph.page_count} pages"
            )
    return snapshot_paths


def _load_initial_state(
    spark: SparkSession, source: str, bad_lines: BadLinePolicy
) -> tuple[DataFrame, float]:
    """Load the pages and their pending share of the dangling mass from a snapshot or raw input files."""
    snapshot_path = attempts.find_completed_attempt(
        spark, source, attempts.METADATA_FILE
    )
    if snapshot_path and "pending_share" in (
        metadata := attempts.read_metadata(spark, snapshot_path)
    ):
        return read_snapshot(spark, snapshot_path), metadata["pending_share"]
    return materialize(readers.read_adjacency(spark, source, bad_lines)), 0.0


def rank_chain_snapshots(
    spark: SparkSession, folder: str, k: int, iterations: int
) -> DataFrame:
    """Write k chains of k pages to ``<folder>/0``, run PageRank, and return (iteration, id, score, links)."""
    require_iterations(iterations, at_least=1)
    initial_path = attempts.NumberedFolders(spark, folder, noted=True).finished().get(0)
    if initial_path is None:
        vertices, edges = chain_graph(spark, k)
        initial_path = attempts.next_attempt(spark, files.join(folder, 0))
        export_adjacency(edges, initial_path, vertices)
        attempts.mark_complete(
            spark, initial_path, {"k": k, "iteration": 0, "pending_share": 0.0}
        )
    attempts.require_matching_origin(spark, initial_path, {"k": k})
    snapshot_paths = rank_adjacency_files(
        spark, initial_path, folder, iterations, STRICT
    )
    return union_all(
        read_snapshot(spark, path).select(lit(iteration).alias("iteration"), "*")
        for iteration, path in enumerate(snapshot_paths, start=1)
    )
