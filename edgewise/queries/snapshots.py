"""File-based PageRank jobs, run on the tables in a data directory, with results read back from their output files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs import snapshots
from edgewise.plans.workspace import new_scratch_path
from edgewise.queries.inputs import (
    compute_chain_length,
    read_page_edges,
    read_page_scores,
    scratch_quarantine,
    unpack_text_files,
)
from edgewise.queries.loads import PAGE_LINES_LOAD_SQL
from edgewise.queries.ranking import CHAIN_GRAPH_SQL, PAGE_GRAPH_SQL

# Recursive CTE ``scores``: five PageRank iterations over ``edges`` and ``nodes``, with deferred dangling mass.
DEFERRED_ITERATIONS_SQL = """
    scores(iteration, id, out_degree, score, pending) AS (
        SELECT 0, id, out_degree, score::DOUBLE, 0::DOUBLE FROM nodes
        UNION ALL
        SELECT iteration + 1, id, out_degree, 0.15 + 0.85 * coalesce(received, 0), (
            SELECT sum(if(out_degree = 0, floor((score + pending) * 100000)::HUGEINT, 0))::DOUBLE
                / 100000 * 0.85 / count(*)
            FROM scores
        )
        FROM scores LEFT JOIN (
            SELECT dst AS id, sum((score + pending) / out_degree) AS received
            FROM scores JOIN edges ON src = id GROUP BY dst
        ) USING (id)
        WHERE iteration < 5
    )"""


def adjacency_snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the link table as ``page score links`` lines, the input format for file-based PageRank."""
    output_path = new_scratch_path(spark, "snapshot")
    snapshots.export_adjacency(
        read_page_edges(spark, folder), output_path, read_page_scores(spark, folder)
    )
    return spark.read.text(output_path).selectExpr(
        "bigint(substring_index(value, ' ', 1)) AS page_id", "value AS out_line"
    )


ADJACENCY_SNAPSHOT_EXPORT_SQL = f"""
    WITH {PAGE_GRAPH_SQL}
    SELECT id AS page_id, concat(id, ' 1.0 ', string_agg(dst::VARCHAR, ' ' ORDER BY dst)) AS out_line
    FROM nodes LEFT JOIN edges ON src = id GROUP BY id"""


def pagerank_adjacency_files_job(
    spark: SparkSession, folder: str, iterations: int = 5
) -> DataFrame:
    """Run PageRank on the raw adjacency files, starting from their stored scores, and return the final snapshot."""
    input_path = unpack_text_files(spark, folder, "page_lines", ordered=True)
    snapshot_paths = snapshots.rank_adjacency_files(
        spark,
        input_path,
        new_scratch_path(spark, "snapshots"),
        iterations,
        scratch_quarantine(spark),
    )
    final_snapshot = snapshots.read_snapshot(spark, snapshot_paths[-1])
    return final_snapshot.selectExpr(
        "id AS page", "bigint(size(links)) AS link_count", "score"
    )


PAGERANK_ADJACENCY_FILES_JOB_SQL = f"""
    WITH RECURSIVE listed AS ({PAGE_LINES_LOAD_SQL}),
    edges AS (SELECT page AS src, unnest(links) AS dst FROM listed),
    nodes AS (
        SELECT page AS id, len(links) AS out_degree, score FROM listed
        UNION ALL SELECT DISTINCT dst, 0, 0 FROM edges WHERE dst NOT IN (SELECT page FROM listed)
    ),
    {DEFERRED_ITERATIONS_SQL}
    SELECT id AS page, out_degree AS link_count, score FROM scores WHERE iteration = 5"""


def pagerank_chain_snapshots_job(
    spark: SparkSession, folder: str, iterations: int = 5
) -> DataFrame:
    """Run PageRank on a chain graph sized to match the crawl, and return the snapshot of every iteration."""
    chain_length = compute_chain_length(spark, folder)
    snapshots_df = snapshots.rank_chain_snapshots(
        spark, new_scratch_path(spark, "snapshots"), chain_length, iterations
    )
    return snapshots_df.selectExpr(
        "iteration",
        "bigint(id) AS page_id",
        "score",
        "bigint(get(links, 0)) AS next_page",
    )


PAGERANK_CHAIN_SNAPSHOTS_JOB_SQL = f"""
    WITH RECURSIVE {CHAIN_GRAPH_SQL}, {DEFERRED_ITERATIONS_SQL}
    SELECT iteration, id AS page_id, score, dst AS next_page
    FROM scores LEFT JOIN edges ON src = id WHERE iteration > 0"""
