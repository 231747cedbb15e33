"""Path-based entry points for jobs that take DataFrames.

``data`` is a folder containing the Parquet tables defined in ``sources.tables``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from edgewise.jobs import answers, history, loads, ranking, snapshots, upkeep
from edgewise.queries.catalog import QUERIES
from edgewise.queries.inputs import read_follow_edges, read_page_edges, read_page_scores
from edgewise.sources import files
from edgewise.sources.tables import read_table
from edgewise.streaming import changes, edges
from edgewise.streaming.answers import score_answer_stream
from edgewise.streaming.runner import FileStreamSource

LOADERS = {
    "edge_lines": loads.EdgeLoader,
    "page_lines": loads.PageLoader,
    "answer_lines": loads.AnswerLoader,
}

STORED_RESULTS = {
    "follows": upkeep.StoredFollows,
    "follower-counts": upkeep.StoredFollowerCounts,
    "triangles": upkeep.StoredTriangles,
    "ranks": upkeep.StoredRanks,
    "history": history.StoredHistory,
}

STREAMS = {
    "follower-counts": edges.track_follower_counts,
    "distinct-edges": edges.collect_distinct_edges,
    "two-hop-cardinality": edges.track_two_hop_cardinality,
    "triangles": edges.collect_triangles,
    "follow-state": changes.track_follow_state,
    "hourly-follows": changes.track_hourly_follows,
    "follow-backs": changes.collect_follow_backs,
}


def export_adjacency(spark: SparkSession, data: str, output: str) -> None:
    """Export the link table as adjacency files for file-based PageRank."""
    snapshots.export_adjacency(
        read_page_edges(spark, data), output, read_page_scores(spark, data)
    )


def rank_links(
    spark: SparkSession,
    data: str,
    folder: str,
    iterations: int,
    from_scores: bool = False,
) -> None:
    """Run PageRank on the link table, saving each iteration and resuming after the last saved one."""
    scores = read_page_scores(spark, data)
    ranking.rank_with_history(
        read_page_edges(spark, data),
        folder,
        iterations,
        scores,
        scores if from_scores else None,
    )


def grade_answers(
    spark: SparkSession, data: str, model_folder: str, output: str
) -> None:
    """Train a decision tree on the graded answers, save it, and score the ungraded answers."""
    answers.predict_ungraded_answers(
        read_table(spark, data, "answers"), model_folder, output
    )


def load_lines(spark: SparkSession, archive: str, data: str, folder: str) -> None:
    """Load archived lines into a typed table and quarantine invalid ones. The load is idempotent."""
    LOADERS[archive](spark, folder).load(read_table(spark, data, archive))


def apply_changes(spark: SparkSession, result: str, data: str, folder: str) -> None:
    """Apply the follow/unfollow change log to a stored result."""
    STORED_RESULTS[result](read_follow_edges(spark, data), folder).apply(
        read_table(spark, data, "follow_changes")
    )


def stream(spark: SparkSession, job: str, feed: FileStreamSource, folder: str) -> None:
    """Incrementally update a table from a file stream."""
    STREAMS[job](spark, feed, folder).show()


def stream_closures(
    spark: SparkSession, data: str, feed: FileStreamSource, folder: str
) -> None:
    """Flag incoming follows that close triangles in the stored follow graph."""
    changes.flag_triangle_closures(read_follow_edges(spark, data), feed, folder).show()


def stream_grades(
    spark: SparkSession, model_folder: str, feed: FileStreamSource, folder: str
) -> None:
    """Score a stream of answers with a saved decision tree."""
    score_answer_stream(spark, feed, model_folder, folder).show()


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query and either show the first rows or write the full result as Parquet."""
    if output is None:
        QUERIES[name](spark, data).show()
    else:
        files.require_absent(spark, output)
        QUERIES[name](spark, data).write.parquet(output)
