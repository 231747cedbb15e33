"""Streaming queries. Each replays a full table through a streaming job and returns the job's final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.learning.answers import answer_examples, ungraded
from edgewise.learning.trees import save_tree, train_tree
from edgewise.plans.workspace import new_scratch_path
from edgewise.queries.edge_files import FOLLOWER_COUNT_CSV_JOB_SQL
from edgewise.queries.inputs import (
    DECIDING_CHANGES_SQL,
    DEGREES_SQL,
    FOLLOW_EDGES_SQL,
    LINE_EDGES_SQL,
    SIMPLE_FOLLOW_EDGES_SQL,
    USABLE_CHANGES_SQL,
    read_follow_edges,
    if_examples_exist,
)
from edgewise.queries.triangles import TRIANGLE_LIST_SQL
from edgewise.sources.tables import read_table
from edgewise.streaming import answers, changes, edges
from edgewise.streaming.replay import replay, replay_lines


def stream_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Update follower counts incrementally as raw edge files arrive."""
    stream = replay_lines(read_table(spark, folder, "edge_lines"))
    return edges.track_follower_counts(
        spark, stream, new_scratch_path(spark, "stream")
    ).withColumnRenamed("id", "account")


STREAM_FOLLOWER_COUNTS_SQL = FOLLOWER_COUNT_CSV_JOB_SQL


def stream_distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build a deduplicated edge table as raw edge files arrive."""
    stream = replay_lines(read_table(spark, folder, "edge_lines"))
    return edges.collect_distinct_edges(
        spark, stream, new_scratch_path(spark, "stream")
    )


STREAM_DISTINCT_EDGES_SQL = f"SELECT DISTINCT src, dst FROM ({LINE_EDGES_SQL})"


def stream_two_hop_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a running count of two-hop walks as a cost estimate for path jobs."""
    stream = replay(read_table(spark, folder, "follows"))
    return edges.track_two_hop_cardinality(
        spark, stream, new_scratch_path(spark, "stream")
    )


STREAM_TWO_HOP_CARDINALITY_SQL = f"""
    WITH edges AS ({FOLLOW_EDGES_SQL})
    SELECT (SELECT count(*) FROM edges) AS edges, (SELECT count(*) FROM ({DEGREES_SQL})) AS accounts, count(*) AS walks
    FROM edges x JOIN edges y ON x.dst = y.src"""


def stream_triangle_list(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each directed triangle as soon as its last edge arrives."""
    stream = replay(read_table(spark, folder, "follows"))
    return edges.collect_triangles(spark, stream, new_scratch_path(spark, "stream"))


STREAM_TRIANGLE_LIST_SQL = TRIANGLE_LIST_SQL


def stream_follow_state(spark: SparkSession, folder: str) -> DataFrame:
    """Track the latest follow state of each account pair, handling late and duplicate change events."""
    stream = replay(read_table(spark, folder, "follow_changes"))
    state = changes.track_follow_state(spark, stream, new_scratch_path(spark, "stream"))
    return state.toDF(
        "follower_id",
        "followed_id",
        "is_following",
        "last_change_id",
        "last_changed_at",
    )


STREAM_FOLLOW_STATE_SQL = f"""
    SELECT src AS follower_id, dst AS followed_id, is_follow AS is_following, change_id AS last_change_id,
        make_timestamp(epoch_us(changed_at)) AS last_changed_at
    FROM ({DECIDING_CHANGES_SQL})"""


def stream_hourly_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Count follows gained and lost per account and hour, updating earlier windows when late records arrive."""
    stream = replay(read_table(spark, folder, "follow_changes"))
    hourly_counts = changes.track_hourly_follows(
        spark, stream, new_scratch_path(spark, "stream")
    )
    return hourly_counts.withColumnRenamed("id", "account_id")


STREAM_HOURLY_FOLLOWS_SQL = f"""
    SELECT date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS hour_start, dst AS account_id,
        count(*) FILTER (is_follow) AS gained, count(*) FILTER (NOT is_follow) AS lost,
        count(*) FILTER (epoch_us(logged_at) - epoch_us(changed_at) > 3600000000) AS late_changes
    FROM ({USABLE_CHANGES_SQL}) GROUP BY hour_start, dst"""


def stream_follow_backs(spark: SparkSession, folder: str) -> DataFrame:
    """Find follows that are reciprocated within 24 hours."""
    stream = replay(read_table(spark, folder, "follow_changes"))
    return changes.collect_follow_backs(
        spark, stream, new_scratch_path(spark, "stream")
    )


STREAM_FOLLOW_BACKS_SQL = f"""
    WITH made AS (SELECT *, epoch_us(changed_at) AS micros FROM ({USABLE_CHANGES_SQL}) WHERE is_follow AND src <> dst)
    SELECT x.change_id AS first_change_id, y.change_id AS back_change_id, x.src AS follower_id, x.dst AS followed_id,
        (y.micros - x.micros) // 1000000 AS delay_seconds
    FROM made x JOIN made y ON x.src = y.dst AND x.dst = y.src
    WHERE (x.micros, x.change_id) < (y.micros, y.change_id) AND y.micros - x.micros <= 86400000000"""


def stream_triangle_closures(spark: SparkSession, folder: str) -> DataFrame:
    """Flag incoming follow events that close directed triangles in the static graph."""
    stream = replay(read_table(spark, folder, "follow_changes"))
    closures = changes.flag_triangle_closures(
        read_follow_edges(spark, folder), stream, new_scratch_path(spark, "stream")
    )
    return closures.toDF("change_id", "follower_id", "followed_id", "triangles")


STREAM_TRIANGLE_CLOSURES_SQL = f"""
    WITH edges AS ({SIMPLE_FOLLOW_EDGES_SQL})
    SELECT change_id, x.src AS follower_id, x.dst AS followed_id, count(*) AS triangles
    FROM ({USABLE_CHANGES_SQL}) x JOIN edges y ON y.src = x.dst JOIN edges z ON z.src = y.dst AND z.dst = x.src
    WHERE is_follow AND x.src <> x.dst GROUP BY ALL"""


def stream_answer_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a decision tree, then use it to score answers as they arrive."""
    answers_df = read_table(spark, folder, "answers")
    model_path = new_scratch_path(spark, "tree")
    with if_examples_exist():
        save_tree(train_tree(answer_examples(answers_df)), model_path)
        return answers.score_answer_stream(
            spark, replay(answers_df), model_path, new_scratch_path(spark, "stream")
        )
    return ungraded(answers_df)
