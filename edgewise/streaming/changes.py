"""Streaming jobs over the follow/unfollow change log. Each returns its output table when the stream terminates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.clock import DAY_SECONDS
from edgewise.operators import changes
from edgewise.operators.edges import reverse_edges
from edgewise.operators.triangles import neighbor_lists, find_closing_vertices
from edgewise.plans.joins import lookup_join, filter_by_keys
from edgewise.plans.workspace import materialize
from edgewise.sources import files
from edgewise.sources.quarantine import select_rejected_rows
from edgewise.sources.stored import AppendTable, CounterTable, KeyedTable
from edgewise.streaming.runner import (
    FileStreamSource,
    deduplicate_stream,
    run_stream,
    store_batch,
)

FOLLOW_EVENTS_SCHEMA = "change_id bigint, src bigint, dst bigint, at_micros bigint"
FOLLOW_BACKS_SCHEMA = "first_change_id bigint, back_change_id bigint, follower_id bigint, followed_id bigint, delay_seconds bigint"
CLOSURES_SCHEMA = "change_id bigint, src bigint, dst bigint, triangles bigint"


def _read_valid_changes(spark: SparkSession, feed: FileStreamSource) -> DataFrame:
    return changes.usable_changes(feed.rows(spark, "follow_changes"))


def track_follow_state(
    spark: SparkSession, feed: FileStreamSource, folder: str
) -> DataFrame:
    """Upsert the change that determines each pair's current state: (src, dst, is_follow, change_id, changed_at)."""
    change_log = feed.rows(spark, "follow_changes")
    schema = "src bigint, dst bigint, is_follow boolean, change_id bigint, changed_at timestamp"
    table = KeyedTable(spark, files.join(folder, "pairs"), schema, changes.PAIR)
    latest_changes = changes.deciding_changes(changes.usable_changes(change_log))
    run_stream(
        feed,
        folder,
        latest_changes,
        partial(store_batch, table),
        select_rejected_rows(changes.check_changes(change_log), *change_log.columns),
    )
    return table.read()


def track_hourly_follows(
    spark: SparkSession, feed: FileStreamSource, folder: str
) -> DataFrame:
    """Maintain ``changes.hourly_follows`` incrementally. Late events are counted in their event-time hour."""
    schema = "hour_start timestamp, id bigint, gained bigint, lost bigint, late_changes bigint"
    table = CounterTable(
        spark, files.join(folder, "hours"), schema, ["hour_start", "id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_batch(table, changes.hourly_follows(batch_df), batch_id)

    run_stream(
        feed,
        folder,
        deduplicate_stream(_read_valid_changes(spark, feed)),
        process_batch,
    )
    return table.read()


def collect_follow_backs(
    spark: SparkSession,
    feed: FileStreamSource,
    folder: str,
    within_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Append each ``changes.follow_backs`` pair in the micro-batch where the second of its two events arrives.

    Earlier follows are stored in a table rather than in stream-stream join state, which would put all events for
    a hot key in one task. Each micro-batch reads only the files that overlap its time range.
    """
    follows_table = AppendTable(
        spark, files.join(folder, "follows"), FOLLOW_EVENTS_SCHEMA, sort_by="src"
    )
    table = AppendTable(spark, files.join(folder, "follow_backs"), FOLLOW_BACKS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_batch(follows_table, batch_df, batch_id)
        new_follows = follows_table.read_batches(batch_id, batch_id)
        follows_in_window = changes.near_in_time(
            follows_table.read(through=batch_id - 1), new_follows, within_seconds
        )
        candidate_follows = filter_by_keys(
            follows_in_window, reverse_edges(new_follows).select(*changes.PAIR), "src"
        )
        table.write(
            changes.follow_backs(new_follows, candidate_follows, within_seconds),
            batch_id,
        )

    run_stream(
        feed,
        folder,
        deduplicate_stream(changes.follow_events(_read_valid_changes(spark, feed))),
        process_batch,
    )
    return table.read()


def flag_triangle_closures(
    graph: DataFrame, feed: FileStreamSource, folder: str
) -> DataFrame:
    """Append (change_id, src, dst, triangles) for each follow that closes triangles in the static ``graph``."""
    spark = graph.sparkSession
    follows_table = AppendTable(
        spark, files.join(folder, "follows"), FOLLOW_EVENTS_SCHEMA
    )
    table = AppendTable(spark, files.join(folder, "closures"), CLOSURES_SCHEMA)
    neighbors = materialize(
        neighbor_lists(graph.select(*changes.PAIR).distinct()).orderBy("owner")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_batch(follows_table, batch_df, batch_id)
        new_follows = follows_table.read_batches(batch_id, batch_id)
        triangle_counts = (
            find_closing_vertices(
                new_follows.select(*changes.PAIR).distinct(), neighbors, repeats=False
            )
            .groupBy("a", "b")
            .count()
        )
        table.write(
            lookup_join(
                new_follows,
                materialize(triangle_counts.toDF("src", "dst", "triangles")),
                changes.PAIR,
            ),
            batch_id,
        )

    run_stream(
        feed,
        folder,
        deduplicate_stream(changes.follow_events(_read_valid_changes(spark, feed))),
        process_batch,
    )
    return table.read()
