"""Streaming jobs over graph edges. Each returns its output table when the stream terminates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from edgewise.operators.degrees import degrees, follower_counts
from edgewise.operators.edges import as_edges, drop_self_loops
from edgewise.operators.triangles import (
    neighbor_lists,
    triangles,
    find_new_triangles,
    find_new_triangles_bulk,
)
from edgewise.plans.frames import total, union_all
from edgewise.sources import files
from edgewise.sources.lines import parse_edges
from edgewise.sources.quarantine import select_valid_rows, select_rejected_rows
from edgewise.sources.stored import AppendTable, CounterTable, KeyedTable
from edgewise.streaming.runner import (
    FileStreamSource,
    deduplicate_stream,
    run_stream,
    store_batch,
)

WALK_TOTAL_COLUMNS = ("edges", "accounts", "walks")
# A micro-batch with this fraction of all edges seen so far touches most neighbor lists.
LARGE_BATCH_SHARE = 0.1


def _read_follow_edges(spark: SparkSession, feed: FileStreamSource) -> DataFrame:
    return as_edges(feed.rows(spark, "follows"), "follower_id", "followed_id")


def track_follower_counts(
    spark: SparkSession, feed: FileStreamSource, folder: str
) -> DataFrame:
    """Maintain (id, followers) from raw edge files. Each micro-batch upserts only the counts that changed."""
    parsed_edges = parse_edges(feed.lines(spark), require_src=False)
    table = KeyedTable(
        spark, files.join(folder, "counts"), "id string, followers bigint", ["id"]
    )
    rejected_rows = select_rejected_rows(parsed_edges, "file_name", "line_text")
    run_stream(
        feed,
        folder,
        follower_counts(select_valid_rows(parsed_edges)),
        partial(store_batch, table),
        rejected_rows,
    )
    return table.read()


def collect_distinct_edges(
    spark: SparkSession, feed: FileStreamSource, folder: str
) -> DataFrame:
    """Deduplicate edges from raw edge files, appending each (src, dst) the first time it is seen."""
    parsed_edges = parse_edges(feed.lines(spark))
    table = AppendTable(spark, files.join(folder, "edges"), "src string, dst string")
    new_edges = deduplicate_stream(select_valid_rows(parsed_edges).select("src", "dst"))
    run_stream(
        feed,
        folder,
        new_edges,
        partial(store_batch, table),
        select_rejected_rows(parsed_edges, "file_name", "line_text"),
    )
    return table.read()


def track_two_hop_cardinality(
    spark: SparkSession, feed: FileStreamSource, folder: str
) -> DataFrame:
    """Store running totals (edges, accounts, walks) after each micro-batch of ``follows`` rows; return the latest.

    The walk count is the sum of in-degree times out-degree, so only accounts in the current batch can change it.
    """
    degrees_table = CounterTable(
        spark,
        files.join(folder, "degrees"),
        "id bigint, in_degree bigint, out_degree bigint",
        ["id"],
    )
    totals_table = AppendTable(
        spark,
        files.join(folder, "totals"),
        "batch bigint, edges bigint, accounts bigint, walks bigint",
    )
    sum_exprs = [total(name, name) for name in WALK_TOTAL_COLUMNS]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        degrees_table.write(degrees(batch_df), batch_id)
        degree_deltas = degrees_table.read_batches(batch_id, batch_id)
        previous_degrees = degrees_table.read_keys(
            degree_deltas, through=batch_id - 1
        ).toDF("id", "old_in", "old_out")
        total_deltas = (
            degree_deltas.join(previous_degrees, "id", "left")
            .fillna(0, ["old_in", "old_out"])
            .selectExpr(
                "in_degree AS edges",
                "bigint(old_in + old_out = 0) AS accounts",
                "(old_in + in_degree) * (old_out + out_degree) - old_in * old_out AS walks",
            )
        )
        totals = union_all(
            [totals_table.read_batches(batch_id - 1, batch_id - 1), total_deltas]
        ).agg(*sum_exprs)
        totals_table.write(totals.withColumn("batch", lit(batch_id)), batch_id)

    run_stream(feed, folder, _read_follow_edges(spark, feed), process_batch)
    return totals_table.read_batches(totals_table.last_batch() or 0).agg(*sum_exprs)


def collect_triangles(
    spark: SparkSession, feed: FileStreamSource, folder: str
) -> DataFrame:
    """Append each triangle (a, b, c) in the ``follows`` stream in the micro-batch where its last edge arrives."""
    neighbors_table = AppendTable(
        spark,
        files.join(folder, "lists"),
        "owner bigint, outward boolean, c bigint",
        "owner",
    )
    table = AppendTable(
        spark, files.join(folder, "triangles"), "a bigint, b bigint, c bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_batch(neighbors_table, neighbor_lists(batch_df), batch_id)
        new_neighbors = neighbors_table.read_batches(batch_id, batch_id)
        all_neighbors = neighbors_table.read(through=batch_id)
        new_edges = new_neighbors.filter("outward").selectExpr(
            "owner AS src", "c AS dst"
        )
        if not batch_id:
            new_triangles = triangles(new_edges)
        elif new_neighbors.count() > LARGE_BATCH_SHARE * all_neighbors.count():
            new_triangles = find_new_triangles_bulk(new_edges, all_neighbors)
        else:
            new_triangles = find_new_triangles(new_edges, all_neighbors, repeats=False)
        table.write(new_triangles, batch_id)

    run_stream(
        feed,
        folder,
        deduplicate_stream(drop_self_loops(_read_follow_edges(spark, feed))),
        process_batch,
    )
    return table.read()
