"""Streaming inference for answer grading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.learning.answers import FEATURES, grade
from edgewise.learning.trees import load_tree
from edgewise.sources import files
from edgewise.sources.stored import AppendTable
from edgewise.streaming.runner import (
    FileStreamSource,
    deduplicate_stream,
    run_stream,
    store_batch,
)


def score_answer_stream(
    spark: SparkSession, feed: FileStreamSource, model_folder: str, folder: str
) -> DataFrame:
    """Append (answer_id, is_scored, prediction) once per answer, using the decision tree in ``model_folder``."""
    model = load_tree(model_folder)
    table = AppendTable(
        spark,
        files.join(folder, "grades"),
        "answer_id bigint, is_scored boolean, prediction int",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_batch(table, grade(model, batch_df), batch_id)

    run_stream(
        feed,
        folder,
        deduplicate_stream(feed.rows(spark, "answers").select("answer_id", *FEATURES)),
        process_batch,
    )
    return table.read()
