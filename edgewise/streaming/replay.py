"""Replay a stored table as a file stream source, to backfill a streaming job or test it on historical data."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from edgewise.plans.sizing import estimate_task_count
from edgewise.plans.workspace import new_scratch_path
from edgewise.sources import files
from edgewise.sources.writers import write_text
from edgewise.streaming.runner import FileStreamSource


def replay(df: DataFrame, num_batches: int = 3) -> FileStreamSource:
    """Stage ``df`` unchanged as scratch Parquet files, to be streamed in about ``num_batches`` micro-batches."""
    return _create_file_source(
        df,
        num_batches,
        lambda folder, rows_per_file: df.write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(folder),
    )


def replay_lines(lines_df: DataFrame, num_batches: int = 3) -> FileStreamSource:
    """Like ``replay``, but stage a table of archived lines in their original text format."""
    return _create_file_source(
        lines_df, num_batches, partial(write_text, lines_df, col("line_text"))
    )


def _create_file_source(
    df: DataFrame, num_batches: int, write_files: Callable[[str, int], None]
) -> FileStreamSource:
    spark = df.sparkSession
    folder = new_scratch_path(spark, "feed")
    row_count = df.count()
    write_files(folder, math.ceil(row_count / num_batches))
    file_count = files.count_matches(spark, files.join(folder, "part-*"))
    return FileStreamSource(
        folder,
        files_per_batch=math.ceil(file_count / num_batches),
        state_partitions=estimate_task_count(spark, row_count),
    )
