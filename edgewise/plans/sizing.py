"""Size-based heuristics for task counts and broadcast eligibility."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from edgewise.sources import files

MIN_TASK_ROWS_SETTING = "spark.edgewise.minTaskRows"
DEFAULT_MIN_TASK_ROWS = 25_000
MAX_TASK_ROWS = 4_000_000
MAX_TASKS = 100_000
# Capped because a table-wide sketch is merged in a single task, from one partial sketch per scan task.
MAX_SKETCH_TASKS = 4_096
# Up to this many Parquet footers are faster to read sequentially than with a Spark job.
MAX_FOOTERS = 32
# A Parquet edge table split of this size stays well below MAX_TASK_ROWS rows; Spark's default is several times larger.
MAX_SCAN_BYTES = 16 * 1024 * 1024


def get_min_task_rows(spark: SparkSession) -> int:
    """Return the minimum row count that justifies a separate task. Keys with fewer rows are never considered hot."""
    return int(spark.conf.get(MIN_TASK_ROWS_SETTING, str(DEFAULT_MIN_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, rows: float) -> int:
    """Return a task count that uses all cores if ``rows`` warrants it, adding more to bound per-task memory."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows / get_min_task_rows(spark)),
    )
    return min(MAX_TASKS, max(2, usable_cores, math.ceil(rows / MAX_TASK_ROWS)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and not reduced for filters or grouping."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def count_source_rows(df: DataFrame) -> int:
    """Count source rows from Parquet footers, falling back to ``df.count()`` for other sources or too many files."""
    paths = df.inputFiles()
    if 0 < len(paths) <= MAX_FOOTERS and all(
        path.endswith(".parquet") for path in paths
    ):
        return sum(files.read_parquet_row_counts(df.sparkSession, paths))
    return df.count()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Cap the input partition size, for steps that hold nearly every scanned edge in a per-task hash table."""
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    with session_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": min(configured_bytes, MAX_SCAN_BYTES)},
    ):
        yield
