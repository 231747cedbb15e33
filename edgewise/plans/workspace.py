"""Materialize intermediate results so that they survive executor loss.

Results are written under the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr

from edgewise.plans.sizing import fits_broadcast
from edgewise.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_scratch: dict[tuple[str, str], files.OwnedFolder] = {}
_scoped_scratch: ContextVar[files.OwnedFolder | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode.

    Local mode falls back to Spark's working directory, which Spark deletes when the session stops.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = Path(SparkFiles.getRootDirectory(), "edgewise").as_uri()
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_persistent_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for files that should outlive the application."""
    return files.join(get_shared_folder(spark), f"edgewise-{label}-{uuid.uuid4().hex}")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is deleted when the application or the enclosing ``scratch_scope`` exits."""
    parent = _scoped_scratch.get()
    if parent is None:
        cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
        if cache_key not in _application_scratch:
            _application_scratch[cache_key] = files.OwnedFolder(
                spark, new_persistent_path(spark, "scratch")
            )
        parent = _application_scratch[cache_key]
    return files.join(parent.path, f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so that they do not accumulate in a long-running stream."""
    folder = files.OwnedFolder(spark, new_persistent_path(spark, "scratch"))
    token = _scoped_scratch.set(folder)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        folder.remove()


def observe_totals(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the row count (``rows``) and the given aggregates during the write.

    Write the returned DataFrame without further transformations: Spark counts each task in a job's final stage
    exactly once, even after retries.
    """
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, expr("count(*) AS rows"), *metrics), observation


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, giving downstream plans accurate size statistics."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a lookup table for accurate size statistics, unless it is already small enough to broadcast."""
    return df if fits_broadcast(df) else materialize(df)


def materialize_with_totals(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect the ``observe_totals`` metrics in the same pass."""
    df, observation = observe_totals(df, **aggregates)
    return materialize(df), observation.get


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint that is deleted on application exit, even if Spark's cleaner is disabled."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    files.remove_on_exit(df.sparkSession, checkpoint_file.get())
    return checkpointed_df


def checkpoint_with_totals(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_with_totals``, but use a reliable checkpoint, which preserves partitioning.

    The checkpoint also inherits the planner's size estimate, and joins multiply estimates. A loop that self-joins
    its state must use ``materialize`` or ``checkpoint_state``, or the estimate is squared on every iteration.
    """
    df, observation = observe_totals(df, **aggregates)
    return checkpoint(df), observation.get


def checkpoint_state(state: DataFrame, *agg_exprs: str) -> tuple[DataFrame, Row]:
    """Checkpoint the state with its partitioning and accurate size statistics, and compute SQL aggregates over it.

    The state is cached first so that the planner gets its actual size from the cache.
    """
    state.persist()
    try:
        totals = state.selectExpr(*agg_exprs).first()
        return checkpoint(state.select("*")), totals
    finally:
        state.unpersist()
