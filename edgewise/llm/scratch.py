"""Scratch space cleanup that limits a multi-step operator's disk usage to that of its largest step."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgewise.plans.sizing import session_settings
from edgewise.plans.workspace import new_scratch_path, scratch_scope

STEP_SETTINGS = {
    # Every step materializes its output, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Joins between materialized tables rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.skewJoin.enabled": True,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
}


def run_with_scratch_cleanup(
    spark: SparkSession, pipeline: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``pipeline``, materialize the DataFrame it returns, then delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark), session_settings(spark, STEP_SETTINGS):
        result = pipeline()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
