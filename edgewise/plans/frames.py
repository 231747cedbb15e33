"""DataFrame utilities shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    row_number,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgewise.plans.sizing import estimate_task_count
from edgewise.plans.workspace import materialize, materialize_with_totals

# Maximum copies of a row that ``repeat_rows`` generates per chunk, and without a shuffle, respectively.
REPEAT_CHUNK = 65_536
REPEATS_IN_PLACE = 16
# ``monotonically_increasing_id`` starts each partition's ids at a multiple of this value.
ROWS_PER_TASK_ID = 1 << 33


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_summary(summary: DataFrame) -> tuple[DataFrame, Row]:
    """Collect a single-row DataFrame and return it as both a local DataFrame (cheap to reuse) and a Row."""
    (row,) = summary.collect()
    return create_local_df(summary.sparkSession, [row], summary.schema), row


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def total(expression: str, name: str) -> Column:
    """Sum a SQL expression, returning 0 instead of null for empty input."""
    return expr(f"coalesce(sum({expression}), 0) AS {name}")


def top_rows(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``count`` rows, numbered from 1 in ``place``. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def materialize_with_sorted_ids(
    df: DataFrame, name: str, *order_by: Column | str
) -> DataFrame:
    """Materialize a DataFrame with increasing, non-consecutive ids in the given order, which must have no ties."""
    return materialize(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )


def add_row_index(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based ``place`` index using a range sort and per-partition counts. The order must have no ties."""
    with_ids = materialize_with_sorted_ids(df, "_id", *order_by).selectExpr(
        "*", f"_id div {ROWS_PER_TASK_ID} AS _task"
    )
    offsets, cumulative_rows = [], 0
    for partition_id, row_count in sorted(with_ids.groupBy("_task").count().collect()):
        offsets.append(
            (partition_id, cumulative_rows - partition_id * ROWS_PER_TASK_ID)
        )
        cumulative_rows += row_count
    with_offsets = with_ids.join(
        broadcast(
            create_local_df(df.sparkSession, offsets, "_task bigint, _shift bigint")
        ),
        "_task",
    )
    return with_offsets.withColumn("place", expr("_id + _shift")).drop(
        "_id", "_task", "_shift"
    )


def preview(df: DataFrame, count: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return up to ``count`` rows for inspection. Pass ``order_by`` for a deterministic result."""
    return (df.orderBy(*order_by) if order_by else df).limit(count)


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, which must be at least 1.

    Small counts are expanded without a shuffle. Larger counts are split into chunks, which are repartitioned
    according to the output size before being expanded.
    """
    columns = [name for name in df.columns if name != count_column]
    is_large = f"{count_column} > {min(REPEATS_IN_PLACE, REPEAT_CHUNK)}"
    df, totals = materialize_with_totals(
        df, dealt=total(f"IF({is_large}, double({count_column}), 0)", "dealt")
    )
    chunks = df.where(f"NOT {is_large}").selectExpr("*", "0L AS _made")
    if totals["dealt"]:
        large_chunks = df.where(is_large).selectExpr(
            "*", f"explode(sequence(0L, {count_column} - 1, {REPEAT_CHUNK}L)) AS _made"
        )
        chunks = chunks.union(
            large_chunks.repartition(
                estimate_task_count(df.sparkSession, totals["dealt"])
            )
        )
    explode_sql = f"explode(array_repeat(true, int(least({count_column} - _made, {REPEAT_CHUNK})))) AS _copy"
    return chunks.selectExpr("*", explode_sql).select(*columns)
