"""Test helpers for building inputs, comparing results and inspecting query plans."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from edgewise.plans.frames import create_local_df
from edgewise.plans.sizing import MIN_TASK_ROWS_SETTING
from edgewise.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Simulate large data: disable automatic broadcast joins and treat keys with only a few rows as skewed.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MIN_TASK_ROWS_SETTING: 4,
}

# Duplicate edges and self-loops chosen so that each triangle counting rule gives a different result.
MULTIGRAPH_EDGES = (
    [(1, 2)] * 2 + [(2, 3)] * 3 + [(3, 1), (4, 4), (4, 5), (5, 4), (6, 6), (7, 7)]
)


def make_edges_df(spark: SparkSession, edges: Sequence[tuple]) -> DataFrame:
    id_type = "string" if edges and isinstance(edges[0][0], str) else "bigint"
    return create_local_df(spark, edges, f"src {id_type}, dst {id_type}")


def make_ids_df(spark: SparkSession, ids: Iterable[int | None]) -> DataFrame:
    return create_local_df(spark, [(value,) for value in ids], "id bigint")


def make_hub_graph(
    seed: int, num_vertices: int = 25, num_edges: int = 180
) -> list[tuple[int, int]]:
    """Generate random edges, including duplicates and self-loops, where about a third of the endpoints are vertex 0."""
    rng = random.Random(seed)

    def sample_vertex() -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(num_vertices)

    return [(sample_vertex(), sample_vertex()) for _ in range(num_edges)]


def write_parquet(path: Path, table: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table as Parquet and return the directory. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_edge_file(directory: Path, edges: Iterable[tuple]) -> str:
    return write_text(directory / "edges.csv", (f"{src},{dst}" for src, dst in edges))


def read_text_parts(directory: Path | str) -> list[list[str]]:
    """Return the lines of each part file."""
    return [
        part.read_text(encoding="utf-8").split("\n")[:-1]
        for part in sorted(Path(directory).glob("part-*"))
    ]


def read_text_lines(directory: Path | str) -> list[str]:
    return sorted(line for part in read_text_parts(directory) for line in part)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query `data_dir` with DuckDB and return column names and rows. Spilling is disabled so runaway queries fail."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, converting timestamps to naive UTC datetimes."""

    def normalize(value):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize, row)) for row in df.collect()]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats get a tolerance as summation order varies."""

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(collect_rows(df), key=non_float_key)
    expected = sorted(expected, key=non_float_key)
    assert list(map(non_float_key, actual)) == list(map(non_float_key, expected))
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for left, right in zip(actual_row, expected_row, strict=True):
            assert left == right or math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-12
            ), (actual_row, expected_row)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    """Count shuffle exchanges, excluding reused ones and those behind a cache. Requires a plan built without AQE."""

    def count_exchanges(node) -> int:
        children = node.children()
        return (node.nodeName() == "Exchange") + sum(
            count_exchanges(children.apply(i)) for i in range(children.size())
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan())


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
