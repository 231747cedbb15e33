"""Cached, pre-partitioned edges for iterative message passing.

The edges are partitioned by source and cached once. Vertex tables that are grouped by id and checkpointed are
co-partitioned with them, so each iteration shuffles only the pre-aggregated messages. Hot source keys are
salted across many partitions, at the cost of a second shuffle for the vertex table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from edgewise.plans.sizing import MAX_TASK_ROWS, session_settings, estimate_task_count
from edgewise.plans.skew import Salt, estimate_key_load
from edgewise.plans.workspace import get_shared_folder


@dataclass(frozen=True)
class CachedEdges:
    """Cached edges, valid only inside the ``resident_edges`` context that created them."""

    edges: DataFrame
    salt: Salt
    join_hint: str

    def send(self, values: DataFrame) -> DataFrame:
        """Send each row, keyed by ``id``, along that vertex's outgoing edges, including any extra edge columns.

        In the result, ``id`` is the receiving vertex.
        """
        join_keys = ["src", *self.salt.columns]
        senders = self.salt.copy(values.withColumnRenamed("id", "src"))
        return (
            self.edges.join(senders.hint(self.join_hint), join_keys)
            .drop(*join_keys)
            .withColumnRenamed("dst", "id")
        )

    def align(
        self, vertices: DataFrame, other: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join two tables that have one row per ``id``."""
        return vertices.join(other.hint(self.join_hint), "id", how)

    def fetch(self, rows: DataFrame, key: str, values: DataFrame) -> DataFrame:
        """Look up ``values`` for the vertex in column ``key``. ``values`` must have one row per ``id`` and no nulls.

        Values for hot source keys are broadcast. Rows that request a hot key are partitioned by ``sender``
        instead, which avoids skew without reshuffling ``values``.
        """
        value_cols = [name for name in values.columns if name != "id"]
        values, requests = values.selectExpr("id AS src", *value_cols), rows.withColumn(
            "src", col(key)
        )
        if self.salt.columns:
            hot_values = values.filter(f"{self.salt.slices} > 1").toDF(
                "src", *(f"_hot_{name}" for name in value_cols)
            )
            requests = requests.join(broadcast(hot_values), "src", "left")
            requests = requests.withColumn(
                "src", expr(f"IF(_hot_{value_cols[0]} IS NULL, src, sender)")
            )
            value_cols = [
                f"coalesce(_hot_{name}, {name}) AS {name}" for name in value_cols
            ]
        return requests.join(values.hint(self.join_hint), "src").selectExpr(
            *rows.columns, *value_cols
        )


@contextmanager
def resident_edges(
    edges: DataFrame,
    distinct: bool = True,
    vertices: DataFrame | None = None,
    weight: int = 1,
) -> Iterator[CachedEdges]:
    """Partition and cache edges within a context. Results used afterwards must be checkpointed inside it.

    Adaptive query execution is disabled in the context, because checkpointing an adaptive plan loses its
    partitioning. The partition count is derived from the graph size, including any extra ``vertices``. ``weight`` is
    the message size relative to a few numeric columns. A weight above 1 scales up the partition count accordingly
    and selects a sort-merge join, which can spill.
    """
    spark = edges.sparkSession
    get_shared_folder(spark)
    sources = edges.select("src")
    load = estimate_key_load(
        sources if vertices is None else sources.union(vertices.select("id")), ["src"]
    )
    num_partitions = estimate_task_count(spark, weight * load.rows)
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": num_partitions,
    }
    # A hash join avoids sorting but cannot spill, so use it only when partitions are known to be small.
    use_hash_join = weight == 1 and load.rows / num_partitions <= MAX_TASK_ROWS
    with session_settings(spark, settings):
        keys = ["src", *load.salt.columns]
        if distinct and not load.salt.columns:
            # No hot sources means no hot edges, so deduplication can safely reuse the repartition shuffle.
            partitioned = edges.repartition(num_partitions, *keys).distinct()
        else:
            partitioned = load.salt.deal(
                edges.distinct() if distinct else edges
            ).repartition(num_partitions, *keys)
        partitioned = (
            partitioned if use_hash_join else partitioned.sortWithinPartitions(*keys)
        ).persist()
        try:
            yield CachedEdges(
                partitioned, load.salt, "shuffle_hash" if use_hash_join else "merge"
            )
        finally:
            partitioned.unpersist()
