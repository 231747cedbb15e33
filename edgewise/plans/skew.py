"""Hot key detection and salting for skewed joins.

Adaptive query execution (AQE) splits a skewed partition based only on its input bytes, and only when both sides
come directly from a shuffle. Graph joins break both assumptions: a hub's output is the product of its two sides,
and one side is usually an aggregate. Hot keys are therefore salted explicitly. Salting affects only partitioning,
never the result, so estimated key frequencies are sufficient.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, expr

from edgewise.plans.sizing import get_min_task_rows, estimate_task_count

# Any key outside the top MAX_HOT_KEYS accounts for less than 1/MAX_HOT_KEYS of the work and is not salted.
MAX_HOT_KEYS = 20_000
# A key is hot if it accounts for more than this fraction of one task's work.
HOT_SHARE = 0.25
# Salt buckets are hashed to tasks, so they must be several times smaller than the hot threshold to balance the load.
SLICES_PER_HOT_SHARE = 4
# Expected number of sampled rows for the smallest key that can be hot.
SAMPLES_PER_HOT_KEY = 200
# The equivalent for each side of a self-join.
SAMPLES_PER_HOT_SIDE = 16


def _key_hash_sql(keys: Sequence[str]) -> str:
    return "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))


def _next_power_of_two(at_least: float) -> int:
    return 1 << max(0, math.ceil(at_least) - 1).bit_length()


def _hot_key_threshold(spark: SparkSession, all_work: float) -> int:
    return max(
        get_min_task_rows(spark),
        math.ceil(HOT_SHARE * all_work / estimate_task_count(spark, all_work)),
    )


@dataclass(frozen=True)
class Salt:
    """Splits hot keys into salt buckets. ``slices`` is SQL for a key's bucket count, or ``None`` if no key is hot.

    Salt one side of a join with ``deal``, replicate the other with ``copy``, and add ``columns`` to the join keys.
    All three are no-ops when there are no hot keys.
    """

    slices: str | None
    column: str = "_slice"

    @classmethod
    def for_hashes(
        cls,
        keys: Sequence[str],
        bucket_counts: Mapping[int, int],
        column: str = "_slice",
    ) -> Salt:
        """Build a salt from a mapping of key hash to bucket count."""
        hashes_by_count = defaultdict(list)
        for key_hash, count in sorted(bucket_counts.items()):
            if count > 1:
                hashes_by_count[count].append(f"{key_hash}L")
        branches = " ".join(
            f"WHEN {_key_hash_sql(keys)} IN ({', '.join(hashes)}) THEN {count}"
            for count, hashes in hashes_by_count.items()
        )
        return cls(f"CASE {branches} ELSE 1 END" if branches else None, column)

    @classmethod
    def for_at_most(cls, spark: SparkSession, bound: str, all_rows: int) -> Salt:
        """Build a salt from ``bound``, a column on both sides that holds an upper bound on the key's row count."""
        return cls(
            f"int(1 + {SLICES_PER_HOT_SHARE} * ({bound} div {_hot_key_threshold(spark, all_rows)}))"
        )

    @property
    def columns(self) -> list[str]:
        return [self.column] if self.slices else []

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        Including the partition id in the hash spreads out duplicate rows. Unlike a random number, it does not
        depend on row order, so a retried task assigns the same buckets.
        """
        if not self.slices:
            return rows
        row_hash = f"xxhash64({_key_hash_sql(rows.columns)}, spark_partition_id())"
        return rows.selectExpr(
            "*", f"int(pmod({row_hash}, {self.slices})) AS {self.column}"
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        if not self.slices:
            return rows
        return rows.selectExpr(
            "*", f"explode(sequence(0, {self.slices} - 1)) AS {self.column}"
        )


# No-op salt for joins that output no more rows than they read and whose sides both come directly from a shuffle.
# AQE handles skew in these joins, so no load estimate is needed.
LEFT_TO_SPARK = Salt(None)


@dataclass(frozen=True)
class KeyLoad:
    """A table's estimated row count, its recommended task count, and the salt that balances those tasks."""

    rows: float
    tasks: int
    salt: Salt


@dataclass(frozen=True)
class JoinLoad:
    """The recommended task count for a many-to-many join, and the two salts that split each hot key into a grid."""

    tasks: int
    left_salt: Salt
    right_salt: Salt


def _heaviest_keys(loads: DataFrame) -> tuple[list[tuple[Row, int]], float]:
    """Given one ``work`` row per key, return (row, bucket count) for each hot key, along with the total work."""
    spark = loads.sparkSession
    metric_columns = [name for name in loads.columns if name != "key_hash"]
    # Also aggregate every key under a null key, so a single job returns both the total and the heaviest keys.
    group_key_sql = f"explode(IF(work > {get_min_task_rows(spark)}, array(NULL, key_hash), array(NULL))) AS key_hash"
    rows = (
        loads.selectExpr(group_key_sql, *metric_columns)
        .groupBy("key_hash")
        .agg(*(expr(f"sum({name}) AS {name}") for name in metric_columns))
        .orderBy(expr("key_hash IS NOT NULL"), desc("work"))
        .limit(1 + MAX_HOT_KEYS)
        .collect()
    )
    total_work = rows[0].work if rows else 0.0
    threshold = _hot_key_threshold(spark, total_work)
    hot_keys = [
        (row, _next_power_of_two(SLICES_PER_HOT_SHARE * row.work / threshold))
        for row in rows[1:]
        if row.work > threshold
    ]
    return hot_keys, total_work


def estimate_key_load(rows: DataFrame, keys: Sequence[str]) -> KeyLoad:
    """Sample ``rows`` to estimate the row count and detect hot keys."""
    spark = rows.sparkSession
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / get_min_task_rows(spark))
    hot_keys, total_rows = _heaviest_keys(
        rows.selectExpr(f"{_key_hash_sql(keys)} AS key_hash")
        .sample(fraction=fraction, seed=0)
        .groupBy("key_hash")
        .agg(expr(f"count(*) / {fraction}D AS work"))
    )
    salt = Salt.for_hashes(
        keys, {row.key_hash: num_buckets for row, num_buckets in hot_keys}
    )
    return KeyLoad(total_rows, estimate_task_count(spark, total_rows), salt)


def estimate_join_load(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    split_right: bool = True,
    mirrored: bool = False,
) -> JoinLoad:
    """Estimate each key's input and output rows from per-key counts on both sides, without running the join.

    A sample can miss the few rows that match a hot key on the other side, so sampling is used only for
    ``mirrored`` inputs, where a hot key has many rows on both sides.
    """
    fraction = (
        min(1.0, SAMPLES_PER_HOT_SIDE / math.sqrt(get_min_task_rows(left.sparkSession)))
        if mirrored
        else 1.0
    )
    if fraction < 1:
        left = left.sample(fraction=fraction, seed=0)
        right = right.sample(fraction=fraction, seed=1 << 32)
    key_hash = f"{_key_hash_sql(keys)} AS key_hash"
    hot_keys, total_work = _heaviest_keys(
        left.selectExpr(key_hash, "true AS is_left")
        .unionByName(right.selectExpr(key_hash, "false AS is_left"))
        .groupBy("key_hash")
        .agg(
            expr("count_if(is_left) AS lefts"), expr("count_if(NOT is_left) AS rights")
        )
        .withColumns({side: col(side) / fraction for side in ("lefts", "rights")})
        .withColumn("work", expr("double(lefts) * rights + lefts + rights"))
    )
    left_bucket_counts, right_bucket_counts = {}, {}
    for row, cells in hot_keys:
        # Square grid cells minimize row replication.
        left_buckets = (
            min(
                cells,
                _next_power_of_two(math.sqrt(cells * row.lefts / max(row.rights, 1))),
            )
            if split_right
            else cells
        )
        left_bucket_counts[row.key_hash], right_bucket_counts[row.key_hash] = (
            left_buckets,
            cells // left_buckets,
        )
    return JoinLoad(
        estimate_task_count(left.sparkSession, total_work),
        Salt.for_hashes(keys, left_bucket_counts, "_left_slice"),
        Salt.for_hashes(keys, right_bucket_counts, "_right_slice"),
    )
