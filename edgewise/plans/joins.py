"""Equi-joins that keep partitions balanced when join keys are skewed.

The ``strategy`` never affects the result. ``auto`` broadcasts the right side if it is within the session's threshold,
``broadcast`` does so up to a fixed limit, and ``shuffle`` requests no broadcast. Above these limits, every strategy
falls back to a shuffle join.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from edgewise.plans.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    count_source_rows,
    estimate_task_count,
)
from edgewise.plans.skew import (
    LEFT_TO_SPARK,
    Salt,
    estimate_join_load,
    estimate_key_load,
)
from edgewise.plans.workspace import materialize_with_totals

log = logging.getLogger(__name__)

STRATEGIES = ("auto", "shuffle", "broadcast")
MAX_BROADCAST_BYTES = 128 * 1024 * 1024
MAX_BROADCAST_ROWS = 5_000_000
# Upper bound on distinct keys per byte for any encoding. Delta-encoded consecutive ids come closest.
MAX_KEYS_PER_BYTE = 64
# Up to this many keys are also pushed down to the scan, so it can skip non-matching pages of a sorted file.
MAX_PUSHED_KEYS = 500
# Maximum average fan-out (matches per row) at which a broadcast join runs without repartitioning.
MAX_UNSPREAD_FAN = 4


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    strategy: str = "auto",
    keys_like: DataFrame | None = None,
    salt: Salt | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key; ``how`` is inner, left, left_semi or left_anti.

    Duplicate keys in ``lookup_df`` are still joined, but only ``many_to_many_join`` sizes its tasks for the fan-out.

    In a shuffle join, the hot keys of ``rows`` are salted. Unless ``salt`` is provided, detecting them takes a pass
    over ``rows``, or over ``keys_like``, a cheaper DataFrame with a similar key distribution.
    """
    keys = _validate_join_keys(rows, lookup_df, on)
    if _within_byte_limit(lookup_df, strategy) and _within_row_limit(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)
    salt = (
        salt or estimate_key_load(rows if keys_like is None else keys_like, keys).salt
    )
    lookup_df = (
        salt.copy(lookup_df).hint("merge")
        if strategy == "shuffle"
        else salt.copy(lookup_df)
    )
    return salt.deal(rows).join(lookup_df, keys + salt.columns, how).drop(*salt.columns)


def filter_by_keys(table: DataFrame, keys_df: DataFrame, sorted_by: str) -> DataFrame:
    """Semi-join a large stored ``table`` to ``keys_df`` on all columns of ``keys_df``.

    Used for batch lookups. A small key set is broadcast to avoid shuffling the table, and a very small one is also
    pushed down, which prunes the scan if the files are sorted by ``sorted_by``. The table is read at most once.
    """
    keys_df, totals = materialize_with_totals(keys_df.distinct())
    if totals["rows"] <= MAX_PUSHED_KEYS:
        table = table.filter(
            col(sorted_by).isin([key for (key,) in keys_df.select(sorted_by).collect()])
        )
    return lookup_join(
        table,
        keys_df,
        keys_df.columns,
        "left_semi",
        strategy="broadcast",
        salt=LEFT_TO_SPARK,
    )


def list_lookup_join(
    rows: DataFrame, lists: DataFrame, on: str, entries: DataFrame
) -> DataFrame:
    """Inner-join ``rows`` to a lookup table of lists, estimating a key's load as its rows times its ``entries``."""
    load = estimate_join_load(rows, entries, [on], split_right=False)
    keys = [on, *load.left_salt.columns]
    salted = load.left_salt.deal(rows)
    replicated = load.left_salt.copy(lists)
    joined = salted.repartition(load.tasks, *keys).join(
        replicated.repartition(load.tasks, *keys).hint("merge"), keys
    )
    return joined.drop(*load.left_salt.columns)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    strategy: str = "auto",
    mirrored: bool = False,
) -> DataFrame:
    """Inner-join two DataFrames that both have duplicate keys, so the output may be far larger than the input.

    A shuffle join estimates its load first, sizes its partition count for the output, and salts each hot key into a
    grid of evenly sized cells. If the sides are ``mirrored`` (equal row counts per key), a sample is enough for the
    estimate.
    """
    keys = _validate_join_keys(left, right, on)
    # Check the row count too, because a file of duplicate rows compresses to almost nothing.
    if _within_byte_limit(right, strategy) and right.count() <= MAX_BROADCAST_ROWS:
        return _repartition_for_output(left, right, keys).join(broadcast(right), keys)

    load = estimate_join_load(left, right, keys, mirrored=mirrored)
    salt_columns = load.left_salt.columns + load.right_salt.columns
    left = load.right_salt.copy(load.left_salt.deal(left)).repartition(
        load.tasks, *keys, *salt_columns
    )
    right = load.left_salt.copy(load.right_salt.deal(right)).repartition(
        load.tasks, *keys, *salt_columns
    )
    return left.join(right.hint("merge"), keys + salt_columns).drop(*salt_columns)


def _repartition_for_output(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Repartition the left side of a broadcast join evenly, based on the size of the join output."""
    spark = left.sparkSession
    if fits_broadcast(left):
        # An input this small would be read by one task. Spreading it over all cores is cheaper than measuring fan-out.
        return left.repartition(spark.sparkContext.defaultParallelism)
    match_counts = broadcast(right.groupBy(*keys).agg(expr("count(*) AS partners")))
    sizes = (
        left.select(*keys)
        .join(match_counts, keys, "left")
        .selectExpr("count(*)", "coalesce(sum(double(partners)), 0)")
    )
    rows_in, rows_out = sizes.first()
    return (
        left.repartition(estimate_task_count(spark, rows_in + rows_out))
        if rows_out > MAX_UNSPREAD_FAN * rows_in
        else left
    )


def _within_row_limit(df: DataFrame) -> bool:
    """Check the broadcast row limit, since compressed size is a poor proxy for broadcast memory usage."""
    return (
        MAX_KEYS_PER_BYTE * estimate_size_bytes(df) <= MAX_BROADCAST_ROWS
        or count_source_rows(df) <= MAX_BROADCAST_ROWS
    )


def _validate_join_keys(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> list[str]:
    """Return the join keys as a list. Types must match on both sides because hot keys are identified by hash."""
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        left_type, right_type = (
            side.schema[key].dataType.simpleString() for side in (left, right)
        )
        if left_type != right_type:
            raise TypeError(f"join key {key} is {left_type} and {right_type}")
    return keys


def _within_byte_limit(df: DataFrame, strategy: str) -> bool:
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    if strategy != "broadcast":
        return strategy == "auto" and fits_broadcast(df)
    if estimate_size_bytes(df) > MAX_BROADCAST_BYTES:
        log.warning("the table is too large to broadcast; shuffling instead")
        return False
    return True
