import logging
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from edgewise.operators.paths import two_hop_neighbors
from edgewise.plans import frames, joins, skew
from edgewise.plans.frames import repeat_rows, create_local_df
from edgewise.plans.joins import (
    STRATEGIES,
    many_to_many_join,
    lookup_join,
    filter_by_keys,
)
from edgewise.plans.sizing import (
    MAX_TASK_ROWS,
    MAX_TASKS,
    MIN_TASK_ROWS_SETTING,
    session_settings,
    estimate_task_count,
)
from edgewise.plans.skew import estimate_join_load, estimate_key_load
from edgewise.plans.workspace import materialize
from tests.support import assert_rows, make_hub_graph, physical_plan


@pytest.fixture
def shuffles_only(spark):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, MIN_TASK_ROWS_SETTING: 1000}
    ):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_plan, how):
    df = create_local_df(
        spark,
        [*make_hub_graph(1), *[(None, 1)] * 40, *[(99, 1)] * 40],
        "key bigint, value bigint",
    )
    lookup_df = create_local_df(
        spark,
        [(key, f"name {key}") for key in range(0, 25, 2)],
        "key bigint, name string",
    )
    assert_rows(
        lookup_join(df, lookup_df, "key", how),
        map(tuple, df.join(lookup_df, "key", how).collect()),
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_many_to_many_join_matches_plain_join(spark, either_plan, strategy):
    left, right = make_hub_graph(1), make_hub_graph(2)
    input_dfs = create_local_df(spark, left, "key bigint, x bigint"), create_local_df(
        spark, right, "key bigint, y bigint"
    )
    joined = many_to_many_join(*input_dfs, "key", strategy)
    assert_rows(
        joined,
        [
            (left_key, x, y)
            for left_key, x in left
            for right_key, y in right
            if left_key == right_key
        ],
    )


def test_broadcast_respects_size_limits(spark, monkeypatch, caplog):
    df = spark.range(100)
    assert "BroadcastHashJoin" in physical_plan(many_to_many_join(df, df, "id"))
    assert "BroadcastHashJoin" not in physical_plan(
        many_to_many_join(df, df, "id", "shuffle")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10}):
        assert "BroadcastHashJoin" not in physical_plan(lookup_join(df, df, "id"))
        assert "BroadcastHashJoin" not in physical_plan(many_to_many_join(df, df, "id"))
        assert "BroadcastHashJoin" in physical_plan(
            many_to_many_join(df, df, "id", "broadcast")
        )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 99)
    assert "BroadcastHashJoin" not in physical_plan(
        many_to_many_join(df, df, "id", "broadcast")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    with caplog.at_level(logging.WARNING):
        assert "BroadcastHashJoin" not in physical_plan(
            many_to_many_join(df, df.limit(9), "id", "broadcast")
        )
    assert "too large to broadcast" in caplog.text


def test_skewed_key_is_salted_into_small_buckets(spark, shuffles_only):
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    load = estimate_key_load(df, ["key"])
    assert load.rows == pytest.approx(90_000, rel=0.05)
    assert load.salt.deal(df).filter("key <> -1 AND _slice > 0").isEmpty()
    max_bucket_rows = (
        load.salt.deal(df)
        .groupBy("key", *load.salt.columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_rows < 90_000 / load.tasks / 3


def test_high_fanout_key_is_salted_on_both_join_sides(spark, shuffles_only):
    df = spark.range(20_000).selectExpr("IF(id < 600, -1, id) AS key", "id")
    load = estimate_join_load(df, df, ["key"])
    assert load.left_salt.slices and load.right_salt.slices
    joined = many_to_many_join(df, df.withColumnRenamed("id", "other"), "key")
    rows_per_task = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 600 * 600 + 19_400
    assert max(rows_per_task) < sum(rows_per_task) / 2


def test_uniform_keys_are_not_salted(spark, shuffles_only):
    assert estimate_key_load(spark.range(50_000), ["id"]).salt.columns == []


def test_rejects_mismatched_key_types_and_unknown_strategy(spark):
    bigint_df = spark.range(3)
    with pytest.raises(TypeError, match="bigint and int"):
        lookup_join(bigint_df, bigint_df.selectExpr("int(id) AS id"), "id")
    with pytest.raises(ValueError, match="strategy"):
        many_to_many_join(bigint_df, bigint_df, "id", "fastest")


def test_task_count_scales_with_row_count(spark):
    assert estimate_task_count(spark, 0) == 2
    assert (
        estimate_task_count(spark, MAX_TASK_ROWS)
        == spark.sparkContext.defaultParallelism
    )
    assert estimate_task_count(spark, 1000 * MAX_TASK_ROWS) == 1000
    assert estimate_task_count(spark, 1e15) == MAX_TASKS


def test_rows_are_repeated_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(frames, "REPEAT_CHUNK", 4)
    repeat_counts = {"a": 1, "b": 4, "c": 5, "d": 12, "e": 17, "f": 40}
    repeated = repeat_rows(
        create_local_df(spark, repeat_counts.items(), "name string, times bigint"),
        "times",
    )
    assert Counter(row.name for row in repeated.collect()) == repeat_counts


def max_task_share(df, weight_expr="1"):
    load_per_task = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(F.sum(expr(weight_expr)))
        .collect()
    ]
    return max(load_per_task) / sum(load_per_task)


def test_repeat_rows_shuffles_only_for_large_repeat_counts(spark):
    assert "Exchange" not in physical_plan(
        repeat_rows(spark.range(1, 9).selectExpr("id", "id AS times"), "times")
    )
    skewed_df = spark.range(9).selectExpr("id", "IF(id = 0, 2000000, 1) AS times")
    assert max_task_share(repeat_rows(skewed_df, "times")) < 0.3


def test_broadcast_join_repartitions_large_left_side_to_balance_output(spark):
    left = spark.range(40_000, numPartitions=4).selectExpr(
        "greatest(id, 2000) AS key", "id"
    )
    right = spark.range(300).selectExpr("2000L AS key", "id AS other")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 20_000}):
        joined = many_to_many_join(left, materialize(right), "key")
        assert (
            "BroadcastHashJoin" in physical_plan(joined)
            and max_task_share(joined) < 0.3
        )


def test_long_adjacency_list_with_few_followers_is_balanced_across_tasks(spark):
    edges = spark.range(1, 5_300).selectExpr(
        "IF(id < 300, id, 0) AS src", "IF(id < 300, 0, id) AS dst"
    )
    assert max_task_share(two_hop_neighbors(edges), "size(neighbors)") < 0.45


def test_lookup_table_over_row_limit_is_not_broadcast(spark, monkeypatch):
    df = materialize(spark.range(100))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
        assert "BroadcastHashJoin" in physical_plan(
            lookup_join(df, df, "id", strategy="broadcast")
        )
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 99)
        assert "BroadcastHashJoin" not in physical_plan(
            lookup_join(df, df, "id", strategy="broadcast")
        )


@pytest.mark.parametrize("keys", [0, 3, 1000])
def test_filter_by_keys_does_not_shuffle_table(spark, shuffles_only, keys):
    result = filter_by_keys(
        materialize(spark.range(5000)), spark.range(0, 2 * keys, 2), "id"
    )
    assert_rows(result, [(key,) for key in range(0, 2 * keys, 2)])
    assert "hashpartitioning" not in physical_plan(result) and (
        "In(id" in physical_plan(result)
    ) == (keys == 3)


def test_sampling_detects_skewed_key_in_self_join(spark, monkeypatch):
    row_counts, original = [], skew._heaviest_keys
    monkeypatch.setattr(
        skew,
        "_heaviest_keys",
        lambda loads: row_counts.append(loads.count()) or original(loads),
    )
    df = spark.range(20_000).selectExpr("IF(id < 600, -1, id) AS key")
    load = estimate_join_load(df, df, ["key"], mirrored=True)
    assert load.left_salt.slices and load.right_salt.slices
    assert row_counts[0] < 5_000
