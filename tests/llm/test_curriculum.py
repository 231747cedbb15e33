import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from edgewise.llm import queries
from edgewise.llm.curriculum import (
    PLAN_COLUMNS,
    Schedule,
    allocate_capped_shares,
    round_robin_scheduler,
    plan_mix,
    build_training_order,
)
from edgewise.plans.sizing import session_settings
from tests.llm.support import (
    conflicting_columns_intact,
    documents,
    run_sql,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, assert_rows, physical_plan, collect_rows


def expected_targets(source_sizes, weights):
    """Compute per-source targets by capping and redistributing the excess until none exceeds its cap."""
    capped_targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(capped_targets.values())
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def assert_plan_matches_targets(plan, texts):
    source_sizes = Counter()
    for source, text in texts:
        source_sizes[source] += len((text or "").split())
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = expected_targets(
        source_sizes,
        {source: 1 + index % 3 for index, source in enumerate(sorted_sources)},
    )
    rows = plan.collect()
    assert len(rows) == len(texts)
    for source in source_sizes:
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.size * len(row.positions) <= 3 * row.size
            for row in source_rows
        )


def test_allocated_shares_respect_caps():
    assert allocate_capped_shares(100, [1, 1, 2, 0], [10, 28, 500, 500]) == [
        10,
        28,
        62,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [10, 0]) == [10, 0]


@pytest.mark.parametrize("weights", [(1,), (1, -1), (1, float("nan"))])
def test_schedule_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="schedule"):
        Schedule(weights)


def test_source_proportions_follow_schedule_throughout_training(spark, as_if_large):
    docs = documents(
        spark,
        [(n, "four words of text", "dip" if n % 4 else "peak") for n in range(2000)],
    )
    scheduler = round_robin_scheduler(Schedule((1, 0, 0, 1)), Schedule((0, 1, 1, 0)))
    mix = collect_rows(
        build_training_order(plan_mix(docs, scheduler)).select(
            "position", "source", "doc_id"
        )
    )
    assert len(mix) == 2000 and mix == sorted(mix) and 0 < mix[0][0] < mix[-1][0] < 1
    peak_fractions = [
        sum(source == "peak" for _, source, _ in mix[start : start + 333]) / 333
        for start in range(0, 1998, 333)
    ]
    assert peak_fractions == pytest.approx([0.25, 0.75, 1, 1, 0.75, 0.25], abs=0.02)
    repartitioned_mix = build_training_order(
        plan_mix(docs.repartition(7, "doc_id"), scheduler)
    )
    assert collect_rows(repartitioned_mix.select("position", "source", "doc_id")) == mix


def test_heavily_duplicated_row_avoids_skew_and_preserves_order(spark):
    docs = documents(
        spark,
        [(n, "word " * (n % 7), "ab"[n % 2]) for n in range(600)]
        + [(None, "the same", "a")] * 600,
    )
    expected = collect_rows(build_training_order(plan_mix(docs, queries.CURRICULUM)))
    shuffle_settings = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, LARGE_DATA_SETTINGS | shuffle_settings):
        plan = plan_mix(docs, queries.CURRICULUM)
        assert collect_rows(build_training_order(plan)) == expected
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in collect_rows(
                plan.select(spark_partition_id(), "taken")
            )
        )
    assert max(partition_sizes.values()) < 200


def test_plan_mix_shuffles_documents_once(spark, as_if_large):
    plan = physical_plan(
        plan_mix(
            documents(spark, [(n, "some words") for n in range(50)]), queries.CURRICULUM
        )
    )
    # The other two exchanges shuffle only the per-bucket sums.
    assert len(re.findall("Exchange hashpartitioning", plan)) == 3


def test_handles_edge_case_rows(spark):
    rows = [(n, "word " * (n % 17), "hot") for n in range(300)] + [
        (1, "same row", "Z")
    ] * 40
    rows += [(None, "a b c", None), (None, None, None), (2, "", "empty")]
    rows += [(3, "long " * 100_000, "é"), (4, "x", "\U0001f600")]
    plan = plan_mix(
        with_conflicting_columns(documents(spark, rows)), queries.CURRICULUM
    )
    assert_plan_matches_targets(plan, [(source, text) for _, text, source in rows])
    assert conflicting_columns_intact(
        build_training_order(plan), [*PLAN_COLUMNS, "epoch", "position"]
    )
    assert_rows(
        build_training_order(plan_mix(documents(spark, []), queries.CURRICULUM)), []
    )


def test_source_mixing_matches_targets_on_sample_data(spark, sample):
    texts = run_sql(sample, "SELECT source, text FROM documents")
    assert_plan_matches_targets(queries.source_mixing(spark, sample), texts)
