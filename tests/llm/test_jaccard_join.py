import itertools
import random

import pytest

from edgewise.llm import queries, set_join
from edgewise.llm.jaccard_join import (
    find_duplicate_groups,
    keep_one_per_group,
    similar_pairs,
)
from edgewise.llm.set_join import find_similar_sets, choose_size_boundary
from edgewise.llm.shingle_sets import (
    deduplicate_shingle_sets,
    order_shingles_by_frequency,
)
from edgewise.plans.frames import create_local_df
from tests.llm.support import (
    conflicting_columns_intact,
    documents,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows


def shingles(text, width):
    words = text.encode().lower().split()
    return frozenset(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


def links(texts, width, percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    return [
        (left, right)
        for (left, a), (right, b) in itertools.combinations(
            sorted(shingle_sets.items()), 2
        )
        if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) > 0
        and 100 * len(a & b) >= percent * len(a | b)
    ]


def connected_components(ids, pairs):
    components = {doc_id: {doc_id} for doc_id in ids}
    for left, right in pairs:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}


def make_near_duplicates(width):
    """Generate clusters of texts of varying length by editing earlier ones, so many pairs fall near any threshold."""
    rng, texts = random.Random(0), {}
    for size in (1, 3, 6, 9, 12, 16, 22, 30, 45, 80):
        cluster = [prose(size, size).split()]
        for _ in range(25):
            words = list(rng.choice(cluster))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = rng.choices(
                ["x", "y", f"z{rng.random()}"], k=rng.randrange(2)
            )
            cluster.append(words)
        texts |= {
            shingles(" ".join(words), width): " ".join(words)
            for words in cluster
            if words
        }
    return dict(enumerate(texts.values()))


def test_finds_all_similar_pairs_with_large_data_plans(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(set_join, "CELL_ELEMENTS", 4 * set_join.MIN_SET_ELEMENTS)
    texts = make_near_duplicates(2)
    pairs, members = similar_pairs(
        documents(spark, texts | {999: texts[0].upper()}), 2, 70, boundary=14
    )
    assert_rows(pairs, links(texts, 2, 70))
    assert_rows(members, [*zip(texts, texts, strict=True), (999, 0)])


def test_subset_and_posting_list_strategies_yield_same_components(spark):
    texts = make_near_duplicates(1)
    docs = documents(spark, texts)
    _, shingle_sets = deduplicate_shingle_sets(docs, 1, 85)
    doc_ids = dict(collect_rows(shingle_sets.select("set_id", "first.doc_id")))
    ordered = order_shingles_by_frequency(docs, shingle_sets, 1, 85)
    for boundary in (0, 1000):
        pairs = [
            (doc_ids[src], doc_ids[dst])
            for src, dst in find_similar_sets(ordered, 85, False, boundary).collect()
        ]
        assert connected_components(texts, pairs) == connected_components(
            texts, links(texts, 1, 85)
        )


def test_large_near_duplicate_cluster_yields_one_edge_per_duplicate(spark):
    docs = documents(spark, {n: f"{prose(1, 100)} page{n}" for n in range(1500)})
    _, shingle_sets = deduplicate_shingle_sets(docs, 5, 80)
    assert (
        find_similar_sets(
            order_shingles_by_frequency(docs, shingle_sets, 5, 80), 80, False
        ).count()
        == 1499
    )


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(doc_frequency):
        rows = [
            (size, size, list(range(size)), [doc_frequency] * size)
            for size in (5, 10, 40, 400)
        ]
        schema = "set_id bigint, size int, shared array<bigint>, holders array<bigint>"
        return choose_size_boundary(create_local_df(spark, rows, schema), 85)

    assert (compute_boundary(2), compute_boundary(100)) == (11, 41)


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 60_000)
    rows = [
        (1, None, 1),
        (2, "", 2),
        (3, " \n", 3),
        (4, "", 4),
        (5, "Two words", 5),
        (6, "two\tWORDS", 5),
        (None, "two words", 5),
        (7, "É", 7),
        (8, "é", 8),
        (9, long_text + " more", 9),
        (10, long_text, 9),
        (11, long_text[: len(long_text) // 2], 11),
        (12, "a repeated row", 12),
        (12, "a repeated row", 12),
        (None, "nameless", None),
    ]
    docs = with_conflicting_columns(documents(spark, [row[:2] for row in rows]))
    groups = find_duplicate_groups(docs)
    expected = [
        (doc_id, len(shingles(text or "", 5)), component_id)
        for doc_id, text, component_id in rows
    ]
    assert_rows(groups.select("doc_id", "n_shingles", "component_id"), expected)
    deduplicated = keep_one_per_group(docs, groups)
    assert_rows(
        deduplicated.select("doc_id", "text"),
        {row[:2] for row in rows if row[0] == row[2]},
    )
    assert conflicting_columns_intact(deduplicated)


def test_rejects_threshold_of_50_percent_or_less(spark):
    with pytest.raises(ValueError, match="percent"):
        similar_pairs(documents(spark, []), percent=50)


def test_sample_matches_brute_force(spark, sample):
    texts = dict(run_sql(sample, "SELECT doc_id, text FROM documents"))
    component_ids = connected_components(texts, links(texts, 4, 85))
    expected = [
        (doc_id, len(shingles(text, 4)), component_ids[doc_id])
        for doc_id, text in texts.items()
    ]
    assert_rows(queries.jaccard_join(spark, sample), expected)
