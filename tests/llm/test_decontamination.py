import random
import re
from itertools import product

import pytest

from edgewise.llm import queries
from edgewise.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    find_passages,
    flag_contaminated,
)
from edgewise.llm.tables import SCHEMAS
from edgewise.plans.frames import create_local_df
from tests.llm.support import (
    conflicting_columns_intact,
    documents,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["benchmark"])


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return set(zip(*(words[offset:] for offset in range(5)), strict=False))


@pytest.mark.parametrize(("percent", "plans"), [(80, "as_if_large"), (50, "spark")])
def test_partial_overlaps_match_brute_force(spark, request, percent, plans):
    request.getfixturevalue(plans)
    rng = random.Random(0)
    template = "Which of the following statements is true? "
    items = [
        template * (n % 2) + prose(n, rng.choice([5, 9, 14, 24, 70, 300]))
        for n in range(50)
    ]

    def make_contaminated_text(seed):
        words = rng.choice(items).split()
        quoted_words = words[: round(len(words) * rng.uniform(0.5, 1.1))]
        return f"{prose(seed, 50)} {template} so {' '.join(quoted_words).upper()}"

    texts = {seed: make_contaminated_text(seed) for seed in range(100, 250)}
    overlaps = [
        (doc_id, item_id, len(shingles(item) & shingles(text)), len(shingles(item)))
        for doc_id, text in texts.items()
        for item_id, item in enumerate(items)
    ]
    expected = [
        (*ids, overlap_count / shingle_count)
        for *ids, overlap_count, shingle_count in overlaps
        if 100 * overlap_count >= percent * shingle_count
    ]
    leaks = find_leaks(
        documents(spark, texts),
        make_benchmark_df(spark, enumerate(items)),
        percent=percent,
    )
    assert any(containment == percent / 100 for *_, containment in expected)
    assert_rows(leaks.drop("doc"), expected)


@pytest.mark.parametrize(("length", "plans"), [(13, "as_if_large"), (8, "spark")])
def test_finds_passages_at_any_offset_and_enforces_min_length(
    spark, request, length, plans
):
    request.getfixturevalue(plans)
    item_words = [f"word{index}" for index in range(300)]
    cases = list(
        product(range(15), (0, 101, 300 - length), (length - 1, length), (0, 9))
    )
    texts = [
        "before " * prefix_length
        + ",\n".join(item_words[start : start + passage_length]).upper()
        + " after" * suffix_length
        for prefix_length, start, passage_length, suffix_length in cases
    ]
    text_with_gaps = " ".join(
        word for index, word in enumerate(item_words) if index % length
    )
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, text_with_gaps),
        *[(None, f"{prose(1, 20_000)} {texts[-1]}")] * 2,
    ]
    benchmark = make_benchmark_df(
        spark,
        [
            (1, " ".join(item_words)),
            (None, " ".join(item_words)),
            (2, "before " * 7),
            (3, None),
        ],
    )
    matches = find_passages(
        with_conflicting_columns(
            documents(spark, [*enumerate(texts), *edge_case_rows])
        ),
        benchmark,
        length,
    )
    assert_rows(
        matches.drop("doc"),
        [
            (None,),
            *(
                (n,)
                for n, (_, _, passage_length, _) in enumerate(cases)
                if passage_length == length
            ),
        ],
    )


def test_handles_edge_case_rows(spark):
    item = prose(1, 20)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, "Who wrote Hamlet?"),
        (3, "the"),
        (4, ""),
        (5, None),
    ]
    rows = [
        (1, None, 0),
        (2, "", 0),
        (3, f"{prose(2, 150_000)} {item}", 2),
        (4, "who\nwrote... HAMLET", 1),
        (4, "who\nwrote... HAMLET", 1),
        (4, "who wrote the play", 0),
        (None, item, 2),
        (None, "the", 0),
    ]
    docs = with_conflicting_columns(documents(spark, [row[:2] for row in rows]))
    leaks = find_leaks(docs, with_conflicting_columns(make_benchmark_df(spark, items)))
    assert_rows(
        flag_contaminated(docs, leaks),
        [
            (doc_id, leak_count > 0, leak_count, float(leak_count > 0))
            for doc_id, _, leak_count in rows
        ],
    )
    clean_docs = drop_contaminated(docs, leaks)
    assert_rows(
        clean_docs.select("doc_id", "text"), [row[:2] for row in rows if not row[2]]
    )
    assert conflicting_columns_intact(clean_docs)


def test_reports_all_duplicate_benchmark_items(spark, as_if_large):
    item = prose(1, 30)
    duplicate_items = [(n, item.upper() + "?" * (n % 7)) for n in range(3000)]
    benchmark = make_benchmark_df(spark, [*duplicate_items, (-1, prose(2, 30))])
    leaks = find_leaks(
        documents(spark, {1: f"{prose(3, 40)} {item}", 2: prose(4, 40)}), benchmark
    )
    assert_rows(leaks.drop("doc"), [(1, n, 1.0) for n in range(3000)])


def test_empty_benchmark_returns_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, {1: prose(1, 20)}), make_benchmark_df(spark, [])
        ).collect()
        == []
    )


def test_decontamination_matches_sql_on_sample_data(spark, sample):
    assert_rows(
        queries.decontamination(spark, sample),
        run_sql(sample, queries.DECONTAMINATION_SQL),
    )
