import itertools
import random
from collections import defaultdict

from edgewise.llm import queries
from edgewise.llm.line_dedup import delete_runs, find_repeated_runs, deduplicate_lines
from edgewise.llm.suffix_array import longest_earlier_matches, build_suffix_array
from edgewise.plans.frames import create_local_df
from edgewise.plans.workspace import materialize
from tests.llm.support import (
    conflicting_columns_intact,
    documents,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows


def common_prefix_length(left, right):
    return sum(
        1
        for _ in itertools.takewhile(
            lambda pair: pair[0] == pair[1], zip(left, right, strict=False)
        )
    )


def brute_force_deduplicate(texts, min_lines=3, min_chars=20):
    """Remove repeated runs by comparing the suffix at each line with those at all earlier occurrences of that line."""
    seen_suffixes = defaultdict(list)
    for text in texts:
        lines = text.split("\n")
        line_numbers = [
            line_number for line_number, line in enumerate(lines) if line.strip()
        ]
        nonblank, to_remove = [
            lines[line_number].strip() for line_number in line_numbers
        ], set()
        for pos, line in enumerate(nonblank):
            length = max(
                (
                    common_prefix_length(nonblank[pos:], suffix)
                    for suffix in seen_suffixes[line]
                ),
                default=0,
            )
            if (
                length >= min_lines
                or sum(map(len, nonblank[pos : pos + length])) >= min_chars
            ):
                to_remove.update(
                    range(line_numbers[pos], line_numbers[pos + length - 1] + 1)
                )
            seen_suffixes[line].append(nonblank[pos:])
        yield "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in to_remove
        )


def test_suffix_array_and_longest_earlier_matches_agree_with_brute_force(spark):
    rng = random.Random(0)
    base = rng.choices(range(3), k=23)
    sequences = [
        base,
        [7] * 11,
        base,
        [*base[4:], 9],
        [],
        [5],
        [0, 1] * 7,
        rng.choices(range(2), k=40),
    ]
    suffixes = sorted(
        (symbols[pos:], seq, pos)
        for seq, symbols in enumerate(sequences)
        for pos in range(len(symbols))
    )
    suffix_array = materialize(
        build_suffix_array(
            create_local_df(
                spark, enumerate(sequences), "seq bigint, symbols array<bigint>"
            )
        )
    )
    lcps = [
        0,
        *(
            common_prefix_length(prev[0], curr[0])
            for prev, curr in itertools.pairwise(suffixes)
        ),
    ]
    assert_rows(
        suffix_array,
        [(rank, seq, pos, lcps[rank]) for rank, (_, seq, pos) in enumerate(suffixes)],
    )

    def longest_match(suffix):
        return max(
            (
                common_prefix_length(suffix[0], other[0])
                for other in suffixes
                if other[1:] < suffix[1:]
            ),
            default=0,
        )

    expected = [
        (*suffix[1:], longest_match(suffix))
        for suffix in suffixes
        if longest_match(suffix)
    ]
    assert_rows(longest_earlier_matches(suffix_array, block=6), expected)


def test_random_short_lines_match_brute_force_with_large_data_plans(spark, as_if_large):
    rng = random.Random(1)
    lines = [
        "a",
        "b",
        " a\r",
        "",
        "  ",
        "c",
        "a longer line",
        "this line is long enough by itself",
    ]
    texts = [
        "\n".join(
            rng.choices([*lines, f"only in {n}"], [6, 6, 2, 2, 1, 3, 2, 1, 1], k=14)
        )
        for n in range(30)
    ]
    docs = documents(spark, reversed(list(enumerate(texts))))
    assert_rows(
        delete_runs(docs, find_repeated_runs(docs, 5)).select("doc_id", "text"),
        enumerate(brute_force_deduplicate(texts, 5)),
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 120_000)
    duplicate_text = prose(2, 30)
    notice = "This notice is on every page."
    rows = [
        (None, f"{notice}\nof an unnamed page", "of an unnamed page"),
        (1, None, None),
        (2, "", ""),
        (3, "\n \n", "\n \n"),
        (4, long_text, long_text),
        (5, long_text, ""),
        (6, duplicate_text, duplicate_text),
        (6, duplicate_text, duplicate_text),
        (7, f"{notice}\nok\n\n{notice}\n", f"{notice}\nok\n\n"),
        (8, "ok", "ok"),
    ]
    docs = with_conflicting_columns(documents(spark, [row[:2] for row in rows]))
    runs = find_repeated_runs(docs)
    expected_runs = [(None, 0, 0, 1), (5, 0, 9999, 10_000), (7, 3, 3, 1)]
    assert_rows(
        runs.select("doc.doc_id", "first_line", "last_line", "n_lines"), expected_runs
    )
    without_runs = delete_runs(docs, runs)
    deduplicated = deduplicate_lines(docs, runs)
    assert_rows(
        without_runs.select("doc_id", "text"),
        [(doc_id, expected) for doc_id, _, expected in rows],
    )
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(doc_id, expected) for doc_id, _, expected in rows if doc_id != 5],
    )
    assert conflicting_columns_intact(deduplicated) and conflicting_columns_intact(
        without_runs, ["n_runs"]
    )


def test_sample_matches_brute_force(spark, sample):
    ids, texts = zip(
        *run_sql(sample, "SELECT doc_id, text FROM documents ORDER BY doc_id"),
        strict=True,
    )
    assert_rows(
        queries.line_dedup(spark, sample).select("doc_id", "text"),
        zip(ids, brute_force_deduplicate(texts), strict=True),
    )
