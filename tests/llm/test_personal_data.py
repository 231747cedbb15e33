"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewise.llm import queries
from edgewise.llm.personal_data import (
    PII_TYPES,
    detect_pii,
    find_personal_data,
    build_transducers,
)
from tests.llm.support import (
    conflicting_columns_intact,
    documents,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows

OBFUSCATED_PII_CASES = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo(AT)mail(.)example.org"),
    ("email", "jo dot doe at example dot com"),
    ("email", "jo.doe at example.com"),
    ("email", "jo @ example.com"),
    ("email", "j\u043e\uff20ex\u0430m\u200bple.c\u043em"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "192[.]0[.]2[.]1"),
    ("card", "four one one one 1111 1111 1111"),
    ("card", "\uff14" + "\U0001d7cf" * 15),
    ("phone", "plus one (five five five) 555-0100"),
    ("email", "jo @ mail . example . com"),
    ("email", "jo_at_example_dot_com"),
    ("email", "jo-at-example-dot-org"),
    ("email", "jo (at) example (punkt) de"),
    ("email", "jo arroba example punto es"),
    ("email", "jo  [at]  example  [dot]  com"),
    ("ip", "192 . 0 . 2 . 1"),
    ("ip", "192 point 0 point 2 point 1"),
    ("card", "4l11 1I11 1111 1ll1"),
    ("card", "four, one, one, one 1111 1111 1111"),
    ("phone", "+1 555 555 O1OO"),
    ("phone", "plus one triple five triple five oh one double oh"),
]
PII_FRAGMENTS = [
    *"a@.-+_ (é",
    "a@b.c",
    "1.2",
    ".0255",
    ".256",
    "0",
    "000000",
    "+1 555",
    "4111 1111",
]
NON_PII_TEXT = "Look at example.com, or at the dot on the map. One plus one is two; 1.2.3 is 4111 1111 1111 1112."
NON_PII_TEXT += " Oh, I am at the point of it . A stay-at-home.org fan got 1 . 2 . 3 and a double at Oslo 10 l off."


def luhn(digits):
    doubled = [sum(map(int, str(2 * int(digit)))) for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def naive_regex_spans(text):
    """Return the spans of each PII type using conventional regexes, regardless of backtracking cost."""

    def extract_digits(match):
        return re.sub(r"\D", "", match)

    detectors = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and luhn(extract_digits(match)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        [match.span() for match in re.finditer(pattern, text) if is_valid(match[0])]
        for pattern, is_valid in detectors
    ]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS)))
def test_linear_time_detectors_match_naive_regexes(fragments):
    assert detect_pii("".join(fragments)) == naive_regex_spans("".join(fragments))


@pytest.fixture(scope="module")
def examined(spark):
    texts = [
        f"\U0001f600 \ufb01rst\u200b of two: {obfuscated}; bye"
        for _, obfuscated in OBFUSCATED_PII_CASES
    ]
    return find_personal_data(documents(spark, enumerate(texts))).collect()


@pytest.mark.parametrize("case", range(len(OBFUSCATED_PII_CASES)))
def test_span_offsets_map_to_original_obfuscated_text(examined, case):
    (pii_type, obfuscated), row = OBFUSCATED_PII_CASES[case], examined[case]
    (span,) = row.spans
    assert (span.kind, row.text[span.start : span.end], span.disguised) == (
        pii_type,
        obfuscated,
        True,
    )
    assert row.masked == row.text.replace(obfuscated, f"[{pii_type.upper()}]")


def test_normalizes_oh_to_zero_without_other_digit_words(spark):
    # These numbers are synthetic.
    expected = {
        "Call +44 20 7946 double oh 18 today": "Call [PHONE] today",
        "Ping 192.OH.2.1": "Ping [IP]",
        "Oh, room 4 oh 4 is free": "Oh, room 4 oh 4 is free",
    }
    rows = find_personal_data(documents(spark, enumerate(expected))).collect()
    assert {row.text: row.masked for row in rows} == expected


def test_detects_pii_in_adjacent_numbers(spark):
    expected = {
        "+1 (555) 555-0100 192.0.2.100 now": "[PHONE] [IP] now",
        "+1 555 555 0100. 4111111111111112": "[PHONE]. 4111111111111112",
        "4111111111111111 5555555555554444": "[CARD] [CARD]",
        "order 77 4111 1111 1111 1111 12 2031": "order 77 [CARD] 12 2031",
        "3782-822463-10005 198.51.100.1": "[CARD] [IP]",
        "four one one one 1111 1111 1111 123": "[CARD] 123",
    }
    expected |= {
        text: text
        for text in (" ".join(map(str, range(1900, 2100))), "+12345678901234567890")
    }
    rows = find_personal_data(documents(spark, enumerate(expected))).collect()
    assert {row.text: row.masked for row in rows} == expected
    assert all(
        span.disguised == (span.kind != "ip") for row in rows for span in row.spans
    )


@pytest.mark.parametrize(
    "piece", ["a-dot-", "-at-a-dot", " at a", "O", "1l", " ", "double ", "[ "]
)
def test_long_obfuscated_input_does_not_hang(piece):
    for transducer in build_transducers():
        assert transducer.apply(f"one 1l [ at {piece * 50_000}x")[0].endswith("x")


def test_handles_edge_case_rows(spark):
    padding = (
        "a" * 500_000 + " " + "9" * 500_000 + " " * 100_000 + "one " * 50_000 + ","
    )
    expected = {
        None: None,
        "": "",
        NON_PII_TEXT: NON_PII_TEXT,
        f"{padding}a@b.example": f"{padding}[EMAIL]",
    }
    expected["a@10.0.0.1!"] = "[EMAIL]!"
    result = find_personal_data(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in expected] * 2)
        )
    )
    assert_rows(
        result.selectExpr("masked", "size(spans)"),
        list(zip(expected.values(), [0, 0, 0, 1, 2], strict=True)) * 2,
    )
    assert conflicting_columns_intact(result, ["spans", "masked"])
    assert find_personal_data(documents(spark, [])).collect() == []


def test_sample_yields_exactly_the_unobfuscated_and_adjacent_pii(spark, sample):
    def serialize_spans(spans):
        return ",".join(
            f"{PII_TYPES[type_index]}:{start}:{end}"
            for start, type_index, end in sorted(spans)
        )

    def build_expected_row(doc_id, text):
        spans = naive_regex_spans(text)
        unobfuscated = [
            (start, type_index, end)
            for type_index, matches in enumerate(spans)
            for start, end in matches
        ]
        adjacent = [
            (match.start(), type_index, match.end())
            for type_index, pattern, is_valid in [
                (2, r"\b\d{16}\b", luhn),
                (3, r"\+1 \(\d{3}\) \d{3}-\d{4}", bool),
            ]
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
            and not any(
                start <= match.start() < end for start, end in spans[type_index]
            )
        ]
        digest = hashlib.sha256(serialize_spans(unobfuscated).encode()).hexdigest()
        return (
            doc_id,
            *map(len, spans),
            digest,
            serialize_spans(unobfuscated + adjacent),
            len(adjacent),
        )

    texts = run_sql(sample, "SELECT doc_id, text FROM documents")
    assert_rows(
        queries.personal_data(spark, sample),
        [build_expected_row(*row) for row in texts],
    )
