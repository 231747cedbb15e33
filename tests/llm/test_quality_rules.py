"""Tests for rule-based quality filtering. The texts are synthetic, and some are intentionally low quality."""

import re
from collections import Counter

import numpy as np
import pytest

from edgewise.llm import queries
from edgewise.llm.quality_rules import (
    RULES,
    LabelModel,
    evaluate_quality,
    compute_text_signals,
)
from tests.llm.support import documents, prose, run_sql, with_conflicting_columns
from tests.support import assert_rows, physical_plan

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a a a",
    "a a a a",
    "ab c d a bc d",
    "x\n\n\nx\n \n \nx \nX",
    "no\u00a0break \U0001f600\U0001f600 <b>|#*$%&</b> a\u2028b",
    "p q r s p q r t q r s",
    "again and " * 20_000,
    prose(1, 200_000),
]


def expected_basic_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_for_edge_case_texts_with_null_and_duplicate_ids(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a a a a"), (3, "one")]
    result = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        result.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *expected_basic_counts(text)) for doc_id, text in rows],
    )
    assert [
        row.doc_id for row in result.filter("kept OR NOT base_failed").collect()
    ] == [len(EDGE_CASE_TEXTS) - 1]


def test_handles_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    acc_on_good = np.array([0.95, 0.9, 0.6, 0.8, 0.7])
    acc_on_bad = np.array([0.85, 0.6, 0.9, 0.8, 0.95])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((len(true_labels), 5)) < np.where(
        true_labels == 1, acc_on_good, acc_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(acc_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(acc_on_bad, abs=0.02)


def test_rejects_document_on_multiple_negative_votes_but_not_one(spark):
    texts = {seed: prose(seed, 120) for seed in range(40)}
    texts |= {
        seed: " | ".join(prose(seed, 120).replace(".", "").split())
        for seed in range(40, 46)
    }
    texts[99] = prose(99, 120).replace(".", "")
    rows_by_id = {
        row.doc_id: row for row in evaluate_quality(documents(spark, texts)).collect()
    }
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == set(
        range(40, 46)
    )
    assert rows_by_id[99].votes.count(-1) == 1 and not rows_by_id[40].base_failed


def test_text_signals_plan_has_no_python_udf_or_shuffle(spark, sample):
    plan = physical_plan(
        compute_text_signals(spark.read.parquet(f"{sample}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert "struct<doc_id:bigint,text:string>" in plan


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        evaluate_quality(documents(spark, []), RULES * 2)


def test_sample_matches_sql_and_labels(spark, sample):
    result = queries.quality_rules(spark, sample)
    assert_rows(
        result.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        run_sql(sample, queries.BASIC_COUNTS_SQL),
    )
    quality_labels = dict(run_sql(sample, "SELECT doc_id, quality FROM labels"))
    passed_base_rules = result.filter("NOT base_failed").collect()
    is_correct = [
        row.kept == quality_labels[row.doc_id]
        for row in passed_base_rules
        if row.doc_id in quality_labels
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
