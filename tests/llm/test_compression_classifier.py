import numpy as np
import pytest

from edgewise.llm import queries
from edgewise.llm.compression_classifier import (
    CHUNK_BYTES,
    split_into_chunks,
    score_quality,
    train_classifier,
)
from edgewise.llm.training import Calibration, labelled_sample, population_weights
from edgewise.plans.frames import create_local_df
from tests.llm.support import (
    conflicting_columns_intact,
    documents,
    held_out_recall_by_class,
    prose,
    with_conflicting_columns,
)


def junk(seed, words):
    """Generate deliberately corrupted prose as a low-quality example."""
    return prose(seed, words).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, label int")


@pytest.mark.parametrize(
    "size", [0, 1, CHUNK_BYTES // 2, CHUNK_BYTES // 2 + 1, 100_000]
)
def test_chunking_preserves_text_and_respects_size_limit(size):
    chunks = split_into_chunks("é" * size)
    assert b"".join(chunks).decode() == "é" * size and all(
        0 < len(chunk) <= CHUNK_BYTES for chunk in chunks
    )


def test_scores_unseen_and_edge_case_texts(spark):
    texts = {seed: (prose if seed % 3 else junk)(seed, 150) for seed in range(90)} | {
        90: None,
        91: "",
    }
    classifier = train_classifier(
        documents(spark, texts),
        make_labels_df(spark, [(n, min(n % 3, 1)) for n in texts]),
    )
    unseen_texts = [
        prose(200, 100),
        junk(201, 100),
        prose(202, 100_000),
        prose(203, 2000) + junk(204, 100_000),
        None,
        "",
    ]
    scored_docs = score_quality(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in unseen_texts] * 2)
        ),
        classifier,
    )
    rows = scored_docs.select("score", "predicted").collect()
    assert [row.predicted for row in rows[:4]] == [1, 0, 1, 0]
    assert rows[:6] == rows[6:] and 0 <= rows[4].score == rows[5].score <= 1
    assert conflicting_columns_intact(scored_docs, ["score", "predicted"])
    assert score_quality(documents(spark, []), classifier).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_handles_empty_and_minimal_training_sets(spark, labels):
    docs = documents(spark, enumerate(["fine", "BAD!!"]))
    scores = [
        row.score
        for row in score_quality(
            docs, train_classifier(docs, make_labels_df(spark, labels))
        ).collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and (
        len(labels) == 2 or scores == [0.5, 0.5]
    )


def test_sample_is_capped_per_class_and_excludes_invalid_labels(spark):
    labels = [
        *((n, int(n >= 5)) for n in range(100)),
        (0, 1),
        (1, 0),
        (None, 0),
        (100, None),
        (101, 7),
    ]
    docs = documents(spark, [(n, "text") for n in [*range(102), 1, None]])
    sample, population_counts = labelled_sample(docs, make_labels_df(spark, labels), 10)
    assert population_counts == [4, 95] and dict(
        sample.groupBy("label").count().collect()
    ) == {0: 4, 1: 10}


def test_calibration_recovers_coefficients_with_downsampled_negatives():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=100_000)
    labels = (
        rng.random(len(raw_scores)) < 1 / (1 + np.exp(2 - 3 * raw_scores))
    ).astype(int)
    sample_mask = (labels == 1) | (rng.random(len(labels)) < 0.2)
    weights = population_weights(labels[sample_mask], np.bincount(labels).tolist())
    calibration = Calibration(0.0, (0.0,)).refit(
        raw_scores[sample_mask], labels[sample_mask], weights
    )
    assert (calibration.intercept, *calibration.slopes) == pytest.approx(
        (-2, 3), abs=0.1
    )


def test_held_out_recall_meets_thresholds(spark, data_root):
    folder = str(data_root / "sf0.1")
    low_quality_recall, high_quality_recall = held_out_recall_by_class(
        queries.quality_classifier(spark, folder), folder, "quality"
    )
    assert low_quality_recall >= 0.9 and high_quality_recall >= 0.98
