"""A text quality classifier based on two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. A text that resembles the good examples compresses better with
the first, and the bytes saved per input byte are calibrated into a probability. Highly repetitive text compresses
well with either dictionary and shows little difference, so the calibration also uses the compression ratio as a
feature.

Texts are compressed in chunks, because later in a long text the compressor would find its matches in the text itself
rather than in the dictionary. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col

from edgewise.llm.per_text import map_texts
from edgewise.llm.training import Calibration, labelled_sample, population_weights
from edgewise.plans.workspace import scratch_scope

CHUNK_BYTES = 1024
LEVEL = 3
# Dictionary training parameters: the segment size (k) and the size of the d-mers used to score segments (d).
SEGMENT_BYTES, RATED_BYTES = 128, 6
# Smoothing term added to the text length, so that a byte or two cannot dominate the score of a very short text.
PADDING_BYTES = 100
CALIBRATION_FOLDS = 5
UNCALIBRATED = Calibration(0.0, (0.5, 0.0))


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the calibration that maps their percentage compression difference to a probability."""

    bad: bytes = b""
    good: bytes = b""
    calibration: Calibration = UNCALIBRATED

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is of good quality."""
        bad_dict, good_dict = self.bad, self.good

        def make_text_scorer():
            scorer = make_compression_scorer(bad_dict, good_dict)
            return lambda text: scorer(split_into_chunks(text))

        features = map_texts(
            text, make_text_scorer, "difference double, remaining double"
        )
        return self.calibration.probability(
            features["difference"], features["remaining"]
        )


def score_quality(
    docs: DataFrame, classifier: CompressionClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted``, which is 1 if the score is at least ``threshold``.

    Returns one row per input row, including those with null or duplicate ids. Each score depends only on the row's
    full text. Null and empty texts are scored as incompressible by both dictionaries. Existing ``score`` and
    ``predicted`` columns are overwritten, and empty input returns an empty result.
    """
    scored = docs.withColumn("score", classifier.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 2_000,
    chunks_per_document: int = 4,
    dictionary_bytes: int = 32_768,
) -> CompressionClassifier:
    """Fit a classifier to ``labels`` (doc_id, label), where 1 is good.

    The training sample is limited to ``docs_per_class`` documents per label and ``chunks_per_document`` evenly spaced
    chunks from each. Calibration is out-of-fold: every example is scored with dictionaries trained without it.
    If either label has no examples, the classifier scores every text 0.5.
    """

    def sample_chunks(text: str) -> list[bytes]:
        chunks = split_into_chunks(text)
        return chunks[:: math.ceil(len(chunks) / chunks_per_document)]

    with scratch_scope(docs.sparkSession):
        sample, population = labelled_sample(docs, labels, docs_per_class)
        chunks = map_texts("text", lambda: sample_chunks, "array<binary>").alias(
            "chunks"
        )
        examples = sorted(sample.select("label", "draw", chunks).collect())
    y_true = np.array([example.label for example in examples], int)
    if len(set(y_true)) < 2:
        return CompressionClassifier()

    features = np.zeros((len(examples), 2))
    for fold in range(min(CALIBRATION_FOLDS, len(examples))):
        train_examples = [
            example
            for i, example in enumerate(examples)
            if i % CALIBRATION_FOLDS != fold
        ]
        scorer = make_compression_scorer(
            *_train_dictionaries(train_examples, dictionary_bytes)
        )
        features[fold::CALIBRATION_FOLDS] = [
            scorer(example.chunks) for example in examples[fold::CALIBRATION_FOLDS]
        ]
    calibration = UNCALIBRATED.refit(
        features, y_true, population_weights(y_true, population)
    )
    return CompressionClassifier(
        *_train_dictionaries(examples, dictionary_bytes), calibration
    )


def split_into_chunks(text: str) -> list[bytes]:
    """Split the UTF-8 encoded text into evenly sized chunks of at most ``CHUNK_BYTES``."""
    data = text.encode()
    num_chunks = math.ceil(len(data) / CHUNK_BYTES)
    return [
        data[len(data) * i // num_chunks : len(data) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def make_compression_scorer(
    bad_dict: bytes, good_dict: bytes
) -> Callable[[Sequence[bytes]], tuple[float, float]]:
    """Return a function that computes two compression features for a sequence of chunks.

    The features are the percentage of input bytes that the good dictionary saves over the bad one, and the
    compression ratio with the good dictionary.
    """
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            LEVEL, zstandard.ZstdCompressionDict(dict_data), write_dict_id=False
        ).compress
        for dict_data in (bad_dict, good_dict)
    )

    def score_chunks(chunks: Sequence[bytes]) -> tuple[float, float]:
        bad_size, good_size = (
            sum(map(len, map(compress, chunks)))
            for compress in (compress_bad, compress_good)
        )
        raw_size = sum(map(len, chunks))
        return 100 * (bad_size - good_size) / (raw_size + PADDING_BYTES), (
            raw_size / good_size if raw_size else 1.0
        )

    return score_chunks


def _train_dictionaries(examples: Sequence[Row], max_bytes: int) -> list[bytes]:
    """Train the [bad, good] dictionaries with the same target size, so that size does not bias the comparison."""
    samples = [
        [bytes(chunk) for row in examples if row.label == label for chunk in row.chunks]
        for label in (0, 1)
    ]
    available_bytes = min(sum(map(len, chunks)) for chunks in samples)
    settings = {
        "dict_size": min(max_bytes, available_bytes // 2),
        "k": SEGMENT_BYTES,
        "d": RATED_BYTES,
        "level": LEVEL,
    }
    try:
        return [
            zstandard.train_dictionary(samples=chunks, **settings).as_bytes()
            for chunks in samples
        ]
    except zstandard.ZstdError:
        # Too little text to select segments from, so fall back to raw-content dictionaries.
        return [
            b"".join(chunks)[: min(max_bytes, available_bytes)] for chunks in samples
        ]
