"""Training utilities shared by both classifiers: holdout split, bounded stratified sampling, and calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    exp,
    expr,
    lit,
    xxhash64,
)

from edgewise.plans.frames import union_all
from edgewise.plans.workspace import materialize

FOLDS = 5
NEWTON_STEPS = 100
# Strength of the L2 penalty toward the initial calibration coefficients. Only matters with very few examples.
PRIOR_PRECISION = 0.05


def held_out() -> Column:
    """Return true for the 20% of ids held out for evaluation. Null ids are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0, lit(False)
    )


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return (doc_id, label) with ``label_col`` as the label, excluding the held-out fold."""
    return labels.filter(~held_out()).select("doc_id", col(label_col).alias("label"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, per_class: int, copies_once: bool = False
) -> tuple[DataFrame, list[int]]:
    """Draw a stratified sample of at most ``per_class`` documents per label.

    Returns the sample as (draw, label, text), and the population counts of ids with label 0 and 1. The sampling key
    ``draw`` is a hash of the id, so the sample is deterministic.

    ``labels`` has the columns doc_id and label. Null ids, labels other than 0 and 1, ids with conflicting labels and
    empty texts are excluded, and ids are deduplicated.

    With ``copies_once``, documents are also deduplicated by text and label before sampling, so that duplicates do not
    displace other documents.
    """
    texts = docs.select("doc_id", "text").filter("text <> ''")
    join_keys = ["doc_id"]
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(
        expr("int(min(label)) AS label"), expr("min(label) = max(label) AS agreed")
    )
    valid_labels = valid_labels.filter("agreed")
    if copies_once:
        texts = texts.withColumn("digest", xxhash64("text"))
        join_keys = ["doc_id", "digest"]
        digests = texts.groupBy("doc_id").agg(F.min("digest").alias("digest"))
        valid_labels = (
            valid_labels.join(digests, "doc_id")
            .groupBy("digest", "label")
            .agg(F.min("doc_id").alias("doc_id"))
        )
    valid_labels = materialize(
        valid_labels.select(*join_keys, "label", xxhash64("doc_id").alias("draw"))
    )
    counts = dict(valid_labels.groupBy("label").count().collect())
    population_counts = [counts.get(label, 0) for label in (0, 1)]
    # Downsample to about twice the sample size first, so the input to the final sort and limit is also bounded.
    downsampled = (
        valid_labels.filter(
            f"label = {label} AND pmod(draw, {max(size, 1)}) < {2 * per_class}"
        )
        for label, size in enumerate(population_counts)
    )
    sampled_ids = union_all(ids.orderBy("draw").limit(per_class) for ids in downsampled)
    texts = texts.join(broadcast(sampled_ids), join_keys)
    return (
        materialize(texts.groupBy("draw", "label").agg(F.min("text").alias("text"))),
        population_counts,
    )


def population_weights(labels: np.ndarray, population_counts: list[int]) -> np.ndarray:
    """Return sample weights, with mean 1, that restore the population's class proportions."""
    sample_counts = np.bincount(labels, minlength=2)
    return (
        np.array(population_counts)
        / np.maximum(sample_counts, 1)
        * len(labels)
        / max(sum(population_counts), 1)
    )[labels]


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic model that maps raw features to the probability of label 1 (Platt, 1999)."""

    intercept: float
    slopes: tuple[float, ...]

    def probability(self, *features: Column) -> Column:
        terms = (
            slope * feature
            for slope, feature in zip(self.slopes, features, strict=True)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def refit(
        self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> Calibration:
        """Fit a new calibration with Newton's method, regularized toward the current coefficients.

        ``features`` has one row per example.
        """
        inputs = np.column_stack([np.ones(len(features)), features])
        prior_coefs = coefs = np.array([self.intercept, *self.slopes], float)

        def loss(trial_coefs: np.ndarray) -> float:
            logits = inputs @ trial_coefs
            l2_penalty = np.sum((trial_coefs - prior_coefs) ** 2)
            return (
                weights @ (np.logaddexp(0, logits) - labels * logits)
                + PRIOR_PRECISION * l2_penalty / 2
            )

        for _ in range(NEWTON_STEPS):
            probs = np.exp(-np.logaddexp(0, -inputs @ coefs))
            gradient = inputs.T @ (weights * (probs - labels)) + PRIOR_PRECISION * (
                coefs - prior_coefs
            )
            hessian = (
                inputs.T * (weights * probs * (1 - probs))
            ) @ inputs + PRIOR_PRECISION * np.eye(len(prior_coefs))
            step = np.linalg.solve(hessian, gradient)
            while loss(coefs - step) > loss(coefs):
                step /= 2
            coefs = coefs - step
            if np.abs(step).max() < 1e-8:
                break
        return Calibration(float(coefs[0]), tuple(coefs[1:].tolist()))
