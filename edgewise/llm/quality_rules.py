"""Document quality filtering with weak supervision. No labeled data is required.

Each rule is a labeling function that votes good or bad on a document, or abstains. Its accuracy on good and on bad
documents is estimated from agreement between the rules across the corpus, using expectation-maximization (Dawid and
Skene, 1979; Ratner et al., "Data programming", 2016). Documents are filtered on their posterior probability of being
good, so a single unreliable rule cannot reject one.

The texts are scanned once, using only built-in SQL functions and no shuffle. Fitting the model needs only the document
count per vote pattern, which is at most 3 ** len(rules) rows regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from edgewise.llm.text import (
    WORD,
    bind,
    count_matches,
    null_to_empty,
    sliding_windows,
    words,
)
from edgewise.plans.workspace import materialize

MIN_WORDS = 50
WINDOW_WORDS = 3
MAX_REPEAT_PERCENT = 50
MAX_RULES = 12

# Prior on each rule's accuracy, and the strength of that prior as a pseudo-count of documents.
PRIOR_ACCURACY = 0.8
PRIOR_DOCUMENTS = 10
TOLERANCE = 1e-6
MAX_STEPS = 10_000

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and a in that have it is for with "
    "der die das und den von zu mit ist nicht "
    "le la les de des et un une est que "
    "el los las y en del por con se"
).split()


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates on the ``compute_text_signals`` columns. The rule abstains if neither is true."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> Column:
        return expr(
            f"CASE WHEN n_words = 0 THEN 0 WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        )


RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("punctuation", "n_marks <= 0.08 * word_chars", "n_marks > 0.12 * word_chars"),
    Rule("odd_marks", "n_odd_marks <= 0.03 * n_words", "n_odd_marks > 0.15 * n_words"),
    Rule("capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule(
        "stop_words",
        "n_stop_words >= 0.08 * n_words",
        "n_stop_words < 0.03 * n_words AND n_words >= 30",
    ),
    Rule(
        "finished_lines",
        "n_finished_lines >= 0.9 * n_lines",
        "n_finished_lines < 0.5 * n_lines",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines = 0 AND n_lines > 3",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words <= 0.15 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars / n_words BETWEEN 4 AND 7",
        "word_chars / n_words NOT BETWEEN 3 AND 10",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words >= pow(n_words, 0.88)",
        "n_distinct_words < pow(n_words, 0.75)",
    ),
)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text statistics used by the rules. All counts are 0 for null or empty text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    trigram that occurs more than once in the text. ``n_odd_marks`` counts pipes and runs of repeated punctuation.
    """
    parsed = docs.select(
        "doc_id",
        words("text").alias("words"),
        F.filter(
            split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD)
        ).alias("lines"),
        concat_ws(" ", words("text", r"[\p{Punct}\p{Lu}]+")).alias(
            "marks_and_capitals"
        ),
    ).withColumn("sorted_windows", _sorted_window_hashes(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_matches("marks_and_capitals", "[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_ngrams(
            col("words"), col("sorted_windows")
        ),
        "n_lines": size("lines"),
        "n_finished_lines": size(
            F.filter(
                "lines", lambda line: line.substr(-4, 4).rlike(r"[.!?:\"”»。]\s*$")
            )
        ),
        "n_distinct_words": size(array_distinct("words")),
        "n_stop_words": size(F.filter("words", lambda word: word.isin(STOP_WORDS))),
        "n_marks": count_matches("marks_and_capitals", r"\p{Punct}"),
        "n_odd_marks": count_matches(
            "marks_and_capitals", r"(\p{Punct})\1\p{Punct}*|\|"
        ),
        "n_capitals": count_matches("marks_and_capitals", r"\p{Lu}"),
    }
    return parsed.select(
        "doc_id", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _sorted_window_hashes(tokens: Column) -> Column:
    """Return the sorted n-grams, each packed into a bigint for fast sorting: hash in the high half, offset in the low."""
    hashes = sliding_windows(tokens, WINDOW_WORDS, xxhash64)
    return sort_array(
        transform(hashes, lambda digest, start: shiftleft(digest, 32) + start)
    )


def _keep_duplicates_by_key(
    sorted_arr: Column, key: Callable[[Column], Column]
) -> Column:
    """Filter a sorted array to the elements that share a key with an adjacent element."""
    return F.filter(
        sorted_arr,
        lambda x, i: key(x).isin(
            key(get(sorted_arr, i - 1)), key(get(sorted_arr, i + 1))
        ),
    )


def _count_words_in_repeated_ngrams(tokens: Column, sorted_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams in O(n log n).

    The few n-grams that share a hash are compared by their text, so the count is exact despite hash collisions.
    """

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(tokens[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    candidates = _keep_duplicates_by_key(
        sorted_hashes, lambda packed: shiftright(packed, 32)
    )
    ngrams = sort_array(
        transform(
            candidates,
            lambda packed: build_ngram(packed.bitwiseAND(2**31 - 1).cast("int")),
        )
    )
    starts = bind(
        ngrams, lambda arr: _keep_duplicates_by_key(arr, lambda ngram: ngram["phrase"])
    )["start"]
    covered_positions = transform(
        starts, lambda start: sequence(start, start + WINDOW_WORDS - 1)
    )
    return size(array_distinct(flatten(covered_positions)))


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximization on vote patterns (1, 0 or -1 per rule), weighted by document count."""
        prior = np.full(patterns.shape[1], PRIOR_ACCURACY)
        model = cls(0.5, prior, prior)

        def accuracy(class_counts: np.ndarray, label: int) -> np.ndarray:
            n_correct = class_counts @ (patterns == label)
            n_votes = class_counts @ (patterns != 0)
            return (n_correct + PRIOR_DOCUMENTS * PRIOR_ACCURACY) / (
                n_votes + PRIOR_DOCUMENTS
            )

        probs = model.posterior(patterns)
        for _ in range(MAX_STEPS):
            n_good = counts * probs
            model = cls(
                (n_good.sum() + 1) / (counts.sum() + 2),
                accuracy(n_good, 1),
                accuracy(counts - n_good, -1),
            )
            prev_probs = probs
            probs = model.posterior(patterns)
            if np.abs(probs - prev_probs).max(initial=0) < TOLERANCE:
                return model
        raise RuntimeError(
            f"the accuracies of the rules have not settled after {MAX_STEPS} steps"
        )

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds and the weights of good and bad votes. Rules worse than chance get zero weight."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            good_weights.clip(min=0),
            bad_weights.clip(max=0),
        )

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        intercept, good_weights, bad_weights = self._log_odds()
        return 1 / (
            1
            + np.exp(
                -(
                    intercept
                    + (patterns == 1) @ good_weights
                    + (patterns == -1) @ bad_weights
                )
            )
        )

    def posterior_column(self, votes: Column) -> Column:
        intercept, good_weights, bad_weights = self._log_odds()
        log_odds = lit(intercept)
        for i, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist(), strict=True)
        ):
            log_odds += (
                when(votes[i] == 1, good_weight)
                .when(votes[i] == -1, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the text signals plus ``votes`` (1, 0 or -1 per rule), ``probability``, ``base_failed`` and ``kept``.

    A document fails the base filter if it has fewer than 50 words or more than half of them are in repeated trigrams.
    Otherwise it is kept if its probability of being good is at least ``min_probability``.

    Every input row produces one output row and contributes to the fit, even if its ID is null or duplicated. Null and
    empty texts get no votes and fail the base filter. Other columns are ignored. Empty input gives an empty result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules, not {len(rules)}")
    with_votes = materialize(compute_text_signals(docs)).withColumn(
        "votes", array(*(rule.vote for rule in rules))
    )
    pattern_counts = sorted(with_votes.groupBy("votes").count().collect())
    patterns = np.array([row["votes"] for row in pattern_counts]).reshape(
        len(pattern_counts), len(rules)
    )
    model = LabelModel.fit(
        patterns, np.array([row["count"] for row in pattern_counts], float)
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    scored = with_votes.withColumns(
        {
            "probability": model.posterior_column(col("votes")),
            "base_failed": base_failed,
        }
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("probability") >= min_probability)
    )
