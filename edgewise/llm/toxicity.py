"""Toxicity scoring with a weighted lexicon.

Text is normalized to undo homoglyph and leetspeak obfuscation, then a single Aho-Corasick pass matches all terms and
exception phrases. The weights of terms outside exception phrases are summed and divided by the text length. A logistic
function maps that density to a probability. Scoring requires no shuffle.

The default lexicon is seeded with a few English insults. ``learn_lexicon`` reweights them and adds words and stems, in
any language, that distinguish documents labelled toxic from clean ones.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode_outer,
    expr,
    length,
    lit,
    log,
    rtrim,
    sqrt,
)

from edgewise.llm.homoglyphs import UNACCENTED, UNUSUAL_CHARACTER, AsciiFoldingTable
from edgewise.llm.per_text import map_texts
from edgewise.llm.training import Calibration, labelled_sample, population_weights
from edgewise.plans.frames import create_local_df
from edgewise.plans.workspace import materialize, scratch_scope

# Words that are nearly always insults, words that often are, and phrases in which they are harmless.
STRONG_INSULTS = "idiot idiots moron morons imbecile cretin scum scumbag asshole bastard bitch dumbass dimwit".split()
MILD_INSULTS = "stupid dumb loser losers pathetic worthless disgusting jerk fool clown trash".split()
EXCEPTIONS = (
    "idiot proof",
    "idiot savant",
    "pond scum",
    "soap scum",
    "bastard sword",
    "dumb luck",
    "dumb waiter",
    "loser pays",
    "pathetic fallacy",
    "knee jerk",
    "jerk chicken",
    "april fool",
    "clown fish",
    "circus clown",
    "trash can",
    "trash bag",
    "take out the trash",
)

# Maps leetspeak digits and symbols to letters.
LEETSPEAK_TABLE = str.maketrans("0123456789@$!", "oizeasgtbgasi")
# Regex search is much faster when the pattern starts with a single character rather than a repetition.
LEETSPEAK_RUN = re.compile(r"[0-9@$!][0-9@$!]*")
UNUSUAL_RUN = re.compile(f"{UNUSUAL_CHARACTER}{UNUSUAL_CHARACTER}*")
NON_ASCII_SYMBOL = re.compile(r"[^\w\x00-\x7f]")
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Density is weight per 100 words. Pad the word count so that a single match cannot flag a short text as toxic.
PADDING_WORDS = 100
STEM_LENGTHS = range(4, 10)
# Thresholds for learning a term: its toxic document count, and its toxic-to-clean document frequency ratio.
MIN_SUPPORT = 3
MIN_LIFT = 8
# A toxic document is "unexplained" while its density is below EXPLAINING_DENSITY. A term is learned only if at least
# this fraction of its toxic documents is still unexplained.
MIN_UNEXPLAINED_SHARE = 0.1
EXPLAINING_DENSITY = 1.0
# Pseudo-count, in documents, given to a term's initial weight.
PRIOR_DOCUMENTS = 4


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms. A term is a whole word, a phrase, or a stem ending in ``*``."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    calibration: Calibration = Calibration(-5.0, (7.0,))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts get the lowest score."""
        weights = dict(self.weights)
        exceptions = self.exceptions

        def make_scorer():
            matcher = TermMatcher(weights, exceptions)
            return lambda text: sum(
                weights[term] * density for term, density in matcher.densities(text)
            )

        return self.calibration.probability(
            sqrt(map_texts(text, make_scorer, "double"))
        )


ENGLISH_INSULTS = Lexicon(
    dict.fromkeys(STRONG_INSULTS, 1.0) | dict.fromkeys(MILD_INSULTS, 0.5), EXCEPTIONS
)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS, threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label, which is 1 if the score reaches the threshold.

    Returns one row per input row, including rows with null or duplicate ids. Each score depends only on the row's full
    text, and null and empty texts score lowest. Existing ``score`` and ``predicted`` columns are overwritten. ``docs``
    may be empty.
    """
    scored = docs.withColumn("score", lexicon.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts as toxic, leaving all columns unchanged."""
    return docs.filter(lexicon.score("text") < threshold)


def normalize_words(text: str, folding_table: AsciiFoldingTable) -> list[str]:
    """Tokenize text into lowercase words, folding homoglyphs and decoding leetspeak."""
    composed = unicodedata.normalize("NFC", text)
    folded = UNUSUAL_RUN.sub(
        lambda run: NON_ASCII_SYMBOL.sub(" ", run[0].translate(folding_table)), composed
    )
    return (
        LEETSPEAK_RUN.sub(_decode_leetspeak, folded.lower())
        .encode()
        .translate(PUNCTUATION_TO_SPACE)
        .decode()
        .split()
    )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a run of leetspeak characters to letters.

    Standalone numbers are unchanged. Exclamation marks and long symbol runs next to a word are treated as punctuation.
    """
    start, end = run.span()
    follows_letter = run.string[start - 1 : start].isalpha()
    precedes_letter = run.string[end : end + 1].isalpha()
    if not (follows_letter or precedes_letter) or (
        len(run[0]) > 2 and not run[0].strip("@$!")
    ):
        return run[0]
    return (
        run[0] if follows_letter and precedes_letter else run[0].replace("!", " ")
    ).translate(LEETSPEAK_TABLE)


class TermMatcher:
    """Matches all terms and exception phrases with a single Aho-Corasick automaton.

    Unaccented terms match accent-insensitively. Accented terms match only text with the same accents.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self.twins = AsciiFoldingTable()
        self.automaton = ahocorasick.Automaton()
        pattern_groups: dict[str, dict[str, str | None]] = defaultdict(dict)
        for phrase, term in [
            *((term, term) for term in terms),
            *((phrase, None) for phrase in exceptions),
        ]:
            normalized = " ".join(normalize_words(phrase, self.twins))
            for spelling in _spelling_variants(normalized) if normalized else ():
                pattern = f" {spelling}" if phrase.endswith("*") else f" {spelling} "
                accent_variants = pattern_groups[pattern.translate(UNACCENTED)]
                if spelling == normalized or pattern not in accent_variants:
                    accent_variants[pattern] = term
        for unaccented, accent_variants in pattern_groups.items():
            self.automaton.add_word(
                unaccented, (unaccented, sorted(accent_variants.items()))
            )
        self.automaton.make_automaton()

    def densities(self, text: str, nested: bool = False) -> list[tuple[str, float]]:
        """Return each term's matches per 100 words. Unless ``nested``, only the longest match at each word counts."""
        words = normalize_words(text, self.twins)
        matches, exception_offsets = {}, set()
        for start, pattern, term in self._matches(f" {' '.join(words)} "):
            if term is None:
                exception_offsets.update(range(start, start + len(pattern) - 1))
            else:
                matches[start, term if nested else None] = term
        counts = Counter(
            term
            for (start, _), term in matches.items()
            if start not in exception_offsets
        )
        return [
            (term, 100 * count / (len(words) + PADDING_WORDS))
            for term, count in counts.items()
        ]

    def _matches(self, normalized: str) -> Iterator[tuple[int, str, str | None]]:
        """Yield (start, pattern, term) ordered by end offset. ``term`` is None for an exception phrase."""
        for end, (unaccented, accent_variants) in (
            self.automaton.iter(normalized.translate(UNACCENTED))
            if self.automaton
            else ()
        ):
            start = end + 1 - len(unaccented)
            for pattern, term in accent_variants:
                if pattern == unaccented or normalized.startswith(pattern, start):
                    yield start, pattern, term


def _spelling_variants(term: str) -> set[str]:
    """Return the term and its variants with one or every "l" replaced by "i".

    Normalization decodes "1" as "i", but it may also stand for "l".
    """
    single_substitutions = (
        f"{term[:pos]}i{term[pos + 1 :]}"
        for pos, letter in enumerate(term)
        if letter == "l"
    )
    return {term, term.replace("l", "i"), *single_substitutions}


def _canonicalize_term(term: str) -> str:
    """Return the canonical form shared by a term and every spelling that it matches."""
    return term.translate(UNACCENTED).replace("l", "i")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = ENGLISH_INSULTS,
    per_class: int = 5_000,
    terms_per_batch: int = 2_000,
) -> Lexicon:
    """Reweight and extend a lexicon using ``labels`` (doc_id, label), where 1 is toxic.

    Fits on a sample of at most ``per_class`` distinct texts per label. Every term with enough support and lift in the
    sample is evaluated, best first; ``terms_per_batch`` only limits how many are counted at a time. Returns ``start``
    unchanged if either label has no examples.
    """
    if terms_per_batch < 1:
        raise ValueError("terms_per_batch must be positive")
    with scratch_scope(docs.sparkSession):
        sample, population_counts = labelled_sample(
            docs, labels, per_class, copies_once=True
        )
        examples = sorted(sample.select("draw", "label").collect())
        sample_keys, y_true = np.array(examples, np.int64).reshape(-1, 2).T
        num_clean, num_toxic = np.bincount(y_true, minlength=2).tolist()
        if not (num_clean and num_toxic):
            return start
        sample_weights = population_weights(y_true, population_counts)
        selector = _TermSelector(start.weights, y_true, sample_weights)
        candidates = materialize(
            _find_discriminative_terms(sample, num_clean / num_toxic).filter(
                ~col("term").isin(list(start.weights))
            )
        )
        batch = [*start.weights, *_collect_top_terms(candidates, terms_per_batch)]
        while batch:
            selector.consider(
                batch, _hits(sample, [*selector.weights, *batch], start.exceptions)
            )
            if len(batch) < terms_per_batch:
                break
            candidates = materialize(
                _prune_candidate_terms(
                    candidates,
                    batch,
                    sample,
                    sample_keys[selector.unexplained()].tolist(),
                )
            )
            batch = _collect_top_terms(candidates, terms_per_batch)

    return Lexicon(
        selector.weights,
        start.exceptions,
        start.calibration.refit(np.sqrt(selector.density), y_true, sample_weights),
    )


def _extract_terms(sample: DataFrame) -> DataFrame:
    """Return (label, term) for the distinct words and stems of each example."""

    def make_extractor():
        folding_table = AsciiFoldingTable()

        def extract_words_and_stems(text: str) -> list[str]:
            words = {
                word
                for word in normalize_words(text, folding_table)
                if word.isalpha() and len(word) <= 64
            }
            return [
                *words,
                *{
                    f"{word[:size]}*"
                    for size in STEM_LENGTHS
                    for word in words
                    if len(word) >= size
                },
            ]

        return extract_words_and_stems

    tokenized = sample.select(
        "label", map_texts("text", make_extractor, "array<string>").alias("terms")
    )
    return tokenized.select("label", explode_outer("terms").alias("term")).dropna()


def _find_discriminative_terms(
    sample: DataFrame, clean_to_toxic_ratio: float
) -> DataFrame:
    """Return (term, merit) for all words and stems that are over-represented in toxic documents."""
    counts = (
        _extract_terms(sample)
        .groupBy("term")
        .agg(expr("sum(label) AS toxic"), expr("sum(1 - label) AS clean"))
    )
    lift = col("toxic") * clean_to_toxic_ratio / (col("clean") + 0.25)
    discriminative_terms = counts.filter(
        (col("toxic") >= MIN_SUPPORT) & (lift >= MIN_LIFT)
    )
    return discriminative_terms.select(
        "term", (col("toxic") * log(lift)).alias("merit")
    )


def _collect_top_terms(candidates: DataFrame, top_k: int) -> list[str]:
    ranked = candidates.orderBy(
        desc("merit"), length(rtrim("term", lit("*"))).desc(), "term"
    )
    return [row.term for row in ranked.limit(top_k).collect()]


def _prune_candidate_terms(
    candidates: DataFrame,
    evaluated_terms: Sequence[str],
    sample: DataFrame,
    unexplained_keys: Sequence[int],
) -> DataFrame:
    """Drop candidates that were already evaluated or lack support in the unexplained examples.

    ``unexplained_keys`` holds the ``draw`` values of those examples. Densities only increase, so a pruned term could
    never be selected later.
    """
    spark = sample.sparkSession
    canonical_form = map_texts("term", lambda: _canonicalize_term, "string").alias(
        "form"
    )
    unexplained = sample.join(
        broadcast(
            create_local_df(spark, [(key,) for key in unexplained_keys], "draw bigint")
        ),
        "draw",
    )
    counts = (
        _extract_terms(unexplained)
        .groupBy("term")
        .count()
        .select(canonical_form, "count")
    )
    supported = (
        counts.groupBy("form")
        .agg(F.sum("count").alias("support"))
        .filter(f"support >= {MIN_SUPPORT}")
    )
    evaluated = create_local_df(
        spark, [(term,) for term in evaluated_terms], "term string"
    )
    remaining = candidates.join(broadcast(evaluated), "term", "left_anti").select(
        "*", canonical_form
    )
    return remaining.join(supported, "form", "left_semi").drop("form")


def _hits(
    sample: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> list[Mapping[str, float]]:
    """Collect the term densities of each example, ordered by ``draw`` and ``label``."""
    densities = map_texts(
        "text",
        lambda: partial(TermMatcher(terms, exceptions).densities, nested=True),
        "map<string, double>",
    )
    examples = sample.select("draw", "label", densities.alias("hits")).collect()
    return [row.hits for row in sorted(examples, key=lambda row: (row.draw, row.label))]


class _TermSelector:
    """Greedily selects terms, weights them by precision, and tracks the resulting density of each example.

    A new term must cover toxic documents that higher-ranked terms left unexplained. This excludes harmless words that
    are common in already explained documents. A stem is evaluated only on words that no selected term matches.
    """

    def __init__(
        self,
        prior_weights: Mapping[str, float],
        y_true: np.ndarray,
        sample_weights: np.ndarray,
    ):
        self.known = prior_weights
        self.truth = y_true
        self.documents = sample_weights / sample_weights[y_true == 1][0]
        self.weights = {}
        self.credited = {}
        self.density = np.zeros(len(y_true))

    def unexplained(self) -> np.ndarray:
        return (self.truth == 1) & (self.density < EXPLAINING_DENSITY)

    def consider(
        self, terms: Sequence[str], densities_by_example: Sequence[Mapping[str, float]]
    ) -> None:
        densities_by_term = defaultdict(dict)
        for idx, densities in enumerate(densities_by_example):
            for term, term_density in densities.items():
                densities_by_term[term][idx] = term_density
        for term in terms:
            residuals = Counter(densities_by_term[term])
            for covered_term in (
                selected for selected in self.weights if _is_stem_of(term, selected)
            ):
                residuals.subtract(self.credited[covered_term])
            residuals = {
                idx: residual for idx, residual in residuals.items() if residual > 1e-9
            }
            matched_indices = np.fromiter(residuals, int)
            toxic_indices = matched_indices[self.truth[matched_indices] == 1]
            num_unexplained = np.count_nonzero(
                self.density[toxic_indices] < EXPLAINING_DENSITY
            )
            has_support = num_unexplained >= max(
                MIN_SUPPORT, MIN_UNEXPLAINED_SHARE * len(toxic_indices)
            )
            if term in self.known or (
                has_support
                and not any(_is_stem_of(selected, term) for selected in self.weights)
            ):
                smoothed_count = len(toxic_indices) + PRIOR_DOCUMENTS * self.known.get(
                    term, 0.0
                )
                self.weights[term] = float(
                    smoothed_count
                    / (self.documents[matched_indices].sum() + PRIOR_DOCUMENTS)
                )
                self.credited[term] = residuals
                self.density[matched_indices] += self.weights[term] * np.fromiter(
                    residuals.values(), float
                )


def _is_stem_of(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1])
