"""Queries that run each operator on a full table with production settings, given a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, get, sha2, transform

from edgewise.llm.compression_classifier import score_quality, train_classifier
from edgewise.llm.curriculum import (
    PLAN_COLUMNS,
    Schedule,
    round_robin_scheduler,
    plan_mix,
)
from edgewise.llm.decontamination import find_leaks, flag_contaminated
from edgewise.llm.html_extraction import extract_main_text
from edgewise.llm.jaccard_join import find_duplicate_groups
from edgewise.llm.line_dedup import delete_runs, find_repeated_runs
from edgewise.llm.personal_data import PII_TYPES, find_personal_data
from edgewise.llm.quality_rules import evaluate_quality
from edgewise.llm.tables import read_table
from edgewise.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from edgewise.llm.training import held_out, training_labels
from edgewise.llm.url_filters import apply_url_rules, create_rule_table

# Sources get average weights of 1, 2 and 3, round-robin. During training the lowest decay and the highest ramp up.
CURRICULUM = round_robin_scheduler(
    Schedule((1.5, 0.5)), Schedule((2.0, 2.0)), Schedule((2.5, 3.5))
)

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = evaluate_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "probability")


# The columns of ``quality_rules`` that do not depend on the estimated accuracies.
BASIC_COUNTS_SQL = r"""
    WITH parsed AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents
    ),
    tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed),
    windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
        FROM tokens WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    ),
    repeated AS (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM parsed LEFT JOIN covered USING (doc_id)"""


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and report how much was removed from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return delete_runs(docs, find_repeated_runs(docs))


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labels in ``data_dir``, excluding the held-out set."""
    labels = training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out of training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_lexicon(spark, data_dir)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with per-type counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    unobfuscated_spans = F.filter("spans", lambda span: ~span.disguised)
    count_template = "bigint(size(filter(spans, span -> {}))) AS n_{}"
    return find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            expr(
                count_template.format(
                    f"span.kind = '{kind}' AND NOT span.disguised", kind
                )
            )
            for kind in PII_TYPES
        ),
        sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        expr(count_template.format("span.disguised", "disguised")),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good. The decision threshold is 0.3 to favor recall."""
    docs = read_table(spark, data_dir, "documents")
    classifier = train_classifier(
        docs, training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    return score_quality(docs, classifier, 0.3).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the item count and containment score."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


# Assumes benchmark items have at least five words.
DECONTAMINATION_SQL = r"""
    WITH texts AS (
        SELECT true AS is_item, item_id AS id, text FROM benchmark UNION SELECT false, doc_id, text FROM documents
    ),
    parsed AS (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts),
    tokens AS (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed),
    shingles AS (
        SELECT DISTINCT is_item, id, list(word) OVER five AS shingle FROM tokens
        WINDOW five AS (PARTITION BY is_item, id ORDER BY place ROWS 4 PRECEDING) QUALIFY len(shingle) = 5
    ),
    items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
    leaks AS (
        SELECT id AS doc_id, count(*) / size AS share FROM shingles JOIN items USING (shingle) WHERE NOT is_item
        GROUP BY id, item_id, size HAVING 100 * count(*) >= 80 * size
    )
    SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment
    FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document the curriculum samples and at which positions, ordered by first use."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), CURRICULUM).select(
        "doc_id", *PLAN_COLUMNS, "source"
    )
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    groups = find_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` and return the allow or block verdict for each page."""
    result = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        create_rule_table(spark, URL_RULES),
    )
    return result.select("page_id", "host", "path", "rule", "verdict")


# Assumes URLs have a path and no credentials, ports or trailing dots.
URL_FILTERS_SQL = f"""
    WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
    urls AS (
        SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
