"""URL allowlists and blocklists, matched with equi-joins on hash prefixes.

Each URL is expanded into the lookup keys that a rule could equal: a host suffix followed by a path prefix. The keys
are joined to the rules on the first four bytes of their SHA-256 digest. The full digest then confirms a match, and the
longest rule wins. The cost per URL does not depend on the number of rules, and only built-in SQL functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    collect_list,
    collect_set,
    concat_ws,
    conv,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    translate,
)

from edgewise.llm.text import bind, null_to_empty
from edgewise.plans.joins import lookup_join
from edgewise.plans.workspace import materialize, materialize_with_totals

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Matches the parts that do not affect host identity: credentials, port and trailing dots.
HOST_STRIP_PATTERN = r"^.*@|(?<!\.)\.++(:[0-9]*)?$|:[0-9]*$"
VERDICTS = ("allow", "block")


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, host, path) rules. Load large rule sets from files instead."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict: string, host: string, path: string>>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule``, and a ``verdict`` to ``pages``.

    ``rules`` has the columns verdict, host and path. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest rule wins; ties go to block over allow, then to the longer host. If no
    rule matches, ``rule`` is null and the normalized URL is matched instead (no credentials, port or trailing dots,
    and ``/`` for an empty path), so these variations cannot bypass a rule. If that also fails, ``default`` applies.

    A null URL, or one without ``://``, has an empty host and path. Returns one row per input row, including
    duplicates, and overwrites existing columns with the same names as the four new ones. A null rule path matches
    every path; rules with no host or an unknown verdict are ignored. Either DataFrame may be empty.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be one of {VERDICTS}, and prefix_bytes between 1 and 7"
        )
    host, path = (
        regexp_extract(null_to_empty("url"), HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path}).drop(
        "rule", "verdict"
    )
    parsed = parsed.select("host", "path", struct("*").alias("row"))
    best_matches = _find_best_matching_rules(
        parsed.select("host", "path"), rules, prefix_bytes
    )
    joined = lookup_join(parsed, materialize(best_matches), ["host", "path"], "left")
    return joined.select(
        "row.*", "rule", coalesce("verdict", lit(default)).alias("verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_hash_columns(
    host: Column, path: Column, prefix_bytes: int
) -> dict[str, Column]:
    digest = sha2(concat_ws("?", host, path), 256)
    return {
        "digest": digest,
        "prefix": conv(digest.substr(1, 2 * prefix_bytes), 16, 10).cast("bigint"),
    }


def _find_best_matching_rules(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return (host, path, rule, verdict) for each distinct URL that matches at least one rule."""
    rules = rules.select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        null_to_empty("path").alias("path"),
    )
    rules, rule_stats = materialize_with_totals(
        rules.filter(
            F.col("verdict").isin(*VERDICTS) & (F.col("host") != "")
        ).distinct(),
        label_counts=collect_set(F.size(split("host", r"\."))),
        path_lengths=collect_set(length("path")),
    )
    entry = expr(
        "struct(digest, host || path AS rule, verdict, length(host) AS host_length)"
    )
    hashed_rules = rules.withColumns(
        _url_hash_columns(F.col("host"), F.col("path"), prefix_bytes)
    )
    rule_index = materialize(
        hashed_rules.groupBy("prefix").agg(collect_list(entry).alias("entries"))
    )

    lookup_keys = _expand_lookup_keys(
        urls, sorted(rule_stats["label_counts"]), sorted(rule_stats["path_lengths"])
    )
    probes = lookup_keys.withColumns(
        _url_hash_columns(F.col("host_suffix"), F.col("path_prefix"), prefix_bytes)
    )
    matches = lookup_join(
        probes, rule_index, "prefix", strategy="broadcast"
    ).selectExpr(
        "host",
        "path",
        "literal",
        "inline(filter(entries, entry -> entry.digest = digest))",
    )
    precedence = "struct(literal, length(rule) AS length, verdict = 'block' AS blocks, host_length, rule, verdict)"
    best_matches = matches.groupBy("host", "path").agg(
        expr(f"max({precedence}) AS best")
    )
    return best_matches.selectExpr(
        "host", "path", "IF(best.literal, best.rule, NULL) AS rule", "best.verdict"
    )


def _expand_lookup_keys(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each URL, raw and normalized, into host suffixes and path prefixes of the lengths used by the rules."""

    def make_url_struct(host: Column, path: Column) -> Column:
        return struct(host.alias("host"), path.alias("path"))

    def explode_truncations(col: Column, sizes: list[int], truncate) -> Column:
        truncations = bind(
            col,
            lambda bound: transform(
                lit(sizes).cast("array<int>"), lambda size: truncate(bound, size)
            ),
        )
        return explode(array_distinct(truncations))

    def get_host_suffix(host: Column, num_labels: Column) -> Column:
        return call_function("substring_index", host, lit("."), -num_labels)

    normalized = make_url_struct(
        regexp_replace("host", HOST_STRIP_PATTERN, ""), expr("IF(path = '', '/', path)")
    )
    url_variants = array_distinct(
        array(make_url_struct(F.col("host"), F.col("path")), normalized)
    )
    return (
        urls.select("host", "path", posexplode(url_variants).alias("attempt", "form"))
        .withColumn(
            "host_suffix",
            explode_truncations(F.col("form.host"), label_counts, get_host_suffix),
        )
        .withColumn(
            "path_prefix", explode_truncations(F.col("form.path"), path_lengths, left)
        )
        .selectExpr(
            "host", "path", "attempt = 0 AS literal", "host_suffix", "path_prefix"
        )
    )
