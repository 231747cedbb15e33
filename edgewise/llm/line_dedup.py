"""Deduplicate runs of lines across a corpus using a suffix array over line ids.

Every line that occurs more than once gets an id. A unique line ends any repeat, so the corpus splits into segments
of repeated lines, and each distinct segment enters the suffix array once, however many copies it has. The array's
LCP intervals give the longest earlier match at every line, and therefore the maximal repeated runs.

Documents are ordered by ``document_key``. Lines are split on line feeds and trimmed before comparison. Blank lines
neither match nor interrupt a run. Only line hashes are shuffled until the texts are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    arrays_zip,
    btrim,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from edgewise.llm.scratch import run_with_scratch_cleanup
from edgewise.llm.suffix_array import longest_earlier_matches, build_suffix_array
from edgewise.llm.text import WORD, bind, document_key, keyed_rows
from edgewise.plans.frames import materialize_with_sorted_ids
from edgewise.plans.joins import lookup_join
from edgewise.plans.workspace import materialize

TRIM_CHARS = " \t\x0b\x0c\r"


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 20
) -> DataFrame:
    """Return (doc, first_line, last_line, n_lines) for every maximal run of lines with an earlier occurrence.

    ``doc`` is the ``document_key``, line numbers are zero-based, and ``n_lines`` excludes blank lines. Short lines
    repeat by chance, so a run needs at least ``min_lines`` lines or ``min_chars`` characters. The earlier occurrence
    may be in the same document, and runs may overlap.

    Rows with the same id and text count as one document, and null ids sort last. Null and empty texts have no runs.
    Other columns are ignored, and empty input produces an empty result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")

    def compute_runs() -> DataFrame:
        segments = materialize(_find_candidate_segments(docs))
        first_occurrences = materialize(
            segments.groupBy("content").agg(F.min("origin").alias("first"))
        )
        segments = materialize(
            lookup_join(segments, first_occurrences, "content").withColumn(
                "is_copy", expr("origin <> first")
            )
        )
        distinct_segments = materialize_with_sorted_ids(
            segments.filter("NOT is_copy").select("origin", "lines"), "seq", "origin"
        )
        matches = longest_earlier_matches(
            build_suffix_array(
                distinct_segments.selectExpr("seq", "lines.line_id AS symbols")
            )
        )
        matched_runs = distinct_segments.join(
            _keep_maximal_matches(matches), "seq"
        ).selectExpr("origin", "lines", "inline(runs)")
        duplicate_segments = segments.filter("is_copy").selectExpr(
            "origin", "lines", "0 AS start", "size(lines) AS length"
        )
        char_count_expr = "aggregate(slice(lines, start + 1, length), 0L, (total, line) -> total + line.chars)"
        runs = matched_runs.unionByName(duplicate_segments).filter(
            f"length >= {min_lines} OR {char_count_expr} >= {min_chars}"
        )
        line_range_exprs = (
            "lines[start].number AS first_line",
            "lines[start + length - 1].number AS last_line",
        )
        return runs.selectExpr("origin.doc", *line_range_exprs, "length AS n_lines")

    return run_with_scratch_cleanup(docs.sparkSession, compute_runs)


def delete_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Remove the runs from ``text`` and add ``n_runs``, ``longest_run`` and ``n_lines_deleted``.

    Returns one row per input row. Texts without runs, including nulls, are unchanged, and a fully duplicated text is
    left with no words. Existing columns with the same names as the three metrics are replaced.
    """
    metrics = {
        "n_runs": col("n_runs"),
        "longest_run": col("longest_run"),
        "n_lines_deleted": array_size("gone"),
    }
    deduplicated = _remove_run_lines(docs.drop(*metrics), runs)
    return deduplicated.select(
        "row.*",
        *(
            zeroifnull(metric).cast("bigint").alias(name)
            for name, metric in metrics.items()
        ),
    )


def deduplicate_lines(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Remove the runs without adding columns, and drop documents that lose all their words as a result."""
    return (
        _remove_run_lines(docs, runs)
        .filter(isnull("gone") | col("row.text").rlike(WORD))
        .select("row.*")
    )


def _find_candidate_segments(docs: DataFrame) -> DataFrame:
    """Return (origin, lines, content) for each contiguous segment of lines that all repeat in the corpus."""

    def to_numbered_line(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"), btrim(line, lit(TRIM_CHARS)).alias("text")
        )

    numbered_lines = transform(split("text", "\n"), to_numbered_line)
    non_blank_lines = posexplode(
        F.filter(numbered_lines, lambda line: line["text"] != "")
    ).alias("place", "line")
    high, low = _digest(col("line.text"))
    lines = docs.select(document_key().alias("doc"), "text").select(
        "doc", non_blank_lines
    )
    lines = materialize(
        lines.select(
            "doc", "place", "line.number", length("line.text").alias("chars"), high, low
        )
    )

    repeated_hashes = lines.groupBy("high", "low").count().filter("count > 1")
    line_ids = materialize(
        repeated_hashes.select(
            "high", "low", monotonically_increasing_id().alias("line_id")
        )
    )
    sorted_lines = expr(
        "sort_array(collect_set(struct(place, number, chars, line_id))) AS found"
    )
    by_document = (
        lookup_join(lines, line_ids, ["high", "low"]).groupBy("doc").agg(sorted_lines)
    )

    boundaries_expr = "filter(sequence(0, size(found)), at -> NOT get(found, at - 1).place + 1 <=> get(found, at).place)"
    bounds = bind(
        expr(boundaries_expr),
        lambda offsets: arrays_zip(offsets, F.slice(offsets, 2, size(offsets))),
    )
    segment_array = transform(
        F.filter(
            bounds.cast("array<struct<start: int, stop: int>>"),
            lambda bound: bound["stop"].isNotNull(),
        ),
        lambda bound: F.slice(
            "found", bound["start"] + 1, bound["stop"] - bound["start"]
        ),
    )
    segments = by_document.select("doc", explode(segment_array).alias("lines"))
    content_hash = struct(*_digest(col("lines.line_id")))
    return segments.select(
        expr("struct(doc, lines[0].number AS line) AS origin"),
        "lines",
        content_hash.alias("content"),
    )


def _digest(value: Column) -> tuple[Column, Column]:
    """Return a 128-bit hash as two columns, because 64-bit line hashes would collide at web-crawl scale."""
    return xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low")


def _keep_maximal_matches(matches: DataFrame) -> DataFrame:
    """Return (seq, runs), dropping matches that are just a suffix of the match starting one line earlier."""
    longest = matches.groupBy("seq", expr("start + length AS stop")).agg(
        F.min("start").alias("start")
    )
    return longest.groupBy("seq").agg(
        expr("collect_list(struct(start, stop - start AS length)) AS runs")
    )


def _remove_run_lines(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return (row, gone, n_runs, longest_run), where ``gone`` lists the line numbers removed from ``row.text``."""
    deletions = runs.groupBy("doc").agg(
        expr(
            "array_distinct(flatten(collect_list(sequence(first_line, last_line)))) AS gone"
        ),
        expr("count(*) AS n_runs"),
        expr("max(n_lines) AS longest_run"),
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "gone")
        return concat_ws("\n", transform(line_numbers, lambda number: lines[number]))

    text = when(isnull("gone"), col("row.text")).otherwise(
        bind(split("row.text", "\n"), join_remaining_lines)
    )
    return (
        keyed_rows(docs)
        .join(deletions, "doc", "left")
        .withColumn("row", col("row").withField("text", text))
    )
