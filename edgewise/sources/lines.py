"""Parsers for the raw text formats. They accept any batch or streaming DataFrame with a ``line_text`` column.

Each parser keeps the input columns and adds the parsed fields and a ``status``: ``ok``, or the line's first
validation failure. IDs are preserved verbatim; nothing is trimmed, unquoted or normalized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    max_by,
    rint,
    size,
    stack,
    struct,
    trim,
    when,
)

from edgewise.functions import parsing
from edgewise.sources.quarantine import STATUS_OK

# Input scores at or above this limit are treated as corrupt.
SCORE_LIMIT = 1e9
# The labeled answer files have three classes (good, average and poor) and five features.
CLASS_COUNT = 3
FEATURE_COUNT = 5


def _with_fields(lines: DataFrame, **fields: Column) -> DataFrame:
    """Add columns through a generator. With a plain projection, every filter on a column would parse it again."""
    return lines.select("*", stack(lit(1), *fields.values()).alias(*fields))


def split_tokens(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per whitespace-separated token, for files with multiple records per line."""
    return lines.withColumn("line_text", explode(parsing.tokenize(col("line_text"))))


def parse_edges(
    lines: DataFrame, numeric: bool = False, require_src: bool = True
) -> DataFrame:
    """Parse ``follower,followed`` into the string columns ``src`` and ``dst``, ignoring extra fields.

    Invalid lines get the status ``blank``, ``short`` (missing ID) or, if ``numeric`` is set, ``not_numeric``.
    Disable ``require_src`` when only ``dst`` is needed, as in follower counting.
    """
    text = col("line_text")
    src = col("src")
    dst = col("dst")
    is_missing_id = (src == "") | (dst == "") if require_src else dst == ""
    status = when(is_missing_id, when(trim(text) == "", "blank").otherwise("short"))
    if numeric:
        status = status.when(
            parsing.to_long(src).isNull() | parsing.to_long(dst).isNull(), "not_numeric"
        )
    parsed = _with_fields(
        lines, src=parsing.comma_field(text, 0), dst=parsing.comma_field(text, 1)
    )
    return parsed.withColumn("status", status.otherwise(STATUS_OK))


def parse_adjacency(lines: DataFrame, score_limit: float = SCORE_LIMIT) -> DataFrame:
    """Parse ``page score link link ...`` into ``id``, ``score`` and ``links``.

    Invalid lines get the status ``short`` (missing score) or ``bad_score`` (signed, non-numeric or too large).
    """
    tokens = col("_pieces")
    parsed = _with_fields(
        _with_fields(lines, _pieces=parsing.split_on_spaces(col("line_text"))),
        id=get(tokens, 0),
        score=parsing.to_double(get(tokens, 1), parsing.UNSIGNED_DECIMAL),
        links=F.slice(tokens, 3, size(tokens)),
    )
    status = (
        when(col("score") < score_limit, STATUS_OK)
        .when(size(tokens) < 2, "short")
        .otherwise("bad_score")
    )
    return parsed.withColumn("status", status).drop("_pieces")


def parse_labeled(
    lines: DataFrame, num_classes: int = CLASS_COUNT, num_features: int = FEATURE_COUNT
) -> DataFrame:
    """Parse ``id,label,f0 f1 ...`` into ``id``, ``label`` and ``features``, ignoring extra fields.

    Invalid lines get the status ``short`` (too few fields), ``no_id``, ``bad_label`` or ``bad_features``.
    """
    text, label = col("line_text"), col("label")
    parsed = _with_fields(
        lines,
        id=parsing.comma_field(text, 0),
        label=parsing.to_double(parsing.comma_field(text, 1)),
        features=parsing.to_doubles(parsing.comma_field(text, 2), num_features),
    )
    int_label = when(
        label.between(0, num_classes - 1) & (label == rint(label)),
        label.try_cast("int"),
    )
    status = (
        when(~parsing.has_comma_fields(text, 3), "short")
        .when(col("id") == "", "no_id")
        .when(label.isNull(), "bad_label")
        .when(~parsing.all_finite(col("features")), "bad_features")
        .otherwise(STATUS_OK)
    )
    return parsed.withColumn("label", int_label).withColumn("status", status)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate valid adjacency records by page, keeping the one with the highest ``line_id``."""
    latest_record = max_by(struct("line_id", "score", "links"), "line_id")
    return pages.groupBy("id").agg(latest_record.alias("last")).select("id", "last.*")
