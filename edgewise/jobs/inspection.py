"""Previews and data quality checks for raw edge files, to run before downstream jobs use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from edgewise.functions.parsing import has_comma_fields
from edgewise.plans.frames import union_all
from edgewise.sources import readers
from edgewise.sources.lines import parse_edges
from edgewise.sources.quarantine import STATUS_OK, select_valid_rows

PREVIEW_ROWS = 20


def preview_csv(
    spark: SparkSession, source: str, columns: int | None = None
) -> DataFrame:
    """Read headerless CSV files as string columns, print the first rows, and return the full DataFrame.

    If ``columns`` is set, the result has exactly that many columns (c0, c1, ...), regardless of the first line.
    """
    schema = (
        ", ".join(f"c{index} string" for index in range(columns)) if columns else None
    )
    df = readers.read_csv(spark, source, schema)
    df.show(PREVIEW_ROWS)
    return df


def report_edge_files(lines: DataFrame) -> DataFrame:
    """Return (line_count, bad_lines, extra_field_lines, self_follows, repeated_edges) for each archived file.

    An edge is a duplicate if it also appears with a smaller ``line_id`` in any file. A file's duplicate count is
    therefore its valid line count minus the edges first seen in it, which avoids a window partitioned by edge.
    """
    parsed = parse_edges(lines)
    is_valid = col("status") == STATUS_OK
    line_flags = parsed.select(
        "file_name",
        is_valid.alias("good"),
        (is_valid & has_comma_fields(col("line_text"), 3)).alias("extra"),
        (is_valid & (col("src") == col("dst"))).alias("looped"),
    )
    first_seen = (
        select_valid_rows(parsed)
        .groupBy("src", "dst")
        .agg(expr("min_by(file_name, line_id) AS file_name"))
    )
    return (
        union_all([line_flags, first_seen.selectExpr("file_name", "true AS is_first")])
        .groupBy("file_name")
        .agg(
            expr("count(good) AS line_count"),
            expr("count_if(NOT good) AS bad_lines"),
            expr("count_if(extra) AS extra_field_lines"),
            expr("count_if(looped) AS self_follows"),
            expr("count_if(good) - count_if(is_first) AS repeated_edges"),
        )
    )
