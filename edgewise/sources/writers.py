"""Writers for headerless text files. Each writes a directory of part files and fails if the path already exists.

Readers treat U+FEFF at the start of a file as a byte order mark (BOM) and strip it. To preserve the data, a BOM is
prepended to any file whose content starts with that character. All other files are written without a BOM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
    to_csv,
    when,
)

from edgewise.plans.frames import ROWS_PER_TASK_ID
from edgewise.plans.sizing import estimate_task_count
from edgewise.sources.readers import CSV_OPTIONS

BYTE_ORDER_MARK = "\ufeff"


def _escape_leading_bom(text: Column, line: Column, lines_per_file: int = 0) -> Column:
    """Prepend a BOM to ``text`` if ``line`` is the first line of a file and starts with U+FEFF."""
    row_index = monotonically_increasing_id() % ROWS_PER_TASK_ID
    is_first_line = (row_index % lines_per_file if lines_per_file else row_index) == 0
    return when(
        is_first_line & line.startswith(BYTE_ORDER_MARK),
        concat(lit(BYTE_ORDER_MARK), text),
    ).otherwise(text)


def write_text(
    frame: DataFrame, line: Column, path: str, lines_per_file: int = 0
) -> None:
    """Write one line per row, with at most ``lines_per_file`` lines in each file (0 means no limit)."""
    frame.select(_escape_leading_bom(line, line, lines_per_file)).write.option(
        "maxRecordsPerFile", lines_per_file
    ).text(path)


def _concat_columns(frame: DataFrame, separator: str) -> Column:
    """Concatenate all columns into one delimited string, with nulls as empty fields."""
    return concat_ws(
        separator,
        *(coalesce(col(name).cast("string"), lit("")) for name in frame.columns),
    )


def write_delimited(
    frame: DataFrame, path: str, separator: str = "\t", sort_by: str | None = None
) -> None:
    """Write delimited text without quoting. If ``sort_by`` is set, sort each file by that column in byte order."""
    if sort_by:
        frame = frame.sortWithinPartitions(col(sort_by).cast("string"))
    write_text(frame, _concat_columns(frame, separator), path)


def write_tuples(frame: DataFrame, path: str) -> None:
    """Write each row as a tuple, such as ``(41,3)``."""
    write_text(frame, concat(lit("("), _concat_columns(frame, ","), lit(")")), path)


def write_csv(frame: DataFrame, path: str) -> None:
    """Write CSV that round-trips through ``readers.read_csv`` and other RFC 4180 readers."""
    first_col, *other_cols = frame.columns
    line = to_csv(
        struct(first_col), {name: str(value) for name, value in CSV_OPTIONS.items()}
    )
    frame.select(
        _escape_leading_bom(col(first_col).cast("string"), line), *other_cols
    ).write.csv(path, **CSV_OPTIONS)


def write_paths(paths: DataFrame, path: str) -> None:
    """Write two-hop paths as ``start,mid,end``."""
    write_delimited(paths.select("src", "mid", "dst"), path, ",")


def write_adjacency(pages: DataFrame, path: str) -> None:
    """Write (id, score, links) rows as ``page score link ...``. Pages without links get a trailing space."""
    links = array_join(col("links").cast("array<string>"), " ").alias("links")
    write_delimited(pages.select("id", "score", links), path, " ")


def write_lines(lines_df: DataFrame, path: str, ordered: bool = False) -> None:
    """Write a table of archived lines back to text files.

    If ``ordered`` is set, reading the files in filename order yields the lines in ``line_id`` order.
    """
    if ordered:
        num_partitions = estimate_task_count(lines_df.sparkSession, lines_df.count())
        lines_df = lines_df.repartitionByRange(
            num_partitions, "line_id"
        ).sortWithinPartitions("line_id")
    write_text(lines_df, col("line_text"), path)
