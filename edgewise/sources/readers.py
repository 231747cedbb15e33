"""Readers for headerless text files. A path can be a file, a directory or a glob pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, struct

from edgewise.functions.parsing import comma_field
from edgewise.sources import lines
from edgewise.sources.attempts import find_completed_attempt
from edgewise.sources.quarantine import QUARANTINE, BadLinePolicy

# Use RFC 4180 quoting and disable trimming, so that any text round-trips unchanged.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# One line over Spark's default limit of 20,480 fields fails the read, even if only its first fields are selected.
MAX_CSV_FIELDS = 1 << 20


def read_lines(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """Read text as (file_name, line_text). With ``ordered``, add a ``line_id`` that sorts by file and position."""
    columns = [col("_metadata.file_name"), col("value").alias("line_text")]
    if ordered:
        sort_key = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        columns.append(sort_key.alias("line_id"))
    return spark.read.text(path).select(*columns)


def read_edges(
    spark: SparkSession,
    path: str,
    bad_line_policy: BadLinePolicy = QUARANTINE,
    *,
    id_type: str = "string",
    numeric: bool = False,
    tokenized: bool = False,
    require_src: bool = True,
    stored: bool = False,
) -> DataFrame:
    """Read an edge table from ``follower,followed`` lines.

    IDs are preserved verbatim unless ``id_type`` is ``bigint``; ``numeric`` rejects non-numeric IDs without
    casting. ``tokenized`` allows multiple whitespace-separated edges per line. Set ``stored`` to materialize
    the edges if they will be read more than once.
    """
    if id_type not in ("string", "bigint"):
        raise ValueError(f"id_type must be string or bigint, not {id_type!r}")
    records = read_lines(spark, path)
    if tokenized:
        records = lines.split_tokens(records)
    parsed = lines.parse_edges(records, numeric or id_type == "bigint", require_src)
    valid_df = bad_line_policy.screen(parsed, stored)
    return valid_df.select(
        *(col(name).try_cast(id_type).alias(name) for name in ("src", "dst"))
    )


def read_adjacency(
    spark: SparkSession,
    path: str,
    bad_line_policy: BadLinePolicy = QUARANTINE,
    score_limit: float = lines.SCORE_LIMIT,
) -> DataFrame:
    """Read (id, score, links) from ``page score link ...`` lines, keeping the last valid line for each page."""
    records = read_lines(
        spark, find_completed_attempt(spark, path) or path, ordered=True
    )
    valid_df = bad_line_policy.screen(lines.parse_adjacency(records, score_limit))
    return lines.deduplicate_pages(valid_df).drop("line_id")


def read_labeled(
    spark: SparkSession,
    path: str,
    bad_line_policy: BadLinePolicy = QUARANTINE,
    classes: int = lines.CLASS_COUNT,
    features: int = lines.FEATURE_COUNT,
) -> DataFrame:
    """Read (id, label, features) from ``id,label,f0 f1 ...`` lines."""
    parsed = lines.parse_labeled(read_lines(spark, path), classes, features)
    return bad_line_policy.screen(parsed).select("id", "label", "features")


def read_paths(spark: SparkSession, path: str) -> DataFrame:
    """Read (src, mid, dst) from the output of ``writers.write_paths``."""
    fields = [
        comma_field(col("value"), index).alias(name)
        for index, name in enumerate(("src", "mid", "dst"))
    ]
    return spark.read.text(find_completed_attempt(spark, path) or path).select(*fields)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read headerless CSV. Without a schema, every field of the first line becomes a string column."""
    # The parser strips U+FEFF (BOM) from each task's first line, so prepend an empty field to every line to keep it.
    non_blank_lines = spark.read.text(path).filter(col("value").rlike(r"[^\x00-\x20]"))
    padded_lines = getattr(
        non_blank_lines.select(concat(lit(","), "value"))._jdf, "as"
    )(spark._jvm.Encoders.STRING())
    reader = spark.read.options(maxColumns=MAX_CSV_FIELDS, **CSV_OPTIONS)
    padded_df = DataFrame(
        (
            reader.schema(f"_padding string, {schema}") if schema else reader
        )._jreader.csv(padded_lines),
        spark,
    )
    df = padded_df.select(padded_df.columns[1:])
    return df if schema else df.toDF(*padded_df.columns[:-1])
