"""Follower counts from raw edge files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, substring, substring_index

from edgewise.operators.degrees import follower_counts
from edgewise.sources import files, readers, writers
from edgewise.sources.quarantine import QUARANTINE, BadLinePolicy

COUNT_WRITERS = {
    "tsv": partial(writers.write_delimited, sort_by="id"),
    "tuples": writers.write_tuples,
    "csv": writers.write_csv,
}


def count_followers(
    spark: SparkSession,
    source: str,
    output: str,
    output_format: str = "tsv",
    tokenized: bool = False,
    bad_lines: BadLinePolicy = QUARANTINE,
) -> DataFrame:
    """Count incoming follow edges per id, write the counts to the new folder ``output``, and return them.

    Supported formats are ``id<TAB>count`` sorted by id within each file, ``(id,count)``, and CSV. With ``tokenized``,
    a line may contain multiple whitespace-separated edges. Only the destination id of an edge is required.
    """
    write_counts = COUNT_WRITERS[output_format]
    files.require_absent(spark, output)
    edges = readers.read_edges(
        spark, source, bad_lines, tokenized=tokenized, require_src=False
    )
    write_counts(follower_counts(edges), output)
    return read_counts(spark, output, output_format)


def read_counts(
    spark: SparkSession, folder: str, output_format: str = "tsv"
) -> DataFrame:
    """Read ``count_followers`` output as (id, followers). The tsv and tuples formats also include the raw ``line``."""
    if output_format == "csv":
        return readers.read_csv(spark, folder, "id string, followers bigint")
    line = col("value")
    record, separator = line, "\t"
    if output_format == "tuples":
        record = substring(line, 2, length(line) - 2)
        separator = ","
    count_text = substring_index(record, separator, -1)
    account_id = left(record, length(record) - length(count_text) - 1)
    return (
        spark.read.text(folder)
        .select(account_id, count_text.cast("bigint"), line)
        .toDF("id", "followers", "line")
    )
