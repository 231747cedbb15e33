"""Schemas and reader for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.sources import files

# Schema for an archived directory of text files, one row per line; ``line_id`` defines the line order.
LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

SCHEMAS = {
    "follows": "follower_id bigint, followed_id bigint",
    "follow_changes": (
        "change_id bigint, follower_id bigint, followed_id bigint, change_kind string, "
        "changed_at timestamp, logged_at timestamp"
    ),
    "watchlist": "account_id bigint",
    "page_links": "from_page bigint, to_page bigint",
    "crawled_pages": "page_id bigint, start_score double",
    "answers": (
        "answer_id bigint, quality int, answerer_reputation int, word_count int, answer_count int, "
        "question_score int, asker_reputation int"
    ),
    "edge_lines": LINES_SCHEMA,
    "page_lines": LINES_SCHEMA,
    "answer_lines": LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. Skipping schema inference defers all file reads until an action runs."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        files.join(data_dir, f"{table_name}.parquet")
    )
