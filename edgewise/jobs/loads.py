"""Load archived lines (line_id, file_name, line_text) into typed tables.

Each loader stores its ``table`` and ``quarantine`` in one folder. Loads are idempotent, and the final contents of
both tables are independent of load order and batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.plans.frames import union_all
from edgewise.sources import files
from edgewise.sources.lines import (
    deduplicate_pages,
    parse_adjacency,
    parse_edges,
    parse_labeled,
)
from edgewise.sources.quarantine import (
    STATUS_OK,
    select_valid_rows,
    select_rejected_rows,
)
from edgewise.sources.stored import KeyedTable
from edgewise.sources.tables import LINES_SCHEMA


class _Loader:
    """Base loader with a typed target table and a quarantine table for rejected lines."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str):
        self.table = KeyedTable(spark, files.join(folder, "table"), schema, [key])
        self.quarantine = KeyedTable(
            spark,
            files.join(folder, "quarantine"),
            f"{LINES_SCHEMA}, reason string",
            ["line_id"],
        )

    def _screen(self, parsed: DataFrame) -> DataFrame:
        self.quarantine.insert_missing(
            select_rejected_rows(parsed, "line_id", "file_name", "line_text")
        )
        return select_valid_rows(parsed)


class _LineLoader(_Loader):
    """Base loader that stores one row per line, keyed by ``line_id``."""

    def __init__(self, spark: SparkSession, folder: str, fields_ddl: str):
        super().__init__(spark, folder, f"line_id bigint, {fields_ddl}", "line_id")

    def ledger(self) -> DataFrame:
        """Return the ``line_id`` and ``status`` of every loaded line, with the typed fields for valid lines."""
        rejected = self.quarantine.read().selectExpr("line_id", "reason AS status")
        return union_all(
            [rejected, self.table.read().selectExpr("*", f"'{STATUS_OK}' AS status")]
        )


class EdgeLoader(_LineLoader):
    """Loader for edges with numeric ids. Duplicate edges and self-follows are kept."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "src bigint, dst bigint")

    def load(self, lines: DataFrame) -> None:
        """Insert the lines that have not been loaded yet."""
        self.table.insert_missing(self._screen(parse_edges(lines, numeric=True)))


class AnswerLoader(_LineLoader):
    """Loader for labeled answers. Duplicate lines and ids are kept."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "id string, label int, features array<double>")

    def load(self, lines: DataFrame) -> None:
        """Insert the lines that have not been loaded yet."""
        self.table.insert_missing(self._screen(parse_labeled(lines)))


class PageLoader(_Loader):
    """Loader for page scores and links. Keeps the valid line with the highest ``line_id`` for each page."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            "id string, line_id bigint, score double, links array<string>",
            "id",
        )

    def load(self, lines: DataFrame) -> None:
        """Upsert pages that are new or have a higher ``line_id`` than the stored row."""
        self.table.upsert_newer(
            deduplicate_pages(self._screen(parse_adjacency(lines))), ["line_id"]
        )
