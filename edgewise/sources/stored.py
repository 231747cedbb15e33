"""Incrementally updated Parquet tables, stored as numbered batch directories.

A batch contains only changed rows, so writing it does not touch the rest of the table. A batch becomes visible
once committed, and each batch ID is written only once: an interrupted job leaves the table unchanged, and
replaying a batch is a no-op. A table supports only one writer at a time.

Once the newer batches are as large as the base table, the table is compacted into a full snapshot. This limits
read amplification to about 2x and total write amplification to a small constant factor. Directories are never
deleted, so every earlier version stays readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from edgewise.plans.frames import create_local_df
from edgewise.plans.joins import filter_by_keys
from edgewise.plans.sizing import estimate_size_bytes
from edgewise.sources import files
from edgewise.sources.attempts import NumberedFolders, mark_complete

# Number of batches between compaction checks.
COMPACT_EVERY = 10


class AppendTable:
    """An append-only table: the union of its batches. Sorting files by ``sort_by`` enables data skipping on it."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, sort_by: str | None = None
    ):
        self._spark, self._sort_by = spark, sort_by
        self._file_schema = f"{schema}, _batch bigint, _deleted boolean"
        self._batches = NumberedFolders(spark, files.join(folder, "batches"))
        self._compacted = NumberedFolders(spark, files.join(folder, "compacted"))
        self._fields = StructType.fromDDL(schema).fields
        self.columns = [field.name for field in self._fields]

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or ``None`` if the table has never been written."""
        return max(self._batches.finished(), default=None)

    def is_new(self) -> bool:
        """Return ``True`` if no batch has been committed yet."""
        return self.last_batch() is None

    def write(self, rows: DataFrame, batch_id: int | None = None) -> bool:
        """Write a batch, by default under the next ID (from 0). Skip it and return ``False`` if already committed."""
        return self._write(rows, batch_id, lit(False))

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current table, or its version as of batch ``through``."""
        paths = self._current_paths(through)
        base_df = self._scan(paths[:1])
        rows = (
            self._combine(base_df, self._scan(paths[1:])) if len(paths) > 1 else base_df
        )
        return rows.filter("NOT _deleted").select(*self.columns)

    def read_batches(self, first: int, last: int | None = None) -> DataFrame:
        """Read the rows written by batches ``first`` through ``last``, including tombstones."""
        batches = self._batches.finished()
        paths = [
            path
            for batch_id, path in batches.items()
            if batch_id >= first and (last is None or batch_id <= last)
        ]
        return self._scan(paths).select(*self.columns)

    def compact(self) -> None:
        """Write a full snapshot of the table, so that reads can skip the earlier batch directories."""
        batch_id = self.last_batch()
        if batch_id is not None and batch_id not in self._compacted.finished():
            self._store(self.read(), self._compacted, batch_id, lit(False))

    def _current_paths(self, through: int | None = None) -> list[str]:
        """Return the paths of the latest compacted snapshot, if any, and the batches after it."""

        def get_visible_paths(folders: NumberedFolders) -> dict[int, str]:
            return {
                batch_id: path
                for batch_id, path in folders.finished().items()
                if through is None or batch_id <= through
            }

        snapshots = get_visible_paths(self._compacted)
        snapshot_id = max(snapshots, default=-1)
        delta_paths = [
            path
            for batch_id, path in get_visible_paths(self._batches).items()
            if batch_id > snapshot_id
        ]
        return [snapshots[snapshot_id], *delta_paths] if snapshots else delta_paths

    def _combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return base_df.unionByName(delta_df)

    def _write(self, rows: DataFrame, batch_id: int | None, is_deleted: Column) -> bool:
        committed = self._batches.finished()
        if batch_id in committed:
            return False
        self._store(
            rows,
            self._batches,
            max(committed, default=-1) + 1 if batch_id is None else batch_id,
            is_deleted,
        )
        if (len(committed) + 1) % COMPACT_EVERY == 0:
            base_path, *delta_paths = self._current_paths()
            if estimate_size_bytes(self._scan(delta_paths)) >= estimate_size_bytes(
                self._scan([base_path])
            ):
                self.compact()
        return True

    def _store(
        self,
        rows: DataFrame,
        folders: NumberedFolders,
        batch_id: int,
        is_deleted: Column,
    ) -> None:
        typed_columns = [col(field.name).cast(field.dataType) for field in self._fields]
        path = folders.next_attempt(batch_id)
        rows = rows.select(
            *typed_columns, expr(f"{batch_id}L AS _batch"), is_deleted.alias("_deleted")
        )
        (
            rows.sortWithinPartitions(self._sort_by) if self._sort_by else rows
        ).write.parquet(path)
        mark_complete(self._spark, path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self._spark, [], self._file_schema)
        return self._spark.read.schema(self._file_schema).parquet(*paths)


class KeyedTable(AppendTable):
    """A table with one row per key: ``write`` is an upsert. Keys must be unique within a batch."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, folder, schema)
        self.keys = list(keys)

    def write(
        self, rows: DataFrame, batch_id: int | None = None, delete_when: str = "false"
    ) -> bool:
        """Upsert rows, and delete the keys of those that match the SQL predicate ``delete_when``."""
        return self._write(rows, batch_id, expr(f"coalesce({delete_when}, false)"))

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert the rows whose key is not in the table yet."""
        self.write(rows.join(self.read(), self.keys, "left_anti"))

    def upsert_newer(self, rows: DataFrame, version_columns: Sequence[str]) -> None:
        """Upsert rows that are new or whose ``version_columns`` sort after the existing row's; nulls sort first."""
        stored_versions = self.read().select(
            *self.keys, struct(*version_columns).alias("_stored")
        )
        # Semi-join on the batch's keys first, to avoid shuffling the full table when the batch is small.
        stored_versions = stored_versions.join(rows, self.keys, "left_semi")
        is_newer = col("_stored").isNull() | (struct(*version_columns) > col("_stored"))
        self.write(rows.join(stored_versions, self.keys, "left").filter(is_newer))

    def _combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        values = struct(*(name for name in delta_df.columns if name not in self.keys))
        latest_df = delta_df.groupBy(*self.keys).agg(
            max_by(values, "_batch").alias("_newest")
        )
        return base_df.join(delta_df, self.keys, "left_anti").unionByName(
            latest_df.select(*self.keys, "_newest.*")
        )


class CounterTable(AppendTable):
    """A table of counts per key: ``write`` inserts new keys and increments the counts of existing ones."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, folder, schema, sort_by=keys[0])
        self.keys = list(keys)

    def read_keys(self, keys_df: DataFrame, through: int | None = None) -> DataFrame:
        """Like ``read``, but filter to the keys in ``keys_df`` before aggregating."""
        rows = filter_by_keys(
            self._scan(self._current_paths(through)),
            keys_df.select(*self.keys),
            self.keys[0],
        )
        return self._combine(rows, self._scan([])).select(*self.columns)

    def _combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in self.columns if name not in self.keys
        ]
        return (
            base_df.unionByName(delta_df)
            .groupBy(*self.keys)
            .agg(*sum_exprs, lit(False).alias("_deleted"))
        )
