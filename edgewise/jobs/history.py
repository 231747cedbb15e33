"""SCD Type 2 history table that records when each follow started and ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from edgewise.operators.changes import PAIR, follow_periods, usable_changes
from edgewise.plans.joins import filter_by_keys
from edgewise.plans.workspace import materialize, scratch_scope
from edgewise.sources import files
from edgewise.sources.stored import KeyedTable


class StoredHistory:
    """Follow validity periods per (src, dst) pair, stored in ``folder`` and initialized from ``edges``.

    The change log is stored alongside the periods because a late-arriving change can split or merge past periods.
    """

    PERIODS = "src bigint, dst bigint, period_no int, valid_from timestamp, valid_to timestamp"
    CHANGES = "change_id bigint, src bigint, dst bigint, is_follow boolean, changed_at timestamp"

    def __init__(self, edges: DataFrame, folder: str):
        spark = edges.sparkSession
        self._edges = edges.select(*PAIR)
        self._changes = KeyedTable(
            spark, files.join(folder, "changes"), self.CHANGES, ["change_id"]
        )
        self.table = KeyedTable(
            spark, files.join(folder, "periods"), self.PERIODS, [*PAIR, "period_no"]
        )

    def apply(self, change_log: DataFrame) -> None:
        """Apply a batch of changes. Batches may arrive out of order or be replayed.

        Only the pairs in this batch are recomputed, and only changed periods are written.
        """
        if self.table.is_new():
            pairs = self._edges.distinct()
            self.table.write(
                pairs.selectExpr(
                    "*", "1 AS period_no", "NULL AS valid_from", "NULL AS valid_to"
                )
            )
        with scratch_scope(change_log.sparkSession):
            batch = materialize(
                usable_changes(change_log).select(*self._changes.columns).distinct()
            )
            self._changes.insert_missing(batch)
            sources = (
                self.table.read(through=0),
                self._changes.read(),
                self.table.read(),
            )
            initial, changes, existing = (
                filter_by_keys(table, batch.select(*PAIR), "src") for table in sources
            )
            recomputed = follow_periods(initial, changes).withColumn(
                "due", struct("valid_from", "valid_to")
            )
            existing = existing.select(
                *self.table.keys, struct("valid_from", "valid_to").alias("stored")
            )
            changed_periods = recomputed.join(existing, self.table.keys, "full").filter(
                "NOT due <=> stored"
            )
            self.table.write(changed_periods, delete_when="due IS NULL")

    def periods(self) -> DataFrame:
        """Return (src, dst, period_no, valid_from, valid_to).

        A null ``valid_from`` means the follow predates the log. A null ``valid_to`` means it is still active.
        """
        return self.table.read()
