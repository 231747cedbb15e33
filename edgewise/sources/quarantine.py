"""Invalid input handling: quarantine bad records with a rejection reason, or fail the job."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from edgewise.plans.workspace import (
    new_persistent_path,
    materialize,
    materialize_with_totals,
    observe_totals,
)
from edgewise.sources import files

log = logging.getLogger(__name__)

# The ``status`` of a valid row. Any other status is a rejection reason.
STATUS_OK = "ok"


class BadLineError(ValueError):
    """Raised when a job encounters an invalid line in strict mode."""


def select_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``status`` is ``ok``, dropping that column."""
    return df.filter(col("status") == STATUS_OK).drop("status")


def select_rejected_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the invalid rows, with their status as ``reason``."""
    return df.filter(col("status") != STATUS_OK).select(
        *columns, col("status").alias("reason")
    )


@dataclass(frozen=True)
class BadLinePolicy:
    """Policy for handling lines that a job cannot parse.

    Invalid lines are appended to the Parquet directory ``quarantine`` as (file_name, line_text, reason). It defaults
    to a new directory under the shared checkpoint directory, and its path is logged. Lines already quarantined there
    are skipped, so reruns are idempotent. With ``strict``, the first invalid line fails the job before any write.
    """

    quarantine: str | None = None
    strict: bool = False

    def screen(self, parsed: DataFrame, persist: bool = False) -> DataFrame:
        """Eagerly apply the policy to the invalid rows in ``parsed`` and return the valid rows.

        Set ``persist`` if the valid rows will be read more than once, so that the text is parsed only once.
        """
        if persist:
            is_invalid = col("status") != STATUS_OK
            parsed = materialize(
                parsed.withColumn("line_text", when(is_invalid, col("line_text")))
            )
        rejected_df = select_rejected_rows(parsed, "file_name", "line_text")
        if not self.strict:
            self._set_aside(rejected_df)
        elif first_rejected := rejected_df.first():
            raise BadLineError(
                f"{first_rejected.file_name}: {first_rejected.reason}: {first_rejected.line_text!r}"
            )
        return select_valid_rows(parsed)

    def _set_aside(self, rejected_df: DataFrame) -> None:
        spark = rejected_df.sparkSession
        path = self.quarantine or new_persistent_path(spark, "quarantine")
        if files.exists(spark, path):
            rejected_df, totals = materialize_with_totals(
                rejected_df.exceptAll(
                    spark.read.schema(rejected_df.schema).parquet(path)
                )
            )
            if not totals["rows"]:
                return
        rejected_df, observation = observe_totals(rejected_df)
        rejected_df.write.mode("append").parquet(path)
        if observation.get["rows"]:
            log.warning(
                "%d bad lines were set aside in %s", observation.get["rows"], path
            )


QUARANTINE = BadLinePolicy()
STRICT = BadLinePolicy(strict=True)
