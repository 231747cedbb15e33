"""Shared streaming utilities: file sources, query execution and exactly-once output.

Each job stores its checkpoints, state and tables in one directory, and resumes from the last checkpoint when
restarted on it. Jobs set no watermark because late records must never be dropped; state therefore grows with the
number of keys and is stored on disk in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from edgewise.plans.sizing import session_settings
from edgewise.plans.workspace import scratch_scope
from edgewise.sources import files
from edgewise.sources.stored import AppendTable
from edgewise.sources.tables import SCHEMAS

# By default, Spark ignores files modified more than a week before the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

# State store defaults, each applied only if the session does not already set it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads new files from a directory.

    Without a ``poll_interval`` such as ``"1 minute"``, a job processes the available files and returns.
    ``state_partitions`` is fixed on a job's first run and defaults to the session's shuffle partition count.
    """

    folder: str
    files_per_batch: int | None = None
    poll_interval: str | None = None
    state_partitions: int | None = None

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read text files as a stream of (file_name, line_text)."""
        return (
            self._reader(spark)
            .text(self.folder)
            .selectExpr("_metadata.file_name", "value AS line_text")
        )

    def rows(self, spark: SparkSession, table: str) -> DataFrame:
        """Read Parquet files as a stream, using the declared schema of ``table``."""
        return self._reader(spark).schema(SCHEMAS[table]).parquet(self.folder)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task. Aggregating combines them before the shuffle.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    distinct_rows = timestamped.groupBy(*stream.columns).agg(
        expr("min(_batch_time) = max(_batch_time) AS _is_new")
    )
    return distinct_rows.filter("_is_new").drop("_is_new")


def store_batch(table: AppendTable, batch: DataFrame, number: int) -> None:
    """Idempotently write a micro-batch of a stateful stream to a table.

    A batch replayed after a restart is still evaluated, because evaluation is what commits the stream's state.
    """
    if not table.write(batch, number):
        batch.write.format("noop").mode("append").save()


def run_stream(
    feed: FileStreamSource,
    folder: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    rejected_rows: DataFrame | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch's new and updated rows and its ID, until the stream terminates.

    The optional ``rejected_rows`` stream is written exactly once to ``<folder>/quarantine`` as Parquet.
    """
    spark = stream.sparkSession

    def process_in_scratch_scope(batch: DataFrame, number: int) -> None:
        with scratch_scope(spark):
            process_batch(batch, number)

    def start_query(writer: DataStreamWriter, checkpoint_name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": feed.poll_interval}
            if feed.poll_interval
            else {"availableNow": True}
        )
        return (
            writer.option(
                "checkpointLocation", files.join(folder, "progress", checkpoint_name)
            )
            .trigger(**trigger)
            .start()
        )

    settings = {
        name: value
        for name, value in STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    if feed.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(feed.state_partitions)
    active_queries: list[StreamingQuery] = []
    try:
        with session_settings(spark, settings):
            active_queries.append(
                start_query(
                    stream.writeStream.outputMode("update").foreachBatch(
                        process_in_scratch_scope
                    ),
                    "main",
                )
            )
            if rejected_rows is not None:
                quarantine_writer = rejected_rows.writeStream.format("parquet").option(
                    "path", files.join(folder, "quarantine")
                )
                active_queries.append(start_query(quarantine_writer, "quarantine"))
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
