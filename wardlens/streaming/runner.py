"""Shared helpers for reading streaming input and running micro-batches.

Hospital records are corrected weeks after the fact, so no job sets a watermark and late data is never
dropped. State therefore grows with the number of distinct keys, and is kept in RocksDB rather than on the heap.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.schema import Table
from wardlens.sources.folders import Location, join_path
from wardlens.sources.scratch import staged

DEDUP_SALT_BUCKETS = 256

# State store defaults, applied only where the session has not set a value.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval. Without an ``interval``, a job processes the available files and stops."""

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, folder: Location, table: Table, trigger: Pace
) -> DataFrame:
    """Read one table of a Parquet dataset as a file stream."""
    # The file source requires a directory or a glob. A glob also matches a table stored as a single file.
    pattern = join_path(folder, f"{{{table.name}.parquet}}")
    # With the default maxFileAge, Spark would skip files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(table.schema).parquet(pattern)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, with a salted first pass to avoid skew from heavily duplicated messages."""
    salted_df = messages.withColumn(
        "_salt", F.spark_partition_id() % DEDUP_SALT_BUCKETS
    )
    return (
        salted_df.dropDuplicates(["message_id", "_salt"])
        .drop("_salt")
        .dropDuplicates(["message_id"])
    )


def run_stream(
    stream: DataFrame,
    target: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger: Pace,
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows and id, resuming from ``<target>/checkpoint``.

    ``write_batch`` must be idempotent: on restart, Spark replays the last batch with the same id.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Staging runs the stateful plan exactly once, and moves the rest of the work to the caller's
        # session, where adaptive query execution can split skewed keys. It is disabled in the stream's own session.
        with staged(batch_df, spark) as staged_df:
            write_batch(staged_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    with _state_settings(spark):
        query = writer.start(checkpointLocation=join_path(target, "checkpoint"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. They are only needed at query start, when the config is copied."""
    with _STREAM_START_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
