"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate tables are written there rather than kept on executors, which can be lost at any time.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardlens.session import Item, run_concurrently
from wardlens.sources.folders import Location, TemporaryFolder, join_path

# Writer options for a scratch copy of a full input. Compression makes the planner underestimate the table's size.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, target: Location | None, job_name: str
) -> str:
    """Return ``target`` if given, otherwise a unique output path under the shared folder."""
    return (
        join_path(get_shared_folder(spark), f"{job_name}-{uuid.uuid4().hex}")
        if target is None
        else str(target)
    )


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch table that lasts until the application exits, and read them back.

    This truncates the lineage, keeps the rows stable across later passes, and gives the planner their actual size,
    so a join broadcasts them only if they are small. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    return _round_trip_parquet(
        TemporaryFolder(spark, get_shared_folder(spark)), rows, spark, **options
    )


@contextmanager
def staged(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> Iterator[DataFrame]:
    """Like ``materialize``, but scoped to a ``with`` block. Pass ``spark`` to read back in a different session."""
    spark = spark or rows.sparkSession
    with closing(TemporaryFolder(spark, get_shared_folder(spark))) as folder:
        yield _round_trip_parquet(folder, rows, spark, **options)


@contextmanager
def staged_together(
    spark: SparkSession, build: Callable[[Item], DataFrame], items: Iterable[Item]
) -> Iterator[dict[Item, DataFrame]]:
    """Like ``staged``, but build and write one table per item concurrently."""
    with ExitStack() as stack:
        yield run_concurrently(
            spark, lambda item: stack.enter_context(staged(build(item))), items
        )


class RollingTable:
    """Materialized state for an iterative job. Storing a new table deletes the previous one."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may be derived from the previous table, and read them back."""
        spark = rows.sparkSession
        folder = TemporaryFolder(spark, get_shared_folder(spark))
        materialized_rows = _round_trip_parquet(folder, rows, spark)
        self.close()
        self._folder = folder
        return materialized_rows

    def close(self) -> None:
        """Delete the most recently stored table."""
        if self._folder:
            self._folder.close()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as that action completes.

    Otherwise a job with many steps accumulates shuffle files on the executors until garbage collection runs.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if spark.conf.get(config_key) == "true":
        yield
        return
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, "false")


def _round_trip_parquet(
    folder: TemporaryFolder, rows: DataFrame, spark: SparkSession, **options: str
) -> DataFrame:
    location = join_path(folder.location, "rows")
    rows.write.options(**options).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)
