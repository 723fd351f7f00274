"""Readers for the corpus tables, and document keys for joining results back to documents.

Operators accept any DataFrame with an integer ``doc_id`` and a ``text`` column. Ids may be null or duplicated,
so a document is identified by ``DOC_KEY_COLUMNS``: its id and a hash of its text. Null text is treated as
empty. Operators work on a projection, so additional columns may have any name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnLike
from wardlens.operators.joins import null_safe_join
from wardlens.sources.folders import Location, join_path

DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def read_documents(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(join_path(folder, "documents.parquet"))


def read_labels(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(join_path(folder, "labels.parquet"))


def read_benchmark(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the evaluation items that must be excluded from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(join_path(folder, "benchmark.parquet"))


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def key_columns() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY_COLUMNS`` from a document row."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_columns: ColumnLike) -> DataFrame:
    """Select the document key, any ``extra_columns`` and the sanitized ``text``."""
    return docs.select(*key_columns(), *extra_columns, sanitized_text())


def select_keyed_rows(docs: DataFrame, *extra_columns: ColumnLike) -> DataFrame:
    """Select the document key, any ``extra_columns`` and the full row, nested in ``row`` to avoid name collisions."""
    return docs.select(*key_columns(), *extra_columns, F.struct("*").alias("row"))


def anti_join_documents(
    docs: DataFrame, excluded: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Return the original rows of ``docs`` with no match in ``excluded`` on the document key and ``also_by``."""
    join_keys = [*DOC_KEY_COLUMNS, *also_by]
    return null_safe_join(
        select_keyed_rows(docs, *also_by),
        excluded.select(join_keys).distinct(),
        join_keys,
        "left_anti",
    ).select("row.*")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds, F.lit(fold)
    )
