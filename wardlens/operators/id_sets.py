"""Exact sets of integer ids, stored as bitmaps with one 64-bit word per 64 consecutive ids.

Sequential ids share words, so a task holds and shuffles far fewer words than rows, and the bitmap of
a large table can often be broadcast to avoid shuffling the other side of a join. Sparse ids take
one word each, and are then grouped and joined like any other rows.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardlens.sources.scratch import materialize

# About 100 MB as a hash table. Larger sets use a shuffle join.
MAX_BROADCAST_WORDS = 2_000_000


def supports_id_set(rows: DataFrame, key: str) -> bool:
    """Return whether ``key`` has an integral type, as an id set requires."""
    return isinstance(rows.select(key).schema[0].dataType, IntegralType)


def build_id_set(
    rows: DataFrame, key: str, *, without: DataFrame | None = None
) -> DataFrame:
    """Build a bitmap of the non-null values of ``key``, excluding those in the same column of ``without``."""
    words = _group_by_bitmap_word(rows, key).agg(F.bit_or("_bit").alias("_bits"))
    if without is not None:
        excluded_words = _group_by_bitmap_word(without, key).agg(
            F.bit_or("_bit").alias("others")
        )
        remaining_bits = F.col("_bits").bitwiseAND(
            F.bitwise_not(F.zeroifnull("others"))
        )
        words = (
            words.join(excluded_words, "_word", "left")
            .filter(remaining_bits != 0)
            .select("_word", remaining_bits.alias("_bits"))
        )
    return _stored(words)


def with_membership(rows: DataFrame, key: str, ids: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``key`` is in the id set ``ids``; false for null keys."""
    joined = rows.withColumn("_word", _word(key)).join(ids, "_word", "left")
    return joined.withColumn(
        name, F.equal_null(F.getbit("_bits", _place(key)), F.lit(1))
    ).drop("_word", "_bits")


def flag_possible_duplicates(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add a flag that is true wherever ``key`` is null or duplicated.

    False positives are limited to ids that share a bitmap word with an id occurring three or more times.
    """
    words = _group_by_bitmap_word(rows, key).agg(
        F.count("*").alias("rows"),
        F.bit_or("_bit").alias("seen"),
        F.bit_xor("_bit").alias("odd"),
    )
    even_count_bits = F.col("seen").bitwiseXOR(F.col("odd"))
    extra_rows = F.col("rows") - F.bit_count("seen")
    # Each id with an even count has at least one extra row. If that covers all extra rows, no other id is duplicated.
    duplicate_bits = F.when(
        extra_rows == F.bit_count(even_count_bits), even_count_bits
    ).otherwise(F.col("seen"))
    ids = _stored(
        words.filter(extra_rows > 0).select("_word", duplicate_bits.alias("_bits"))
    )
    return with_membership(rows, key, ids, name).withColumn(
        name, F.col(name) | F.isnull(key)
    )


def _group_by_bitmap_word(rows: DataFrame, key: str) -> GroupedData:
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), _place(key))
    return (
        rows.filter(F.isnotnull(key))
        .select(_word(key).alias("_word"), bit_mask.alias("_bit"))
        .groupBy("_word")
    )


def _word(key: str) -> Column:
    return F.shiftright(F.col(key).cast("long"), 6)


def _place(key: str) -> Column:
    return F.col(key).bitwiseAND(63).cast("int")


def _stored(words: DataFrame) -> DataFrame:
    """Materialize the bitmap and add a broadcast hint if it is small, unless the session disables broadcast joins."""
    bitmap = materialize(words)
    broadcast_disabled = words.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        bitmap
        if broadcast_disabled or bitmap.count() > MAX_BROADCAST_WORDS
        else F.broadcast(bitmap)
    )
