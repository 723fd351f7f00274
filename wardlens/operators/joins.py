"""Join and union helpers that tolerate skewed keys."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.session import shuffle_partitions

# Ids are bucketed into ranges of 2 ** ID_RANGE_BITS. The highest MAX_ID_RANGES get a filter each; the rest share one.
ID_RANGE_BITS = 20
MAX_ID_RANGES = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality: null matches null, as in ``groupBy``.

    Also use this to join a DataFrame to its own aggregate. An ordinary join would
    reuse the aggregate's partitioning, which stops adaptive execution from splitting a skewed key;
    a null-safe join reshuffles both sides, so skew join optimization can still apply.
    """
    right_keys = {key: f"_joined_{key}" for key in keys}
    conditions = [F.equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def filter_by_ids(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to the materialized ``lookup_df`` on the id ``key``. A small lookup avoids shuffling ``df``.

    The lookup's id ranges are pushed down as a filter, so a Parquet scan can skip the other row groups.
    """
    ids = lookup_df.select(key).dropna().distinct()
    id_col = F.col(key)
    id_ranges = (
        lookup_df.groupBy(F.shiftright(id_col, ID_RANGE_BITS).alias("stretch"))
        .agg(F.min(key), F.max(key))
        .dropna()
    )
    highest_ranges = (
        id_ranges.orderBy(F.desc("stretch")).limit(MAX_ID_RANGES + 1).collect()
    )
    range_filters = [
        id_col.between(low, high) for _, low, high in highest_ranges[:MAX_ID_RANGES]
    ]
    overflow_filters = [id_col <= high for _, _, high in highest_ranges[MAX_ID_RANGES:]]
    return null_safe_join(
        df.filter(reduce(operator.or_, range_filters + overflow_filters, F.lit(False))),
        ids,
        [key],
        "left_semi",
    )


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's minimum ``value_col`` as ``output_col``. Intended for values that differ within a group.

    Groups are salted by value, so each task processes only a fraction of any group.
    """
    salted = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(value_col), F.lit(shuffle_partitions(df.sparkSession))),
    )
    minima = (
        salted.groupBy(*keys, "_salt")
        .agg(F.min(value_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(*keys)))
    )
    return null_safe_join(salted, minima, [*keys, "_salt"]).drop("_salt")
