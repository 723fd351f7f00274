"""Mergeable quantile sketches of non-negative values, stored as DataFrames.

A sketch counts values in buckets whose bounds grow geometrically (Masson et al., "DDSketch", 2019), so every
quantile is accurate to within ``RELATIVE_ERROR`` and a group has at most a few thousand rows. Merging sums the
bucket counts exactly, so quantiles are unaffected by partitioning or task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
# Smaller values are treated as 0 and counted in the null bucket.
MIN_INDEXABLE_VALUE = 1e-9

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build a sketch of each group's non-null values, returning ``keys`` and the count ``n`` per ``bucket``."""
    bucket = F.when(
        F.col(value_column) >= MIN_INDEXABLE_VALUE,
        F.ceil(F.log(value_column) / math.log(_BUCKET_GROWTH_FACTOR)),
    )
    return (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across sources or crawls."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def bucket_value() -> Column:
    """Return the representative value of a sketch bucket."""
    return F.coalesce(
        F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") * (1 - RELATIVE_ERROR), F.lit(0.0)
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's count ``n`` and one quantile column per keyword argument.

    Each quantile is the smallest bucket value whose cumulative fraction reaches the given probability.
    """
    window = Window.partitionBy(*keys)
    cdf = merge_sketches(sketches, keys).withColumn(
        "reached", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    value = bucket_value()
    quantiles = (
        F.min(F.when(F.col("reached") >= probability, value)).alias(name)
        for name, probability in probabilities.items()
    )
    return cdf.groupBy(*keys).agg(F.sum("n").alias("n"), *quantiles)
