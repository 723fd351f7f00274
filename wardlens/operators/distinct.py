"""Distinct row counts per key in a single shuffle.

``distinct`` followed by ``groupBy`` shuffles every row twice. Here rows are shuffled by key only and counted in
sorted order, which also leaves the result partitioned for a join on that key. Only skewed keys, too large for one
task, take both shuffles. They are detected by sampling, which affects the distribution of work but never the counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.session import shuffle_partitions

SAMPLE_FRACTION = 1 / 256
# A key sampled fewer times than this has about a thousand rows at most, so it is not skewed even in a small table.
MIN_SAMPLE_COUNT = 4


def count_distinct_rows(
    df: DataFrame, key: str, output_col: str, **aggregates: Column
) -> DataFrame:
    """Count the distinct rows per non-null ``key`` as ``output_col``. Samples the keys eagerly.

    Keyword arguments add ``aggregates``, which must be insensitive to duplicates, such as a minimum.
    """
    df = df.filter(F.isnotnull(key))
    skewed_keys = _find_skewed_keys(df, key)
    if not skewed_keys:
        return _count_by_dense_rank(df, key, output_col, aggregates)
    is_skewed = F.col(key).isin(skewed_keys)
    agg_exprs = F.count("*").alias(output_col), *(
        expr.alias(alias) for alias, expr in aggregates.items()
    )
    skewed_counts = df.filter(is_skewed).distinct().groupBy(key).agg(*agg_exprs)
    return _count_by_dense_rank(
        df.filter(~is_skewed), key, output_col, aggregates
    ).unionByName(skewed_counts)


def _count_by_dense_rank(
    df: DataFrame, key: str, output_col: str, aggregates: dict[str, Column]
) -> DataFrame:
    """Count each key's distinct rows as the dense rank of its last row, since duplicates share a rank."""
    window = Window.partitionBy(key).orderBy(*df.drop(key).columns)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = df.select(
        key,
        F.dense_rank().over(window).cast("long").alias(output_col),
        *(expr.over(running_window).alias(alias) for alias, expr in aggregates.items()),
        F.isnull(F.lead(key).over(window)).alias("_is_last"),
    )
    return ranked.filter("_is_last").drop("_is_last")


def _find_skewed_keys(df: DataFrame, key: str) -> list:
    """Return the keys estimated to exceed half an average partition. There are fewer than two per partition."""
    sample_counts = (
        df.select(key).sample(fraction=SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    threshold = sample_counts.agg(F.sum("count")).scalar() / (
        2 * shuffle_partitions(df.sparkSession)
    )
    return [
        row[key]
        for row in sample_counts.filter(
            (F.col("count") >= MIN_SAMPLE_COUNT) & (F.col("count") > threshold)
        ).collect()
    ]
