"""Percentages of total, ranks, ntiles and Pareto curves, computed without sorting a whole table in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import percent
from wardlens.functions.columns import desc_sort_keys, asc_sort_keys
from wardlens.operators.joins import null_safe_join
from wardlens.operators.ordered import sort_within_groups
from wardlens.sources.scratch import materialize


def with_pct_of_total(
    df: DataFrame, value_col: str, output_col: str, *, few: bool = False
) -> DataFrame:
    """Add each row's ``value_col`` as a percentage of the sum over all rows.

    Set ``few`` if the row count does not grow with the data; one window is then cheaper than a second aggregation.
    """
    total = (
        F.sum(value_col).over(Window.partitionBy())
        if few
        else df.agg(F.sum(value_col)).scalar()
    )
    return df.withColumn(output_col, percent(value_col, total))


def top_ranked(
    df: DataFrame, metric_col: str, tiebreak_col: str, n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``metric_col`` with their global rank; ties share a rank.

    Any row that outranks a top row is itself in the top ``n``, so ranking can run after the limit.
    """
    order_by = [F.desc(metric_col), F.asc(tiebreak_col)]
    rank = F.rank().over(Window.orderBy(F.desc(metric_col)))
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, rank.cast("long"))
        .orderBy(*order_by)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], metric_col: str, n: int, output_col: str
) -> DataFrame:
    """Return the rows ranked in the top ``n`` by ``metric_col`` within their group, including all ties.

    Filtering directly on the rank lets Spark discard lower-ranked rows in each task before the shuffle.
    """
    ranked = df.withColumn(
        output_col, F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(metric_col)))
    )
    return ranked.filter(F.col(output_col) <= n).withColumn(
        output_col, F.col(output_col).cast("long")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``. Each task shuffles only its own latest row for each key."""
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, version_cols))
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def ntile_for_position(
    position: Column, row_count: Column, bucket_count: int
) -> Column:
    """Compute ``ntile(bucket_count)`` for the row at a one-based ``position``; earlier buckets take the remainder."""
    if bucket_count < 1:
        raise ValueError("there must be at least one bucket")
    bucket_size = F.call_function("div", row_count, F.lit(bucket_count))
    large_bucket_count = row_count % bucket_count
    large_bucket_index = F.call_function("div", position - 1, bucket_size + 1)
    small_bucket_index = F.call_function(
        "div", position - 1 - large_bucket_count, F.nullifzero(bucket_size)
    )
    return (
        F.when(large_bucket_index < large_bucket_count, large_bucket_index).otherwise(
            small_bucket_index
        )
        + 1
    )


def with_ntile(
    df: DataFrame, value_col: str, tiebreak_col: str, bucket_count: int, output_col: str
) -> DataFrame:
    """Add each row's ``ntile`` by ``value_col``, then by the unique ``tiebreak_col``; bucket 1 is the lowest."""
    ordered = sort_within_groups(
        materialize(df), [], [*asc_sort_keys(value_col), tiebreak_col]
    )
    return ordered.label_positions(
        output_col,
        lambda position, row_count: ntile_for_position(
            position, row_count, bucket_count
        ),
    ).rows


def with_pareto_shares(df: DataFrame, label_col: str, value_col: str) -> DataFrame:
    """Add ``pct_of_total`` and ``cumulative_pct`` in descending ``value_col`` order, breaking ties by ``label_col``."""
    summed = (
        sort_within_groups(
            materialize(df), [], [*desc_sort_keys(value_col), *asc_sort_keys(label_col)]
        )
        .accumulate(_running=value_col)
        .rows
    )
    return summed.select(
        *df.columns,
        percent(value_col, "_running_total").alias("pct_of_total"),
        percent("_running", "_running_total").alias("cumulative_pct"),
    )


def with_global_rank(df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
    """Rank all rows by a non-null ``value_col``; ties are ordered by the unique ``tiebreak_col``.

    Adds ``rank`` (1 plus the number of rows with a greater value), ``running_sum`` (in descending
    order), ``position_from_bottom`` (one-based), ``row_count`` and ``grand_total``. The distinct values
    are ranked separately from the rows that share them, so even a heavily skewed value is spread across tasks.
    """
    df = materialize(df)
    value = F.col(value_col)
    tie_count = F.col("_tied")
    tie_position = F.col("_nth")
    value_counts = materialize(df.groupBy(value_col).agg(F.count("*").alias("_tied")))
    value_counts = (
        sort_within_groups(value_counts, [], [-value])
        .accumulate(_rows=tie_count, _sum=value * tie_count)
        .rows
    )
    numbered = (
        sort_within_groups(df, [value_col], [tiebreak_col])
        .accumulate(_nth=F.lit(1))
        .rows
    )
    return null_safe_join(numbered, value_counts, [value_col]).select(
        *df.columns,
        (F.col("_rows") - tie_count + 1).alias("rank"),
        (F.col("_sum") - value * (tie_count - tie_position)).alias("running_sum"),
        (F.col("_rows_total") - F.col("_rows") + tie_position).alias(
            "position_from_bottom"
        ),
        F.col("_rows_total").alias("row_count"),
        F.col("_sum_total").alias("grand_total"),
    )
