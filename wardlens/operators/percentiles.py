"""Exact percentiles of a discrete value, such as a number of days.

Rows are first aggregated into a histogram, so a group's size depends on its distinct values, not its row count.
Positions use decimal arithmetic: in floating point, a percentile that is exactly 11 can come out just below.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnLike, as_column


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnLike,
    *percentile_exprs: Column,
    weight: ColumnLike | None = None,
) -> DataFrame:
    """Return one row per group with its ``row_count`` and the requested percentiles of its non-null values.

    Build ``percentile_exprs`` with ``interpolated_percentile`` or ``lower``. Pass ``weight`` if each input row
    represents multiple observations.
    """
    histogram = df.groupBy(*keys, as_column(value_col).alias("_value")).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("_rows")
    )
    window = Window.partitionBy(*keys)
    non_null_count = F.sum(F.when(F.isnotnull("_value"), F.col("_rows")))
    cumulative = histogram.withColumns(
        {
            "_through": non_null_count.over(window.orderBy("_value")),
            "_known": non_null_count.over(window),
        }
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"), *percentile_exprs
    )


def lower(fraction: float) -> Column:
    """Return the sorted value at the zero-based position ``floor(fraction * (n - 1))``."""
    return _value_at(F.floor(_position(fraction)))


def interpolated_percentile(fraction: float) -> Column:
    """Return the linearly interpolated decimal value at the zero-based position ``fraction * (n - 1)``."""
    position = _position(fraction)
    lower_value = _value_at(F.floor(position))
    upper_value = _value_at(F.ceil(position))
    return lower_value + (upper_value - lower_value) * F.max(position % 1)


def _position(fraction: float) -> Column:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a percentile lies between 0 and 1, not at {fraction}")
    return (F.col("_known") - 1) * Decimal(str(fraction))


def _value_at(position: Column) -> Column:
    return F.min(F.when(F.col("_through") > position, F.col("_value")))
