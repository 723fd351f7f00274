"""Trends over a time series that has already been aggregated to one row per calendar period.

The row count is bounded by the number of periods regardless of data volume, so a plain window is sufficient.
For row counts that grow with the data, use ``wardlens.operators.ordered``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import percent


def with_period_change(
    df: DataFrame, period_col: str, value_col: str, previous_col: str
) -> DataFrame:
    """Add the previous available period's value as ``previous_col``, plus ``change`` and ``pct_change``."""
    change = F.col(value_col) - F.col(previous_col)
    return df.withColumn(
        previous_col, F.lag(value_col).over(Window.orderBy(period_col))
    ).withColumns({"change": change, "pct_change": percent(change, previous_col)})


def running_total(value_col: str, period_col: str, *partition_cols: str) -> Column:
    """Return the running sum of ``value_col``, ordered by ``period_col`` and partitioned by ``partition_cols``."""
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(running_window)
