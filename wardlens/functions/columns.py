"""General-purpose column expressions for names, binning, missing values and sort keys."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Return a ``Column`` for either a column or a column name, as Spark's built-in functions accept."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating nulls and empty input as false."""
    return F.coalesce(reduce(operator.or_, conditions, F.lit(False)), F.lit(False))


def is_missing(field: StructField) -> Column:
    """Check for null or an empty string. Whitespace-only strings do not count as missing."""
    if isinstance(field.dataType, StringType):
        return F.isnull(field.name) | (F.col(field.name) == "")
    return F.isnull(field.name)


def full_name(
    first_name: ColumnLike = "first_name", last_name: ColumnLike = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def bucketize(
    value: ColumnLike, bounds: Sequence[float], labels: Sequence[object]
) -> Column:
    """Return the label of the first bound greater than ``value``, or else the last label. Nulls are preserved."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("there must be one label more than there are bounds")
    value = as_column(value)
    bucket = F.when(value.isNull(), None)
    for bound, label in zip(bounds, labels):
        bucket = bucket.when(value < bound, label)
    return bucket.otherwise(labels[-1])


def asc_sort_keys(value: ColumnLike) -> list[Column]:
    """Return keys that, when sorted ascending, put values of any type in ascending order with nulls last."""
    return [F.isnull(value), as_column(value)]


def desc_sort_keys(value: ColumnLike) -> list[Column]:
    """Return keys that, when sorted ascending, put numeric values in descending order with nulls last."""
    return [F.isnull(value), F.negative(value)]
