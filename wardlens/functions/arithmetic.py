"""Division helpers that round the exact quotient once, half away from zero.

Floating-point division turns 15.85 into 15.8499..., and Spark's decimal division rounds to six places
first, causing double rounding. Both affect published figures, so all reports use this module for division.
Division by zero returns null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnLike, as_column

# Enough precision for any count or monetary total, with headroom to scale the numerator.
_OPERAND_TYPE = "decimal(28,2)"


def decimal_ratio(
    numerator: ColumnLike, denominator: ColumnLike, places: int, *, times: int = 1
) -> Column:
    """Return ``times * numerator / denominator`` for counts or amounts, as a decimal rounded to ``places``."""
    # One extra digit is enough to round correctly after truncation.
    digits = places + 1
    truncated = F.call_function(
        "div",
        as_column(numerator).cast(_OPERAND_TYPE) * (times * 10**digits),
        F.nullifzero(denominator).cast(_OPERAND_TYPE),
    )
    return F.round(truncated * Decimal(1).scaleb(-digits), places)


def ratio(numerator: ColumnLike, denominator: ColumnLike, places: int) -> Column:
    """Return the rounded ratio as a double."""
    return decimal_ratio(numerator, denominator, places).cast("double")


def percent(numerator: ColumnLike, denominator: ColumnLike, places: int = 1) -> Column:
    """Return the rounded percentage ``100 * numerator / denominator`` as a double."""
    return decimal_ratio(numerator, denominator, places, times=100).cast("double")


def rounded_mean(value: ColumnLike, places: int) -> Column:
    """Aggregate non-null values into a rounded mean, or null if there are none."""
    return ratio(F.sum(value), F.count(value), places)
