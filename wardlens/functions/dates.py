"""Date expressions that are independent of the current date and the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnLike


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("long")


def length_of_stay() -> Column:
    """Return an encounter's length of stay in nights, or null if either date is null."""
    return days_between("admit_date", "discharge_date")


def month_start(date_col: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def calendar_months_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the month boundaries crossed from ``start`` to ``end``."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast(
        "long"
    )


def explode_date_range(start: date, end: date) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the period ends on {end}, before it begins on {start}")
    return F.explode(F.sequence(F.lit(start), F.lit(end)))


def age_years(birth_date: ColumnLike, as_of: date) -> Column:
    """Return age in completed calendar years. A 29 February birthday falls on 1 March in non-leap years."""
    is_before_birthday = (
        F.month(birth_date) * 100 + F.dayofmonth(birth_date)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")


def approx_age_years(birth_date: ColumnLike, as_of: date | Column) -> Column:
    """Return age in completed 365.25-day years, which can lag the calendar age on a birthday."""
    return (F.datediff(F.lit(as_of), birth_date) / 365.25).cast("int")
