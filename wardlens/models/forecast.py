"""Forecast daily admissions per department."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import explode_date_range
from wardlens.hospital import Source, open_hospital
from wardlens.sources.scratch import materialize

WEEKS_PER_YEAR = 52
# The hospital-wide level uses a short lookback window. Admissions per department and weekday are
# sparse, so their share of that level is estimated over a much longer one.
LEVEL_WEEKS = 3
SHARE_WEEKS = 26
# A larger change in last year's volume indicates an opening, a closure or the start of the data, not seasonality.
MAX_SEASONAL_FACTOR = 1.5


def admissions_forecast(
    spark: SparkSession,
    source: Source,
    *,
    learn_through: date = date(2024, 12, 3),
    weeks: int = 4
) -> DataFrame:
    """Return each department's daily ``forecast`` and actual admissions for the ``weeks`` after ``learn_through``.

    The forecast is the product of the hospital's recent weekly level, a seasonal factor from the same
    period last year, and the share of admissions for that department and weekday.
    """
    if not 1 <= weeks <= WEEKS_PER_YEAR:
        raise ValueError("a forecast reaches from one week to one year ahead")
    hospital = open_hospital(spark, source)
    departments = hospital.departments.select("department_id")
    daily_admissions = materialize(
        hospital.encounters.groupBy(
            "department_id", F.col("admit_date").alias("forecast_date")
        )
        .agg(F.count("*").alias("admissions"))
        .join(departments, "department_id")
    )
    week = _week_number(learn_through)
    weekday = F.dayofweek("forecast_date").alias("weekday")

    history = daily_admissions.filter(week.between(1 - WEEKS_PER_YEAR - LEVEL_WEEKS, 0))
    weekly_totals = Counter(
        dict(history.groupBy(week).agg(F.sum("admissions")).collect())
    )
    share = F.try_divide(
        F.sum("admissions"),
        F.lit(sum(weekly_totals[-lag] for lag in range(SHARE_WEEKS))),
    )
    shares = (
        history.filter(week > -SHARE_WEEKS)
        .groupBy("department_id", weekday)
        .agg(share.alias("share"))
    )
    level = F.element_at(
        F.lit(
            [
                _forecast_weekly_level(weekly_totals, weeks_ahead)
                for weeks_ahead in range(1, weeks + 1)
            ]
        ),
        week,
    )

    horizon = explode_date_range(
        learn_through + timedelta(days=1), learn_through + timedelta(weeks=weeks)
    )
    return (
        departments.withColumn("forecast_date", horizon)
        .select("*", weekday)
        .join(daily_admissions, ["department_id", "forecast_date"], "left")
        .join(shares, ["department_id", "weekday"], "left")
        .select(
            "department_id",
            "forecast_date",
            "admissions",
            (level * F.col("share")).alias("forecast"),
        )
        .fillna(0)
    )


def _week_number(learn_through: date) -> Column:
    """Return the relative week number: week 0 ends on ``learn_through`` and week 1 is the first forecast week."""
    return F.ceil(F.datediff("forecast_date", F.lit(learn_through)) / 7).cast("int")


def _forecast_weekly_level(weekly_totals: Counter, weeks_ahead: int) -> float:
    def trailing_mean(end_week: int) -> float:
        return (
            sum(weekly_totals[end_week - lag] for lag in range(LEVEL_WEEKS))
            / LEVEL_WEEKS
        )

    prior_year_level = trailing_mean(-WEEKS_PER_YEAR)
    factor = (
        weekly_totals[weeks_ahead - WEEKS_PER_YEAR] / prior_year_level
        if prior_year_level
        else 1.0
    )
    return trailing_mean(0) * (
        factor if 1 / MAX_SEASONAL_FACTOR <= factor <= MAX_SEASONAL_FACTOR else 1.0
    )
