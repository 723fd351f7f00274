"""Admission volume and length of stay.

Counts include every encounter; averages and percentiles require non-null admission and discharge dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import ratio, rounded_mean
from wardlens.functions.dates import length_of_stay, month_start
from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.operators.percentiles import interpolated_percentile, compute_percentiles
from wardlens.operators.ranking import with_pct_of_total
from wardlens.operators.series import with_period_change


def monthly_admissions(spark: SparkSession, source: Source) -> DataFrame:
    """Count admissions per calendar month. Empty months are omitted, and null admission dates sort last."""
    return _count_admissions_by_month(open_hospital(spark, source).encounters).orderBy(
        F.asc_nulls_last("month")
    )


def admissions_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month's admission count with the most recent prior month that has admissions."""
    dated_encounters = open_hospital(spark, source).encounters.filter(
        F.isnotnull("admit_date")
    )
    return with_period_change(
        _count_admissions_by_month(dated_encounters),
        "month",
        "admissions",
        "prev_month",
    ).orderBy("month")


def los_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average and maximum length of stay per department name, longest average first."""
    los_days = F.col("los_days")
    encounter_count = F.col("encounters")
    return (
        open_hospital(spark, source)
        .department_stays.groupBy("department_name")
        .agg(
            F.sum(encounter_count).alias("encounters"),
            ratio(
                F.sum(los_days * encounter_count),
                F.sum(F.when(los_days.isNotNull(), encounter_count)),
                2,
            ).alias("avg_los_days"),
            F.max(los_days).alias("max_los_days"),
        )
        .orderBy(F.desc("avg_los_days"), F.asc_nulls_last("department_name"))
    )


def los_by_admission_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average length of stay per admission type, longest first."""
    return (
        open_hospital(spark, source)
        .encounters.groupBy("admission_type")
        .agg(
            F.count("*").alias("encounters"),
            rounded_mean(length_of_stay(), 2).alias("avg_los_days"),
        )
        .orderBy(F.desc("avg_los_days"), F.asc_nulls_last("admission_type"))
    )


def same_day_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return counts and percentages of same-day and overnight stays. ``stay_type`` is null if either date is null."""
    los_days = length_of_stay()
    stay_type = (
        F.when(los_days == 0, "Same-day")
        .when(los_days != 0, "Overnight+")
        .alias("stay_type")
    )
    counts = (
        open_hospital(spark, source)
        .encounters.groupBy(stay_type)
        .agg(F.count("*").alias("encounters"))
    )
    shares = with_pct_of_total(counts, "encounters", "pct", few=True)
    return shares.orderBy(F.desc("encounters"), F.asc_nulls_last("stay_type"))


def los_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact, interpolated median and 90th percentile length of stay per department name."""
    return compute_stay_distribution(
        open_hospital(spark, source), p90=interpolated_percentile(0.9).cast("double")
    )


def compute_stay_distribution(hospital: Hospital, p90: Column) -> DataFrame:
    """Compute the median length of stay and the given ``p90`` expression per department name, longest median first."""
    median = interpolated_percentile(0.5).cast("double")
    return (
        compute_percentiles(
            hospital.department_stays,
            ["department_name"],
            "los_days",
            median.alias("median_los"),
            p90.alias("p90_los"),
            weight="encounters",
        )
        .withColumnRenamed("row_count", "encounters")
        .orderBy(F.desc("median_los"), F.asc_nulls_last("department_name"))
    )


def _count_admissions_by_month(encounters: DataFrame) -> DataFrame:
    return encounters.groupBy(month_start("admit_date").alias("month")).agg(
        F.count("*").alias("admissions")
    )
