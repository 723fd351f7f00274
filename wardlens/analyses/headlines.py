"""The twelve headline reports: condensed, relabelled versions of the analyses for a management summary.

Two are calculated differently from the standard reports: age uses a 365.25-day year, and the 90th percentile
length of stay is an observed value rather than an interpolated one.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.analyses.demographics import (
    count_by_age_band,
    gender_split,
    insurance_mix,
)
from wardlens.analyses.diagnoses import primary_diagnosis_counts
from wardlens.analyses.providers import provider_leaderboard
from wardlens.analyses.readmissions import readmission_by_department, readmission_rate
from wardlens.analyses.revenue import (
    financial_summary,
    revenue_by_department,
    revenue_by_payer,
)
from wardlens.analyses.stays import los_by_department, compute_stay_distribution
from wardlens.functions.dates import approx_age_years
from wardlens.functions.money import round_to_whole_units
from wardlens.hospital import PERIOD_END, Source, open_hospital
from wardlens.operators.percentiles import lower
from wardlens.operators.ranking import with_pct_of_total

# Published labels for the headline age bands.
HEADLINE_AGE_LABELS = (
    "0-17  Pediatric",
    "18-34 Young adult",
    "35-49 Adult",
    "50-64 Older adult",
    "65+   Senior",
)


def headline_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Return the patient count and gender split."""
    return gender_split(spark, source).withColumnRenamed("total_patients", "total")


def headline_age(
    spark: SparkSession, source: Source, *, as_of: date = PERIOD_END
) -> DataFrame:
    """Count patients per age band, using a 365.25-day year."""
    patients = open_hospital(spark, source).patients
    band_counts = count_by_age_band(
        patients, approx_age_years("birth_date", as_of), HEADLINE_AGE_LABELS
    )
    return band_counts.withColumnRenamed("pct_of_total", "pct")


def headline_insurance(spark: SparkSession, source: Source) -> DataFrame:
    """Count patients per payer."""
    return insurance_mix(spark, source).withColumnsRenamed(
        {"insurance_provider": "payer", "pct_of_total": "pct"}
    )


def headline_los(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average length of stay per department."""
    return (
        los_by_department(spark, source)
        .drop("max_los_days")
        .withColumnRenamed("department_name", "department")
    )


def headline_readmission(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hospital-wide 30-day readmission rate."""
    return readmission_rate(spark, source).withColumnRenamed(
        "readmission_rate_pct", "rate_pct"
    )


def headline_readmission_by_department(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return the 30-day readmission rate per department."""
    rates = readmission_by_department(spark, source).drop("readmissions_30d")
    return rates.withColumnsRenamed(
        {"department_name": "department", "readmission_rate_pct": "rate_pct"}
    )


def headline_top_providers(
    spark: SparkSession, source: Source, *, n: int = 5
) -> DataFrame:
    """Return the top ``n`` providers by encounter count."""
    top_providers = provider_leaderboard(spark, source, n=n)
    return top_providers.select(
        F.col("provider_name").alias("provider"), "specialty", "encounters"
    )


def headline_financials(spark: SparkSession, source: Source) -> DataFrame:
    """Return billed, collected and outstanding totals, identical to ``financial_summary``."""
    return financial_summary(spark, source)


def headline_payer_collections(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payer's billed amount, rounded to whole currency units, and collection rate."""
    return revenue_by_payer(spark, source).select(
        F.col("insurance_provider").alias("payer"),
        "claims",
        round_to_whole_units("total_billed").alias("total_billed"),
        "collection_rate_pct",
    )


def headline_top_departments(
    spark: SparkSession, source: Source, *, n: int = 5
) -> DataFrame:
    """Return the top ``n`` departments by billed amount, ranked after rounding to whole currency units."""
    department_revenue = revenue_by_department(spark, source).select(
        F.col("department_name").alias("department"),
        "encounters",
        round_to_whole_units("total_billed").alias("total_billed"),
    )
    return department_revenue.orderBy(
        F.desc("total_billed"), F.asc_nulls_last("department")
    ).limit(n)


def headline_top_diagnoses(
    spark: SparkSession, source: Source, *, n: int = 8
) -> DataFrame:
    """Return the ``n`` most common primary diagnoses with their percentage of all primary diagnoses."""
    counts = primary_diagnosis_counts(open_hospital(spark, source).diagnoses)
    return (
        with_pct_of_total(counts, "encounters", "pct_of_primary")
        .withColumnRenamed("diagnosis_description", "diagnosis")
        .orderBy(F.desc("encounters"), F.asc_nulls_last("diagnosis"))
        .limit(n)
    )


def headline_los_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the median and lower (non-interpolated) 90th percentile length of stay per department."""
    distribution = compute_stay_distribution(
        open_hospital(spark, source), p90=lower(0.9)
    )
    return distribution.withColumnRenamed("department_name", "department")
