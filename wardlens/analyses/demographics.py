"""Patient demographics by gender, age, payer and location."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import percent
from wardlens.functions.columns import bucketize
from wardlens.functions.dates import age_years
from wardlens.hospital import PERIOD_END, Source, open_hospital
from wardlens.operators.ranking import with_pct_of_total

# Exclusive upper bounds for all but the last age band, and the published labels (padded for alignment).
AGE_BOUNDS = (18, 35, 50, 65)
AGE_LABELS = (
    "0-17  (Pediatric)",
    "18-34 (Young adult)",
    "35-49 (Adult)",
    "50-64 (Older adult)",
    "65+   (Senior)",
)


def gender_split(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the patient count and gender split. Other genders count only toward the total."""
    counts = open_hospital(spark, source).patients.agg(
        F.count("*").alias("total_patients"),
        F.count_if(F.col("gender") == "F").alias("female"),
        F.count_if(F.col("gender") == "M").alias("male"),
    )
    return counts.withColumn("pct_female", percent("female", "total_patients"))


def age_distribution(
    spark: SparkSession, source: Source, *, as_of: date = PERIOD_END
) -> DataFrame:
    """Count patients per age band, using completed calendar years on ``as_of``. Null birth dates get a null band."""
    return count_by_age_band(
        open_hospital(spark, source).patients,
        age_years("birth_date", as_of),
        AGE_LABELS,
    )


def count_by_age_band(
    patients: DataFrame, age_expr: Column, labels: Sequence[str]
) -> DataFrame:
    """Count patients per age band using the given age expression. Empty bands are omitted."""
    counts = patients.groupBy(
        bucketize(age_expr, AGE_BOUNDS, labels).alias("age_band")
    ).agg(F.count("*").alias("patients"))
    return with_pct_of_total(counts, "patients", "pct_of_total", few=True).orderBy(
        F.asc_nulls_last("age_band")
    )


def insurance_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payer's patient count and percentage of the total, largest first."""
    counts = (
        open_hospital(spark, source)
        .patients.groupBy("insurance_provider")
        .agg(F.count("*").alias("patients"))
    )
    shares = with_pct_of_total(counts, "patients", "pct_of_total")
    return shares.orderBy(F.desc("patients"), F.asc_nulls_last("insurance_provider"))


def top_locations(spark: SparkSession, source: Source, *, n: int = 10) -> DataFrame:
    """Return the top ``n`` locations by patient count. Same-named cities in different states are counted separately."""
    counts = (
        open_hospital(spark, source)
        .patients.groupBy("state", "city")
        .agg(F.count("*").alias("patients"))
    )
    return counts.orderBy(
        F.desc("patients"), F.asc_nulls_last("state"), F.asc_nulls_last("city")
    ).limit(n)
