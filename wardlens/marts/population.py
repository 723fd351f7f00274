"""Patient population marts: growth and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import percent
from wardlens.functions.dates import calendar_months_between, month_start
from wardlens.hospital import Source, open_hospital
from wardlens.operators.joins import null_safe_join
from wardlens.operators.series import running_total
from wardlens.sources.scratch import materialize
from wardlens.timelines import is_on_timeline


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Group patients into cohorts by first admission month and count how many were admitted in each month since."""
    # Aggregate to one row per patient and month, so each window partition is bounded by the number of months.
    active_months = (
        open_hospital(spark, source)
        .encounters.filter(is_on_timeline())
        .groupBy("patient_id", month_start("admit_date").alias("month"))
        .count()
    )
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("patient_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_patients"), F.sum("count").alias("encounters"))
        # The whole cohort is active in its first month, so the maximum equals the cohort size.
        .withColumn(
            "cohort_patients",
            F.max("active_patients").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention_pct", percent("active_patients", "cohort_patients"))
    )


def population_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payer's new and cumulative patients and population share for every month with any registration."""
    registrations = materialize(
        open_hospital(spark, source)
        .patients.filter(F.isnotnull("registration_date"))
        .groupBy(month_start("registration_date").alias("month"), "insurance_provider")
        .count()
    )
    calendar = (
        registrations.groupBy("month")
        .agg(F.sum("count").alias("count"))
        .select(
            F.struct(
                "month", running_total("count", "month").alias("population")
            ).alias("entry")
        )
        .agg(F.collect_list("entry"))
    )
    payers = (
        registrations.select("insurance_provider")
        .distinct()
        .withColumn("calendar", calendar.scalar())
    )
    payer_months = payers.select("insurance_provider", F.inline("calendar"))
    return (
        null_safe_join(
            payer_months, registrations, ["month", "insurance_provider"], "left"
        )
        .withColumn("new_patients", F.zeroifnull("count"))
        .withColumn(
            "total_patients",
            running_total("new_patients", "month", "insurance_provider"),
        )
        .withColumn("pct_of_population", percent("total_patients", "population"))
        .select(
            "month",
            "insurance_provider",
            "new_patients",
            "total_patients",
            "pct_of_population",
        )
    )
