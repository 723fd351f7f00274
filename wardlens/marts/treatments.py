"""Treatment marts: top medications by diagnosis and procedure timing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import percent, rounded_mean
from wardlens.functions.dates import days_between
from wardlens.hospital import Source, open_hospital
from wardlens.operators.joins import null_safe_join
from wardlens.operators.ranking import top_per_group


def top_medications_by_diagnosis(
    spark: SparkSession, source: Source, *, n: int = 3
) -> DataFrame:
    """Return the top ``n`` medications by encounter count for each primary code, including ties."""
    hospital = open_hospital(spark, source)
    coded_encounters = hospital.primary_codes.filter(F.isnotnull("primary_code"))
    prescriptions = (
        hospital.prescriptions.select("encounter_id", "medication_name")
        .dropna()
        .distinct()
    )
    counts = (
        null_safe_join(prescriptions, coded_encounters, ["encounter_id"])
        .groupBy("primary_code", "medication_name")
        .agg(F.count("*").alias("encounters"))
    )
    return (
        top_per_group(counts, ["primary_code"], "encounters", n, "medication_rank")
        .join(coded_encounters.groupBy("primary_code").count(), "primary_code")
        .withColumn("pct_of_encounters", percent("encounters", "count"))
        .drop("count")
    )


def procedure_timing(spark: SparkSession, source: Source) -> DataFrame:
    """Return in-stay, out-of-stay and undated counts and the mean wait from admission, per department and procedure."""
    hospital = open_hospital(spark, source)
    wait_days = days_between("admit_date", "procedure_date")
    within_stay = (wait_days >= 0) & (
        F.isnull("discharge_date")
        | (F.col("procedure_date") <= F.col("discharge_date"))
    )
    return (
        hospital.procedure_log.distinct()
        .join(hospital.encounters, "encounter_id")
        .groupBy("department_id", "procedure_name")
        .agg(
            F.count("*").alias("performed"),
            F.count_if(within_stay).alias("within_stay"),
            F.count_if(wait_days.isNotNull() & ~within_stay).alias("outside_stay"),
            F.count_if(wait_days.isNull()).alias("undated"),
            rounded_mean(F.when(within_stay, wait_days), 2).alias("avg_wait_days"),
        )
    )
