"""30-day readmissions, as defined in ``wardlens.timelines``.

Rate denominators include all encounters, even a patient's last visit, deaths and open stays.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import percent
from wardlens.hospital import Source, open_hospital
from wardlens.timelines import READMISSION_DAYS, is_readmitted

# Groups with fewer discharges are excluded because their rates are too noisy.
MIN_DISCHARGES = 50


def readmission_flags_all(
    spark: SparkSession, source: Source, *, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return every encounter with the patient's next admission and a flag for readmission within ``days``."""
    return open_hospital(spark, source).next_admissions.select(
        "encounter_id",
        "patient_id",
        "discharge_date",
        "next_admit_date",
        F.col("gap_days").alias("days_to_next_admit"),
        is_readmitted(days).alias("is_readmission_index"),
    )


def readmission_flags(
    spark: SparkSession, source: Source, *, days: int = READMISSION_DAYS, n: int = 20
) -> DataFrame:
    """Return the ``n`` encounters with the shortest gap to the next admission."""
    encounters_with_next_admit = readmission_flags_all(spark, source, days=days).filter(
        F.isnotnull("days_to_next_admit")
    )
    return encounters_with_next_admit.orderBy(
        "days_to_next_admit", "encounter_id"
    ).limit(n)


def readmission_rate(
    spark: SparkSession, source: Source, *, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return one row with the hospital-wide readmission rate."""
    return with_readmission_rate(
        open_hospital(spark, source).next_admissions.agg(*readmission_count_aggs(days))
    )


def readmission_by_department(
    spark: SparkSession,
    source: Source,
    *,
    days: int = READMISSION_DAYS,
    min_discharges: int = MIN_DISCHARGES,
) -> DataFrame:
    """Return the readmission rate by discharging department name, highest first."""
    hospital = open_hospital(spark, source)
    counts = (
        hospital.next_admissions.groupBy("department_id")
        .agg(*readmission_count_aggs(days))
        .join(hospital.department_names, "department_id")
        .groupBy("department_name")
        .agg(
            F.sum("index_discharges").alias("index_discharges"),
            F.sum("readmissions_30d").alias("readmissions_30d"),
        )
        .filter(F.col("index_discharges") >= min_discharges)
    )
    return with_readmission_rate(counts).orderBy(
        F.desc("readmission_rate_pct"), F.asc_nulls_last("department_name")
    )


def readmission_count_aggs(days: int) -> list[Column]:
    """Build the ``index_discharges`` and ``readmissions_30d`` aggregates for encounters with next-admission columns."""
    return [
        F.count("*").alias("index_discharges"),
        F.count_if(is_readmitted(days)).alias("readmissions_30d"),
    ]


def with_readmission_rate(counts: DataFrame) -> DataFrame:
    """Add ``readmission_rate_pct``, computed from ``readmissions_30d`` and ``index_discharges``."""
    return counts.withColumn(
        "readmission_rate_pct", percent("readmissions_30d", "index_discharges", 2)
    )
