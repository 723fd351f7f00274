"""Readmission marts: rates by diagnosis, flows between departments, care episodes and time to readmission."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.analyses.readmissions import (
    MIN_DISCHARGES,
    readmission_count_aggs,
    with_readmission_rate,
)
from wardlens.functions.arithmetic import percent, rounded_mean
from wardlens.functions.dates import days_between
from wardlens.functions.money import money_sum
from wardlens.hospital import PERIOD_END, Hospital, Source, open_hospital
from wardlens.timelines import (
    READMISSION_DAYS,
    gap_days,
    is_readmitted,
    build_timelines,
    with_next_admission,
)


def readmission_by_diagnosis(
    spark: SparkSession, source: Source, *, min_discharges: int = MIN_DISCHARGES
) -> DataFrame:
    """Return the readmission rate and the total billed for readmissions per primary code."""
    hospital = open_hospital(spark, source)
    enriched = _with_charges(hospital).join(
        hospital.primary_codes, "encounter_id", "left"
    )
    readmission_billed = money_sum(F.when(is_readmitted(), F.col("next_billed"))).alias(
        "return_billed"
    )
    counts = (
        with_next_admission(
            enriched, stored=hospital.encounters, next_billed="total_billed"
        )
        .groupBy("primary_code")
        .agg(*readmission_count_aggs(READMISSION_DAYS), readmission_billed)
        .filter(F.col("index_discharges") >= min_discharges)
    )
    return with_readmission_rate(counts).select(
        "primary_code",
        "index_discharges",
        "readmissions_30d",
        "readmission_rate_pct",
        "return_billed",
    )


def readmission_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate readmissions by discharging and readmitting department. Department IDs are not validated."""
    return (
        build_timelines(
            open_hospital(spark, source).encounters, to_department_id="department_id"
        )
        .rows.filter(is_readmitted())
        .groupBy(F.col("department_id").alias("from_department_id"), "to_department_id")
        .agg(
            F.count("*").alias("readmissions"),
            F.count_if(gap_days() < 0).alias("overlapping"),
            rounded_mean(gap_days(), 2).alias("avg_gap_days"),
        )
        .withColumn(
            "from_total",
            F.sum("readmissions").over(Window.partitionBy("from_department_id")),
        )
        .withColumn("pct_of_department", percent("readmissions", "from_total"))
        .drop("from_total")
    )


def care_episodes(
    spark: SparkSession, source: Source, *, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return the date range and charges of each episode: an initial stay plus zero or more consecutive readmissions."""
    hospital = open_hospital(spark, source)
    episodes = (
        build_timelines(_with_charges(hospital), stored=hospital.encounters)
        .number_runs("episode_no", ends_run=~is_readmitted(days))
        .rows.groupBy("patient_id", "episode_no")
        .agg(
            F.min_by("encounter_id", F.struct("admit_date", "encounter_id")).alias(
                "first_encounter_id"
            ),
            F.min("admit_date").alias("start_date"),
            F.max("discharge_date").alias("end_date"),
            F.count("*").alias("encounters"),
            money_sum("total_billed").alias("total_billed"),
        )
    )
    return episodes.select(
        "first_encounter_id",
        "patient_id",
        "episode_no",
        "start_date",
        "end_date",
        "encounters",
        "total_billed",
    )


def time_to_readmission(
    spark: SparkSession, source: Source, *, as_of: date = PERIOD_END
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days from discharge to the next admission, per admission type.

    Discharges with no later admission are right-censored at ``as_of``, so that recent
    discharges are not treated as patients who were never readmitted.
    """
    days_after = F.greatest(
        F.lit(0),
        days_between("discharge_date", F.coalesce("next_admit_date", F.lit(as_of))),
    )
    durations = (
        build_timelines(open_hospital(spark, source).encounters)
        .rows.filter(F.isnotnull("discharge_date"))
        .groupBy("admission_type", days_after.alias("days_after"))
        .agg(F.count("*").alias("ended"), F.count("next_admit_date").alias("returned"))
    )
    window = Window.partitionBy("admission_type")
    return (
        durations.withColumn(
            "at_risk", F.sum("ended").over(window.orderBy(F.desc("days_after")))
        )
        .filter(F.col("returned") > 0)
        .select("admission_type", "days_after", "at_risk", "returned")
        .withColumn(
            "still_out",
            F.product(1 - F.col("returned") / F.col("at_risk")).over(
                window.orderBy("days_after")
            ),
        )
    )


def _with_charges(hospital: Hospital) -> DataFrame:
    return hospital.encounters.join(hospital.claim_totals, "encounter_id", "left")
