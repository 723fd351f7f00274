"""Ward operations marts: department scorecards, bed census, long stays and case-mix-adjusted length of stay."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import percent, rounded_mean
from wardlens.functions.dates import explode_date_range, length_of_stay, month_start
from wardlens.functions.money import to_money, money_sum
from wardlens.hospital import PERIOD_END, PERIOD_START, Source, open_hospital
from wardlens.operators.joins import null_safe_join
from wardlens.operators.percentiles import interpolated_percentile, compute_percentiles
from wardlens.operators.series import running_total
from wardlens.sources.scratch import materialize
from wardlens.timelines import is_readmitted


def department_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate volume, readmission, length-of-stay and billing metrics by known department and admission month."""
    hospital = open_hospital(spark, source)
    return (
        hospital.next_admissions.filter(F.isnotnull("admit_date"))
        .join(hospital.claim_totals, "encounter_id", "left")
        .groupBy("department_id", month_start("admit_date").alias("month"))
        .agg(
            F.count("*").alias("admissions"),
            F.count_distinct("patient_id").alias("patients"),
            F.count_if(is_readmitted()).alias("readmissions_30d"),
            rounded_mean(length_of_stay(), 2).alias("avg_los_days"),
            money_sum("total_billed").alias("total_billed"),
            percent(money_sum("total_collected"), money_sum("total_billed")).alias(
                "collection_rate_pct"
            ),
        )
        .join(hospital.departments.select("department_id"), "department_id")
    )


def daily_bed_census(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END
) -> DataFrame:
    """Return admissions, discharges and midnight bed occupancy for every department and day in the period.

    Each stay produces one admission event and at most one discharge event regardless of its length,
    and occupancy is their running total. Stays with a discharge date before the admit date are excluded.
    """
    hospital = open_hospital(spark, source)

    def build_bed_event(date_col: str, bed_delta: int) -> Column:
        return F.struct(F.col(date_col).alias("day"), F.lit(bed_delta).alias("beds"))

    in_period = F.col("day") >= first_day
    daily_changes = (
        hospital.encounters.filter(
            F.coalesce("discharge_date", "admit_date") >= F.col("admit_date")
        )
        .select(
            "department_id",
            F.inline(
                F.array(
                    build_bed_event("admit_date", 1),
                    build_bed_event("discharge_date", -1),
                )
            ),
        )
        .filter(F.col("day") <= last_day)
        # Events before the period contribute only to the opening occupancy.
        .groupBy(
            "department_id", F.greatest("day", F.lit(first_day)).alias("census_date")
        )
        .agg(
            F.count_if(in_period & (F.col("beds") > 0)).alias("admitted"),
            F.count_if(in_period & (F.col("beds") < 0)).alias("discharged"),
            F.sum("beds").alias("occupied"),
        )
    )
    return (
        hospital.departments.select(
            "department_id",
            explode_date_range(first_day, last_day).alias("census_date"),
        )
        .join(daily_changes, ["department_id", "census_date"], "left")
        .fillna(0)
        .withColumn(
            "occupied", running_total("occupied", "census_date", "department_id")
        )
    )


def long_stay_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Return stays longer than the 90th percentile for their department name, with their charges."""
    hospital = open_hospital(spark, source)
    p90 = interpolated_percentile(0.9).alias("p90_los")
    p90_by_name = compute_percentiles(
        hospital.department_stays,
        ["department_name"],
        "los_days",
        p90,
        weight="encounters",
    )
    thresholds = materialize(
        null_safe_join(hospital.department_names, p90_by_name, ["department_name"])
    )
    excess_days = length_of_stay() - F.col("p90_los")
    return (
        hospital.encounters.join(thresholds, "department_id")
        .filter(excess_days > 0)
        .join(hospital.claim_totals, "encounter_id", "left")
        .select(
            "encounter_id",
            "department_name",
            length_of_stay().alias("los_days"),
            F.col("p90_los").cast("double"),
            excess_days.cast("double").alias("excess_days"),
            to_money("total_billed").alias("total_billed"),
        )
    )


def provider_case_mix_los(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each provider's observed and expected bed days, adjusted for primary code and admission type.

    A ``los_index`` above 1 means longer stays than the hospital average for the same case mix.
    """
    hospital = open_hospital(spark, source)
    case_mix_keys = ["primary_code", "admission_type"]
    caseloads = materialize(
        hospital.encounters.filter(length_of_stay() >= 0)
        .join(hospital.primary_codes, "encounter_id", "left")
        .groupBy("provider_id", *case_mix_keys)
        .agg(F.count("*").alias("encounters"), F.sum(length_of_stay()).alias("days"))
    )
    baselines = materialize(
        caseloads.groupBy(*case_mix_keys).agg(
            (F.sum("days") / F.sum("encounters")).alias("usual_days")
        )
    )
    return (
        null_safe_join(caseloads, baselines, case_mix_keys)
        .groupBy("provider_id")
        .agg(
            F.sum("encounters").alias("encounters"),
            F.sum("days").alias("observed_days"),
            F.sum(F.col("encounters") * F.col("usual_days")).alias("expected_days"),
        )
        .join(hospital.providers.select("provider_id"), "provider_id")
        .withColumn("los_index", F.try_divide("observed_days", "expected_days"))
    )
