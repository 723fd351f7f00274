"""Revenue reports: billed, collected and outstanding amounts.

Metrics are based on claim amounts rather than payment status, and revenue is attributed to the admission
month. Reports that join to encounters exclude claims with no matching encounter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import decimal_ratio, percent, rounded_mean
from wardlens.functions.dates import month_start
from wardlens.functions.money import (
    charged_amount,
    collected_amount,
    to_money,
    money_sum,
    outstanding_amount,
)
from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.operators.ranking import with_ntile, with_pct_of_total
from wardlens.operators.series import running_total


def financial_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with totals across all claims and the collection rate."""
    totals = open_hospital(spark, source).claims.agg(
        money_sum(charged_amount()).alias("total_billed"),
        money_sum(collected_amount()).alias("total_collected"),
    )
    return totals.withColumns(
        {
            "outstanding": to_money(F.col("total_billed") - F.col("total_collected")),
            "collection_rate_pct": percent("total_collected", "total_billed"),
        }
    )


def revenue_by_payer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the claim count, amounts and collection rate per payer, largest billed amount first."""
    hospital = open_hospital(spark, source)
    return (
        aggregate_patient_spend(hospital)
        .join(hospital.payers, "patient_id")
        .groupBy("insurance_provider")
        .agg(
            F.sum("claims").alias("claims"),
            money_sum("lifetime_billed").alias("total_billed"),
            money_sum("lifetime_collected").alias("total_collected"),
        )
        .withColumn("collection_rate_pct", percent("total_collected", "total_billed"))
        .orderBy(F.desc("total_billed"), F.asc_nulls_last("insurance_provider"))
    )


def revenue_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billed encounter count, total charges and average charge per encounter by department name."""
    hospital = open_hospital(spark, source)
    return (
        hospital.billed_encounters.groupBy("department_id")
        .agg(
            F.count("*").alias("encounters"),
            money_sum("total_billed").alias("total_billed"),
        )
        .join(hospital.department_names, "department_id")
        .groupBy("department_name")
        .agg(
            F.sum("encounters").alias("encounters"),
            money_sum("total_billed").alias("total_billed"),
        )
        .withColumn(
            "avg_charge_per_encounter",
            to_money(decimal_ratio("total_billed", "encounters", 2)),
        )
        .orderBy(F.desc("total_billed"), F.asc_nulls_last("department_name"))
    )


def outstanding_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outstanding balance and percentage of the total claim count per payment status."""
    balances = (
        open_hospital(spark, source)
        .claims.groupBy("payment_status")
        .agg(
            F.count("*").alias("claims"),
            money_sum(outstanding_amount()).alias("outstanding_balance"),
        )
    )
    shares = with_pct_of_total(balances, "claims", "pct_of_claims")
    return shares.orderBy(
        F.desc("outstanding_balance"), F.asc_nulls_last("payment_status")
    )


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Sum charges per admission month. Null admission dates sort last."""
    monthly_totals = _sum_billed_by_month(
        open_hospital(spark, source).billed_encounters, "billed_revenue"
    )
    return monthly_totals.orderBy(F.asc_nulls_last("month"))


def cumulative_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Sum charges per admission month and add a running total that never resets."""
    dated_encounters = open_hospital(spark, source).billed_encounters.filter(
        F.isnotnull("admit_date")
    )
    monthly_totals = _sum_billed_by_month(dated_encounters, "monthly_billed")
    return monthly_totals.withColumn(
        "cumulative_billed", to_money(running_total("monthly_billed", "month"))
    ).orderBy("month")


def spend_quartiles(
    spark: SparkSession, source: Source, *, buckets: int = 4
) -> DataFrame:
    """Split billed patients into equal-sized buckets by lifetime charges (1 is lowest) and summarize each bucket."""
    patient_spend = aggregate_patient_spend(open_hospital(spark, source)).select(
        "patient_id", "lifetime_billed", "encounters"
    )
    return (
        with_ntile(
            patient_spend, "lifetime_billed", "patient_id", buckets, "spend_quartile"
        )
        .groupBy("spend_quartile")
        .agg(
            F.count("*").alias("patients"),
            F.min("lifetime_billed").alias("min_billed"),
            to_money(decimal_ratio(F.sum("lifetime_billed"), F.count("*"), 2)).alias(
                "avg_billed"
            ),
            F.max("lifetime_billed").alias("max_billed"),
            rounded_mean("encounters", 1).alias("avg_encounters"),
        )
        .orderBy("spend_quartile")
    )


def aggregate_patient_spend(hospital: Hospital) -> DataFrame:
    """Aggregate billed encounters, claims and lifetime amounts per patient, including IDs missing from ``patients``."""
    return (
        hospital.billed_encounters.filter(F.isnotnull("patient_id"))
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("encounters"),
            F.sum("claims").alias("claims"),
            money_sum("total_billed").alias("lifetime_billed"),
            money_sum("total_collected").alias("lifetime_collected"),
        )
    )


def _sum_billed_by_month(billed_encounters: DataFrame, name: str) -> DataFrame:
    grouped_by_month = billed_encounters.groupBy(
        month_start("admit_date").alias("month")
    )
    return grouped_by_month.agg(money_sum("total_billed").alias(name))
