"""Workload distribution across providers and departments.

Encounters are aggregated per provider or department before joining, so a hot key (a provider ID shared by a
whole duty team) is a single row in the join shuffle. Providers and departments with no encounters get a count of 0.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import ratio, rounded_mean
from wardlens.functions.columns import full_name
from wardlens.functions.dates import length_of_stay
from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.operators.ranking import with_pct_of_total, top_per_group, top_ranked


def provider_leaderboard(
    spark: SparkSession, source: Source, *, n: int = 15
) -> DataFrame:
    """Rank the top ``n`` providers by encounter count, with average length of stay. Groups by ID, not by name."""
    workloads = _compute_workloads(open_hospital(spark, source)).drop("department_id")
    return top_ranked(workloads, "encounters", "provider_id", n, "workload_rank")


def top_provider_per_department(spark: SparkSession, source: Source) -> DataFrame:
    """Return each home department's top provider by encounter count, including ties. Groups by name, not by ID."""
    hospital = open_hospital(spark, source)
    counts_by_name = (
        _compute_workloads(hospital)
        .join(hospital.department_names, "department_id")
        .groupBy("department_name", "provider_name")
        .agg(F.sum("encounters").alias("encounters"))
    )
    top_providers = top_per_group(
        counts_by_name, ["department_name"], "encounters", 1, "rank"
    ).drop("rank")
    return top_providers.orderBy(
        F.desc("encounters"),
        F.asc_nulls_last("department_name"),
        F.asc_nulls_last("provider_name"),
    )


def department_throughput(spark: SparkSession, source: Source) -> DataFrame:
    """Return each department's encounter count and percentage of the total across known departments."""
    hospital = open_hospital(spark, source)
    counts = (
        hospital.departments.join(
            hospital.encounters.groupBy("department_id").count(),
            "department_id",
            "left",
        )
        .groupBy("department_name", "department_type")
        .agg(F.zeroifnull(F.sum("count")).alias("encounters"))
    )
    return with_pct_of_total(
        counts, "encounters", "pct_of_all_encounters", few=True
    ).orderBy(
        F.desc("encounters"),
        F.asc_nulls_last("department_name"),
        F.asc_nulls_last("department_type"),
    )


def encounters_per_provider(spark: SparkSession, source: Source) -> DataFrame:
    """Return average encounters per provider by home department, regardless of where the encounters occurred."""
    hospital = open_hospital(spark, source)
    return (
        _compute_workloads(hospital)
        .join(hospital.department_names, "department_id")
        .groupBy("department_name")
        .agg(F.count("*").alias("providers"), F.sum("encounters").alias("encounters"))
        .withColumn("encounters_per_provider", ratio("encounters", "providers", 1))
        .orderBy(F.desc("encounters_per_provider"), F.asc_nulls_last("department_name"))
    )


def _compute_workloads(hospital: Hospital) -> DataFrame:
    """Return one row of workload metrics per provider. ``department_id`` is the provider's home department."""
    encounter_stats = hospital.encounters.groupBy("provider_id").agg(
        F.count("*").alias("encounters"),
        rounded_mean(length_of_stay(), 2).alias("avg_los_days"),
    )
    return hospital.providers.join(encounter_stats, "provider_id", "left").select(
        "provider_id",
        full_name().alias("provider_name"),
        "specialty",
        "department_id",
        F.zeroifnull("encounters").alias("encounters"),
        "avg_los_days",
    )
