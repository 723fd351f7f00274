"""Pareto analysis of primary diagnoses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.hospital import Source, open_hospital
from wardlens.operators.ranking import with_pareto_shares


def diagnosis_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Return primary diagnoses by descending frequency, with percentage of total and cumulative percentage."""
    counts = primary_diagnosis_counts(open_hospital(spark, source).diagnoses)
    pareto_shares = with_pareto_shares(counts, "diagnosis_description", "encounters")
    return pareto_shares.orderBy(
        F.desc("encounters"), F.asc_nulls_last("diagnosis_description")
    )


def primary_diagnosis_counts(diagnoses: DataFrame) -> DataFrame:
    """Count deduplicated primary diagnoses per description. If an encounter has several, all are counted."""
    deduplicated = (
        diagnoses.filter("is_primary")
        .select("diagnosis_id", "diagnosis_description")
        .distinct()
    )
    return deduplicated.groupBy("diagnosis_description").agg(
        F.count("*").alias("encounters")
    )
