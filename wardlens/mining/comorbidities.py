"""Diagnosis co-occurrence by patient and by encounter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.operators.itemsets import frequent_itemsets, frequent_pairs
from wardlens.sources.scratch import materialize

# Minimum support. Rarer combinations are treated as noise and could identify individual patients.
MIN_OCCURRENCES = 5


def comorbidity_pairs(
    spark: SparkSession, source: Source, *, min_patients: int = MIN_OCCURRENCES
) -> DataFrame:
    """Return code pairs that co-occur in patients across all their encounters. A ``lift`` of 1 means independence."""
    hospital = open_hospital(spark, source)
    baskets, patient_count = _build_code_baskets(
        _filter_coded_diagnoses(hospital).join(hospital.encounters, "encounter_id"),
        "patient_id",
    )
    pairs = frequent_pairs(baskets, min_patients).toDF(
        "code_a", "code_b", "patients_both", "patients_a", "patients_b"
    )
    support_product = F.col("patients_a").cast("double") * F.col("patients_b")
    return pairs.withColumn(
        "lift", F.col("patients_both") * float(patient_count) / support_product
    )


def frequent_diagnosis_sets(
    spark: SparkSession,
    source: Source,
    *,
    one_in: int = 1000,
    min_encounters: int = MIN_OCCURRENCES
) -> DataFrame:
    """Return all itemsets of two or more codes with a support of at least ``1 / one_in`` of coded encounters."""
    baskets, encounter_count = _build_code_baskets(
        _filter_coded_diagnoses(open_hospital(spark, source)), "encounter_id"
    )
    min_support = max(min_encounters, -(-encounter_count // one_in))
    return frequent_itemsets(baskets, min_support).select(
        F.array_join("itemset", "|").alias("codes"),
        F.size("itemset").cast("long").alias("set_size"),
        F.col("baskets").alias("encounters"),
    )


def _filter_coded_diagnoses(hospital: Hospital) -> DataFrame:
    return hospital.diagnoses.filter(F.col("icd10_code") != "")


def _build_code_baskets(diagnoses: DataFrame, basket_col: str) -> tuple[DataFrame, int]:
    """Return the distinct codes per non-null ``basket_col`` as (basket, item) rows, and the number of baskets."""
    baskets = materialize(
        diagnoses.select(basket_col, "icd10_code")
        .toDF("basket", "item")
        .dropna()
        .distinct()
    )
    return baskets, baskets.select("basket").distinct().count()
