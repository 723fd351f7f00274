"""Entity resolution: identify patient records that belong to the same person."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.hospital import Source, open_hospital
from wardlens.operators.graphs import connected_components
from wardlens.operators.joins import null_safe_join, with_group_minimum

# Sentinel value entered at registration when the birth date is unknown.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)

_MATCHING_COLUMNS = (
    ("first_name", "last_name"),
    ("first_name", "city"),
    ("last_name", "city"),
)


def duplicate_patient_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's ``person_id`` (the lowest patient ID in its duplicate group) and ``group_size``.

    Two records match if they share a known birth date and at least two of first name, last name and
    city, ignoring case and surrounding spaces. Each connected component of matches is one person.
    """
    patients = open_hospital(spark, source).patients
    duplicates = connected_components(_build_match_edges(patients)).toDF(
        "patient_id", "person_id"
    )
    id_mapping = patients.join(duplicates, "patient_id", "left").select(
        "patient_id", F.coalesce("person_id", "patient_id").alias("person_id")
    )
    with_counts = null_safe_join(
        id_mapping, duplicates.groupBy("person_id").count(), ["person_id"], "left"
    )
    return with_counts.select(
        "patient_id", "person_id", (F.zeroifnull("count") + 1).alias("group_size")
    )


def _build_match_edges(patients: DataFrame) -> DataFrame:
    """Link each record to the lowest patient ID with the same match key, which avoids generating all pairs."""
    match_keys = F.array(
        *(
            F.struct(
                F.lit(rule_id).alias("kind"),
                _normalize_name(col_a).alias("one"),
                _normalize_name(col_b).alias("other"),
            )
            for rule_id, (col_a, col_b) in enumerate(_MATCHING_COLUMNS)
        )
    )
    keyed_patients = (
        patients.filter(F.col("birth_date") != UNKNOWN_BIRTH_DATE)
        .select(F.col("patient_id").alias("src"), "birth_date", F.inline(match_keys))
        .dropna()
    )
    return with_group_minimum(
        keyed_patients, ["birth_date", "kind", "one", "other"], "src", "dst"
    ).select("src", "dst")


def _normalize_name(name: str) -> Column:
    return F.nullif(F.lower(F.trim(name)), F.lit(""))
