"""Merge duplicate patient records to reveal readmissions that span multiple patient IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.hospital import Source, open_hospital
from wardlens.mining.duplicates import duplicate_patient_groups
from wardlens.operators.joins import null_safe_join
from wardlens.operators.ranking import get_latest_per_key
from wardlens.schema import ENCOUNTERS, PATIENTS
from wardlens.sources.folders import Location, join_path
from wardlens.sources.parquet import write_parquet, write_table
from wardlens.sources.releases import publish
from wardlens.sources.scratch import resolve_output_folder, staged
from wardlens.timelines import is_readmitted


def consolidate_patients(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish deduplicated patients with all their encounters, and return readmission counts before and after.

    The latest registration survives under the ``person_id``, with ties broken by the highest ``patient_id``.
    The release contains ``patients``, ``encounters`` and ``person_ids``, which maps each original ID to its person.
    """
    hospital = open_hospital(spark, source)
    with publish(
        spark, resolve_output_folder(spark, target, "consolidated")
    ) as release:
        id_mapping = write_parquet(
            duplicate_patient_groups(spark, hospital),
            join_path(release.folder, "person_ids"),
        )
        registrations = hospital.patients.join(id_mapping, "patient_id")
        with (
            staged(
                get_latest_per_key(
                    registrations, ["person_id"], ["registration_date", "patient_id"]
                )
            ) as survivors,
            staged(
                id_mapping.filter(F.col("patient_id") != F.col("person_id"))
            ) as changed_ids,
        ):
            write_table(
                survivors.withColumn("patient_id", F.col("person_id")),
                release.folder,
                PATIENTS,
            )
            write_table(
                _remap_patient_ids(hospital.encounters, changed_ids),
                release.folder,
                ENCOUNTERS,
            )
            counts_before = _remap_patient_ids(
                _count_stays(hospital.next_admissions), changed_ids
            ).groupBy("patient_id")
            counts_before = counts_before.agg(F.sum("readmissions")).toDF(
                "person_id", "readmissions_before"
            )
            counts_after = _count_stays(
                open_hospital(spark, release.folder).next_admissions
            )
            counts_after = counts_after.toDF(
                "person_id", "encounters", "readmissions_after"
            )
            count_cols = ["encounters", "readmissions_before", "readmissions_after"]
            report = (
                survivors.withColumnsRenamed(
                    {"patient_id": "surviving_id", "group_size": "records"}
                )
                .join(counts_before, "person_id", "left")
                .join(counts_after, "person_id", "left")
                .select(
                    "person_id",
                    "surviving_id",
                    "insurance_provider",
                    "records",
                    *count_cols,
                )
            )
            return write_parquet(
                report.fillna(0, count_cols), join_path(release.folder, "audit")
            )


def _remap_patient_ids(rows: DataFrame, id_mapping: DataFrame) -> DataFrame:
    joined = null_safe_join(rows, id_mapping, ["patient_id"], "left")
    return joined.withColumn(
        "patient_id", F.coalesce("person_id", "patient_id")
    ).select(rows.columns)


def _count_stays(next_admissions: DataFrame) -> DataFrame:
    readmissions = F.count_if(is_readmitted()).alias("readmissions")
    return next_admissions.groupBy("patient_id").agg(
        F.count("*").alias("encounters"), readmissions
    )
