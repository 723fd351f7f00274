"""The encounter mart: one denormalized row per encounter, partitioned by admit month."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import length_of_stay, month_start
from wardlens.functions.money import to_money
from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.operators.distinct import count_distinct_rows
from wardlens.schema import (
    COUNT,
    DATE,
    ENCOUNTERS,
    ID,
    MONEY_TOTAL,
    TEXT,
    Table,
    struct,
)
from wardlens.sources.folders import Location, join_path, list_names
from wardlens.sources.parquet import read_folders
from wardlens.sources.releases import publish, require_current_release
from wardlens.sources.scratch import materialize, resolve_output_folder

MART = struct(
    encounter_id=ID,
    admit_month=DATE,
    department_name=TEXT,
    insurance_provider=TEXT,
    los_days=COUNT,
    primary_code=TEXT,
    diagnosis_count=COUNT,
    procedure_count=COUNT,
    prescription_count=COUNT,
    claim_count=COUNT,
    total_billed=MONEY_TOTAL,
    total_collected=MONEY_TOTAL,
)

_UNDATED = "undated"


def encounter_mart(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Publish the mart and return a DataFrame that reads the published output.

    If ``months`` is given, only those partitions of an existing mart are rebuilt. The new release
    references all other partitions in place, without reading or copying them. If a corrected admit
    date moves an encounter to another partition, include both the old and the new month.
    """
    hospital = open_hospital(spark, source)
    target = resolve_output_folder(spark, target, "encounter_mart")
    partitions = {}
    if months is not None:
        existing_partitions = require_current_release(spark, target).notes["folders"]
        partitions = {
            name: existing_partitions[name]
            for name in existing_partitions.keys() - map(_partition_dir_name, months)
        }
        hospital = _filter_by_admit_month(hospital, months)
    mart = build_encounter_mart(hospital).hint("rebalance", "admit_month")
    mart = mart.withColumn(
        "month", F.coalesce(F.col("admit_month").cast(TEXT), F.lit(_UNDATED))
    )
    with publish(spark, target, folders=partitions) as release:
        mart.write.partitionBy("month").parquet(release.folder)
        partitions.update(
            (name, release.name)
            for name in list_names(spark, release.folder)
            if name.startswith("month=")
        )
    return read_encounter_mart(spark, target)


def read_encounter_mart(
    spark: SparkSession, target: Location, months: Collection[date | None] | None = None
) -> DataFrame:
    """Read the published mart, optionally limited to ``months``. A ``None`` entry selects undated admissions."""
    partitions = require_current_release(spark, target).notes["folders"]
    selected = (
        partitions
        if months is None
        else partitions.keys() & set(map(_partition_dir_name, months))
    )
    return read_folders(
        spark, [join_path(target, partitions[name], name) for name in selected], MART
    )


def build_encounter_mart(hospital: Hospital) -> DataFrame:
    """Build the mart DataFrame. Child tables are pre-aggregated to one row per encounter to avoid join fan-out."""
    primary_diagnosis_id = F.when(F.col("is_primary"), F.col("diagnosis_id"))
    diagnoses = count_distinct_rows(
        hospital.diagnoses.drop("diagnosis_description"),
        "encounter_id",
        "diagnosis_count",
        primary_code=F.min_by("icd10_code", primary_diagnosis_id),
    )
    # Months and lengths of stay compress better in a shuffle than dates, and department ids better than names.
    return (
        hospital.encounters.withColumns(
            {"admit_month": month_start("admit_date"), "los_days": length_of_stay()}
        )
        .join(hospital.payers, "patient_id", "left")
        .join(diagnoses, "encounter_id", "left")
        .join(
            _count_distinct(hospital.procedure_log, "procedure_id", "procedure_count"),
            "encounter_id",
            "left",
        )
        .join(
            _count_distinct(
                hospital.prescriptions, "prescription_id", "prescription_count"
            ),
            "encounter_id",
            "left",
        )
        .join(hospital.claim_totals, "encounter_id", "left")
        .join(hospital.department_names, "department_id", "left")
        .withColumns(
            {
                "claim_count": F.col("claims"),
                "total_billed": to_money("total_billed"),
                "total_collected": to_money("total_collected"),
            }
        )
        .select(*MART.names)
        .fillna(
            0,
            ["diagnosis_count", "procedure_count", "prescription_count", "claim_count"],
        )
    )


def _count_distinct(rows: DataFrame, key: str, name: str) -> DataFrame:
    return count_distinct_rows(
        rows.select("encounter_id", key).filter(F.isnotnull(key)), "encounter_id", name
    )


def _filter_by_admit_month(hospital: Hospital, months: Collection[date]) -> Hospital:
    """Filter encounters and their child tables to the given admit months."""
    month_starts = [month.replace(day=1) for month in months]
    encounters = materialize(
        hospital.encounters.filter(month_start("admit_date").isin(month_starts))
    )

    def filter_table(table: Table) -> DataFrame:
        if ENCOUNTERS in table.parents:
            return hospital.table(table).join(encounters, "encounter_id", "left_semi")
        return encounters if table is ENCOUNTERS else hospital.table(table)

    return Hospital(filter_table)


def _partition_dir_name(month: date | None) -> str:
    return f"month={month.replace(day=1) if month else _UNDATED}"
