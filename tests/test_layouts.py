"""Tests that storage layouts preserve all rows and that lookups and joins take advantage of them."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    collect_multiset,
    count_scanned_files,
    get_final_plan,
)
from wardlens.analyses.readmissions import readmission_rate
from wardlens.hospital import open_hospital
from wardlens.plans import duckdb_sql
from wardlens.plans.layouts import (
    ACCESS_PATHS,
    lookup_encounters,
    write_lookup_layout,
    write_primary_diagnoses,
)
from wardlens.plans.stored_analyses import run_analyses_from_layout, run_stored_analyses
from wardlens.schema import DIAGNOSES, ENCOUNTERS
from wardlens.sources.bucketed import ENCOUNTERS_BY_STAFF, LookupLayout


@pytest.mark.parametrize(
    "job", [write_lookup_layout, write_primary_diagnoses, lookup_encounters]
)
def test_result_matches_reference_sql(result_of, extreme_dataset, job):
    result = result_of(job, extreme_dataset)
    assert_matches_sql(
        result, getattr(duckdb_sql, job.__name__.upper()), extreme_dataset
    )


@pytest.fixture(scope="module")
def layout(spark, small, tmp_path_factory):
    """Write the layout twice, then open it with an empty catalog to simulate a new session."""
    target = tmp_path_factory.mktemp("layout") / "with space"
    assert collect_multiset(
        write_lookup_layout(spark, small, target)
    ) == collect_multiset(write_lookup_layout(spark, small, target))
    assert len(list(target.glob("v*"))) == 1
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    return LookupLayout(spark, target)


def test_every_row_is_stored_unchanged(spark, small, layout):
    assert all(
        collect_multiset(layout.table(table))
        == collect_multiset(open_hospital(spark, small).table(table))
        for table in ACCESS_PATHS
    )


def test_patient_and_encounter_lookups_prune_buckets(spark, small, layout, configure):
    # A high file open cost puts each scanned file in its own partition.
    configure({"spark.sql.files.openCostInBytes": "1g"})
    hospital = open_hospital(spark, small)
    sample_row = hospital.encounters.dropna().first()
    encounters_df = layout.encounters_of_patient(sample_row.patient_id)
    diagnoses_df = layout.rows_of_encounter(DIAGNOSES, sample_row.encounter_id)
    assert collect_multiset(encounters_df) == collect_multiset(
        hospital.encounters.filter(F.col("patient_id") == sample_row.patient_id)
    )
    assert collect_multiset(diagnoses_df) == collect_multiset(
        hospital.diagnoses.filter(F.col("encounter_id") == sample_row.encounter_id)
    )
    assert 3 * encounters_df.rdd.getNumPartitions() < len(
        layout.table(ENCOUNTERS).inputFiles()
    )
    assert 3 * diagnoses_df.rdd.getNumPartitions() < len(
        layout.table(DIAGNOSES).inputFiles()
    )


def test_date_range_lookup_prunes_month_partitions(spark, small, layout):
    start_date = date(2024, 2, 15)
    end_date = date(2024, 3, 10)
    encounters_df = layout.encounters_admitted(start_date, end_date)
    assert collect_multiset(encounters_df) == collect_multiset(
        open_hospital(spark, small).encounters.filter(
            F.col("admit_date").between(start_date, end_date)
        )
    )
    assert "(2 paths)" in get_final_plan(encounters_df)


def test_tables_bucketed_by_encounter_join_without_a_shuffle(
    spark, small, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_lookup_layout(spark, small, tmp_path, encounters_by="encounter_id", buckets=2)
    layout = LookupLayout(spark, tmp_path)
    assert "Exchange" not in get_final_plan(
        layout.table(ENCOUNTERS).join(layout.table(DIAGNOSES), "encounter_id")
    )


def test_primary_diagnoses_read_prunes_partitions(spark, awkward, tmp_path):
    write_primary_diagnoses(spark, awkward, tmp_path)
    primary_df = write_primary_diagnoses(spark, awkward, tmp_path)
    assert "PartitionFilters: [isnotnull(is_primary" in get_final_plan(primary_df)
    assert collect_multiset(
        open_hospital(spark, tmp_path).diagnoses
    ) == collect_multiset(open_hospital(spark, awkward).diagnoses.distinct())


@pytest.mark.parametrize("column", ["provider_id", "department_id"])
def test_provider_and_department_lookups_prune_files(spark, small, layout, column):
    encounters_df = open_hospital(spark, small).encounters
    lookup_key = encounters_df.dropna().first()[column]
    matched_df = layout.encounters_with(column, [lookup_key, None, lookup_key])
    assert collect_multiset(matched_df) == collect_multiset(
        encounters_df.filter(F.col(column) == lookup_key)
    )
    assert (
        0
        < 2 * count_scanned_files(matched_df)
        < len(layout.table(ENCOUNTERS_BY_STAFF).inputFiles())
    )


def test_skewed_patient_is_repartitioned_despite_bucketing(spark, awkward, tmp_path):
    write_lookup_layout(spark, awkward, tmp_path)
    rate_df = readmission_rate(spark, LookupLayout(spark, tmp_path).hospital())
    assert re.search(
        r"Exchange hashpartitioning\(patient_id[^)]*_slice", get_final_plan(rate_df)
    )
    assert collect_multiset(rate_df) == collect_multiset(
        readmission_rate(spark, awkward)
    )


def test_analyses_reuse_existing_layout(spark, small, tmp_path, configure):
    layout_path = tmp_path / "store"
    reference_sql = duckdb_sql.RUN_ANALYSES_FROM_LAYOUT
    assert_matches_sql(
        run_analyses_from_layout(spark, small, layout_path, tmp_path / "out"),
        reference_sql,
        small,
    )
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    rerun_df = run_analyses_from_layout(
        spark, small, layout_path, tmp_path / "out", topics=["stays"]
    )
    assert (
        collect_multiset(rerun_df)
        == collect_multiset(run_stored_analyses(spark, layout_path, topics=["stays"]))
        and len(list(layout_path.glob("v*"))) == 1
    )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    hospital = LookupLayout(spark, layout_path).hospital()
    assert "Exchange" not in get_final_plan(hospital.billed_encounters)
    assert count_scanned_files(hospital.primary_codes) < count_scanned_files(
        hospital.diagnoses
    )
