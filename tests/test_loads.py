"""Tests for the load and export jobs: audits, output, and behavior on interruption or rerun."""

import pytest

from tests.support import (
    VALID_ROWS,
    assert_matches_sql,
    collect_multiset,
    build_csv_lines,
    build_delivery_rows,
    stop_at_call,
    collect_tuples,
    write_dataset,
)
from wardlens import schema
from wardlens.hospital import open_hospital
from wardlens.plans import duckdb_sql, warehouse
from wardlens.plans.delivery_loads import load_csv_strict, load_csv_with_quarantine
from wardlens.plans.export import export_csv_dataset
from wardlens.plans.warehouse import load_csv_dataset, rebuild_warehouse
from wardlens.quality.audits import InvalidDataset, validate_dataset
from wardlens.sources.releases import resolve_current_folder


def make_valid_delivery():
    return {
        table.name: build_csv_lines(table, VALID_ROWS[table.name])
        for table in schema.CORE_TABLES
    }


def make_delivery_with_lines(table_name, *extra_lines):
    files = make_valid_delivery()
    return files | {table_name: [*files[table_name], *extra_lines]}


@pytest.mark.parametrize(
    "job",
    [rebuild_warehouse, load_csv_strict, load_csv_with_quarantine, export_csv_dataset],
)
def test_audit_matches_reference_sql(result_of, extreme_dataset, job):
    audit = result_of(job, extreme_dataset)
    assert_matches_sql(
        audit, getattr(duckdb_sql, job.__name__.upper()), extreme_dataset
    )


def test_warehouse_round_trips_through_csv_export_and_strict_load(
    spark, small, tmp_path
):
    audit_df = rebuild_warehouse(spark, small, tmp_path / "first")
    assert_matches_sql(audit_df, duckdb_sql.REBUILD_WAREHOUSE, small)
    export_csv_dataset(spark, tmp_path / "first", tmp_path / "csv")
    counts_df = load_csv_dataset(spark, tmp_path / "csv", tmp_path / "second")
    assert collect_multiset(counts_df) == collect_multiset(
        audit_df.select("table_name", "loaded_rows")
    )
    original, reloaded = (
        open_hospital(spark, tmp_path / name) for name in ("first", "second")
    )
    assert all(
        collect_multiset(original.table(table))
        == collect_multiset(reloaded.table(table))
        for table in schema.CORE_TABLES
    )


def test_rebuild_is_atomic_and_rerun_records_rejection_reasons(
    spark, tmp_path, monkeypatch
):
    target = tmp_path / "warehouse"
    rebuild_warehouse(spark, write_dataset(tmp_path / "valid", **VALID_ROWS), target)
    invalid_rows = [
        (1, "5", "0", "0", "Pending"),
        (1, "5", "0", "0", "Pending"),
        (1, None),
        (7, "5", "0", "0", "Paid"),
    ]
    updated_source = write_dataset(
        tmp_path / "changed", **VALID_ROWS | {"billing": invalid_rows}
    )

    with stop_at_call(monkeypatch, warehouse, "write_table", 6):
        rebuild_warehouse(spark, updated_source, target)
    assert open_hospital(spark, target).billing.count() == 1

    assert ("billing", 4, 1, 3, 0) in collect_tuples(
        rebuild_warehouse(spark, updated_source, target)
    )
    rejected_df = spark.read.parquet(
        f"{resolve_current_folder(spark, target)}/rejected/billing.parquet"
    )
    assert collect_multiset(rejected_df.select("fault", "copies")) == collect_multiset(
        [("duplicate_key", 2), ("missing", 1), ("orphan", 1)]
    )


def test_csv_dataset_load_is_atomic(spark, tmp_path):
    def write_csv_files(files):
        for name, lines in files.items():
            (
                tmp_path / f"{name.replace('procedure_log', 'procedures')}.csv"
            ).write_text("\n".join(lines))

    write_csv_files(make_valid_delivery())
    assert {
        count
        for _, count in collect_tuples(
            load_csv_dataset(spark, tmp_path, tmp_path / "loaded")
        )
    } == {1}
    write_csv_files(
        make_delivery_with_lines("diagnoses", "2,99,X,No such encounter,False")
    )
    with pytest.raises(InvalidDataset, match="diagnoses.encounter_id"):
        load_csv_dataset(spark, tmp_path, tmp_path / "loaded")
    assert open_hospital(spark, tmp_path / "loaded").diagnoses.count() == 1


def test_file_rejection_cascades_to_dependent_tables(spark, tmp_path):
    # The invalid lines are synthetic.
    deliveries = {
        "clean": make_valid_delivery()
        | {"notes": ["not one of the tables", "x"], "billing": ["only a header"]},
        "bad root": make_delivery_with_lines(
            "departments", "2,B,Inpatient,1", "01,Again,Inpatient,1", "3,Cut"
        ),
        "bad leaf": make_delivery_with_lines("prescriptions", "2,2,Pill,Oral"),
        "no patients": {
            name: lines
            for name, lines in make_valid_delivery().items()
            if name != "patients"
        },
    }
    source = write_dataset(tmp_path / "in", csv_lines=build_delivery_rows(deliveries))
    audit_df = load_csv_strict(spark, source, tmp_path / "out")
    assert_matches_sql(audit_df, duckdb_sql.LOAD_CSV_STRICT, source)

    dependent_tables = [
        "encounters",
        "diagnoses",
        "procedure_log",
        "prescriptions",
        "billing",
    ]
    assert {
        (delivery, name): first_bad_line
        for delivery, name, _, first_bad_line, _ in collect_tuples(audit_df)
        if first_bad_line
    } == {
        ("bad root", "departments"): 4,
        **{("bad root", name): 2 for name in ["providers", *dependent_tables]},
        ("bad leaf", "prescriptions"): 3,
        **{("no patients", name): 2 for name in dependent_tables},
    }
    encounters_df = spark.read.parquet(
        f"{resolve_current_folder(spark, tmp_path / 'out')}/encounters.parquet"
    )
    assert collect_multiset(encounters_df.select("delivery")) == collect_multiset(
        [("clean",), ("bad leaf",)]
    )


def test_quarantine_records_first_failed_check_per_line(spark, tmp_path):
    # The invalid lines are synthetic.
    outcomes = {
        "": "malformed",
        '2,1,1,1,2024-01-01,2024-01-02,Ur"gent,Home': "malformed",
        'x,1,1,1,2024-01-01,2024-01-02,"",Home': "missing",
        "2,9,1,1,2024-01-01,2024-02-30,Urgent,Home": "ill_typed",
        "2,9,1,1,2024-01-03,2024-01-02,Urgent,Home": "row_rule",
        "1,9,1,1,2024-01-01,2024-01-02,Urgent,Home": "orphan",
        "2,1,1,1,2024-01-01,2024-01-02,Urgent,Home": "loaded",
        "002,1,1,1,2024-01-01,2024-01-02,Urgent,Home": "duplicate_key",
    }
    lines = build_delivery_rows(
        {
            "first": make_valid_delivery(),
            "second": {"encounters": ["header", *outcomes]},
        }
    )
    load_csv_with_quarantine(
        spark, write_dataset(tmp_path / "in", csv_lines=lines[::-1]), tmp_path / "out"
    )

    quarantine_df = spark.read.parquet(
        f"{resolve_current_folder(spark, tmp_path / 'out')}/quarantine/*"
    )
    assert collect_multiset(
        quarantine_df.select("delivery", "line_no", "line_text", "outcome")
    ) == collect_multiset(
        [
            ("second", line_no, *line)
            for line_no, line in enumerate(outcomes.items(), start=2)
            if line[1] != "loaded"
        ]
    )
    assert open_hospital(spark, tmp_path / "out").encounters.count() == 2
    validate_dataset(spark, tmp_path / "out", strict=True)
