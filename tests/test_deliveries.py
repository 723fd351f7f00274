"""Tests for parallel record splitting and ingestion of CSV files on disk. All records are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import VALID_ROWS, collect_multiset, build_csv_lines, collect_tuples
from wardlens import schema
from wardlens.hospital import open_hospital
from wardlens.plans.delivery_loads import load_csv_strict, ingest_deliveries
from wardlens.sources import csv_records
from wardlens.sources.csv_files import read_csv, read_raw_csv
from wardlens.sources.releases import resolve_current_folder
from wardlens.sources.scratch import materialize


def write_files(base_dir, files):
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())


def reference_split_records(text):
    records, record = [], ""
    for character in text.removeprefix("\ufeff"):
        if character == "\n" and record.count('"') % 2 == 0:
            records = [*records, record.removesuffix("\r")]
            record = ""
        else:
            record += character
    return [*records, record] if record else records


def test_parallel_record_splitting_matches_sequential_reader(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng, files = random.Random(5), {}
    for i, suffix in enumerate(["", "\n", "\r", "\r\n", '"', '"\n', '"\r', "\n\n"]):
        body = "".join(
            rng.choices('aé,\r\n"', [20, 2, 4, 3, 8, [0.2, 6][i % 2]], k=700)
        )
        files[f"file {i}+.csv"] = "\ufeff" * (i % 3 == 0) + body + suffix
    write_files(tmp_path, files)
    expected = [
        (str(tmp_path / name), record_no, len(reference_split_records(text)), record)
        for name, text in files.items()
        for record_no, record in enumerate(reference_split_records(text), start=1)
    ]
    assert collect_multiset(
        csv_records.read_records(spark, [str(tmp_path)])
    ) == collect_multiset(expected)


def test_multiline_csv_file_is_read_by_multiple_tasks(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    rows = [
        (i, 1, "X", "plain" if i % 700 else "two\r\n7,1,X,lines,True", True)
        for i in range(5000)
    ]
    records = (
        ",".join(f'"{value}"' for value in row)
        for row in [schema.DIAGNOSES.columns, *rows]
    )
    write_files(tmp_path, {"diagnoses.csv": "\r\n".join(records)})
    materialized_dfs = []
    monkeypatch.setattr(
        csv_records,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    assert collect_multiset(
        read_csv(spark, tmp_path / "diagnoses.csv", schema.DIAGNOSES.schema)
    ) == collect_multiset(rows)
    assert len(materialized_dfs[0].inputFiles()) > 5


def test_read_raw_csv_rejects_mismatched_headers(spark, tmp_path):
    write_files(tmp_path, {"one.csv": "a,b\n1,2\n", "two.csv": "b,a\n1,2\n"})
    with pytest.raises(ValueError, match="header"):
        read_raw_csv(spark, tmp_path)


def test_ingestion_reports_outcome_for_every_file_and_record(spark, tmp_path):
    files = {
        f"{table.name}.csv": "\n".join(build_csv_lines(table, VALID_ROWS[table.name]))
        for table in schema.CORE_TABLES
    }
    files["procedures.csv"] = files.pop("procedure_log.csv")
    files["diagnoses.csv/part-0.csv"] = files.pop("diagnoses.csv")
    files["diagnoses.csv/part-[1].csv"] = (
        'header\r\n2,1,X2,"a\r\nb",False\r\n1,1,X3,again,False\r\n\r\n'
    )
    files |= {
        "diagnoses.csv/part-2.csv": "",
        "diagnoses.csv/_SUCCESS": "",
        "notes.csv": "a\n1\n",
    }
    write_files(tmp_path / "in" / "north east", files)

    rows = ingest_deliveries(spark, tmp_path / "in", tmp_path / "out").collect()
    assert {row.file_path for row in rows} == files.keys()
    assert {
        tuple(row[1:])
        for row in rows
        if row.outcome != "loaded" or re.search(r"\[|proc", row.file_path)
    } == {
        ("procedures.csv", 2, "procedure_log", "1,1,Scan,2024-01-02", "loaded"),
        (
            "diagnoses.csv/part-[1].csv",
            2,
            "diagnoses",
            '2,1,X2,"a\r\nb",False',
            "loaded",
        ),
        (
            "diagnoses.csv/part-[1].csv",
            3,
            "diagnoses",
            "1,1,X3,again,False",
            "duplicate_key",
        ),
        ("diagnoses.csv/part-[1].csv", 4, "diagnoses", "", "malformed"),
        ("diagnoses.csv/part-2.csv", 0, "diagnoses", None, "no_records"),
        ("diagnoses.csv/_SUCCESS", 0, None, None, "unknown_file"),
        ("notes.csv", 0, None, None, "unknown_file"),
    }
    loaded_df = open_hospital(spark, tmp_path / "out").diagnoses
    assert collect_multiset(loaded_df) == collect_multiset(
        [*VALID_ROWS["diagnoses"], (2, 1, "X2", "a\r\nb", False)]
    )
    quarantine_df = spark.read.parquet(
        f"{resolve_current_folder(spark, tmp_path / 'out')}/quarantine/diagnoses"
    )
    source_locations = sorted(
        collect_tuples(quarantine_df.select("file_path", "record_no"))
    )
    assert source_locations == [
        ("diagnoses.csv/part-[1].csv", 3),
        ("diagnoses.csv/part-[1].csv", 4),
    ]
    rejected_df = load_csv_strict(spark, tmp_path / "out").filter(
        F.isnotnull("first_bad_line")
    )
    assert collect_tuples(rejected_df) == [("north east", "diagnoses", 4, 4, 0)]
