"""Tests for reading and writing CSV files, delivery lines, releases, scratch tables and change tables."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import (
    assert_matches_sql,
    collect_multiset,
    build_delivery_rows,
    count_scanned_files,
    create_df,
    collect_tuples,
)
from wardlens import schema
from wardlens.sources import change_table, deliveries, duckdb_sql
from wardlens.sources.catalog import create_tables
from wardlens.sources.change_table import ChangeTable
from wardlens.sources.csv_files import cast_to_schema, read_csv, read_raw_csv, write_csv
from wardlens.sources.parquet import read_table
from wardlens.sources.releases import (
    resolve_current_folder,
    get_current_release,
    iter_releases,
    publish,
    require_current_release,
    list_superseded_folders,
)
from wardlens.sources.scratch import materialize, get_shared_folder, staged


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # These edge-case strings are synthetic test data.
    texts = ["a\rb", "a\r\nb", "\n", " pad ", "\\", '\\"', '"', '""', "a,b"]
    texts += ["#x", "a\0b", "\ufeffx", "null", "é😀" * 9000]
    rows = [(i, -i, text, text, i % 2 == 0) for i, text in enumerate(texts)] + [
        (None,) * 5
    ]
    write_csv(create_df(spark, schema.DIAGNOSES, rows), tmp_path / "out")
    assert collect_multiset(
        read_csv(spark, tmp_path / "out", schema.DIAGNOSES.schema)
    ) == collect_multiset(rows)


def test_csv_output_format(spark, tmp_path):
    schema_ddl = "a date, b boolean, c decimal(12,2), d string, e string"
    df = create_df(spark, schema_ddl, [("0999-01-02", True, "0.5", "", 'x"')])
    write_csv(df.coalesce(1), tmp_path / "out")
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_text() == 'a,b,c,d,e\n0999-01-02,True,0.50,,"x"""\n'


def test_typed_csv_is_read_by_position_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "billing.csv").write_bytes(
        b'a,b,c,d,e\r\n1,12.5,0.0,3,"Paid, late"\r\n'
    )
    df = read_csv(spark, tmp_path / "billing.csv", schema.BILLING.schema)
    assert collect_tuples(df) == [(1, Decimal("12.50"), 0, 3, "Paid, late")]


@pytest.mark.parametrize(
    "line", ["1,2,X,2024", "1,2,X", "1,2,X,2024-01-01,extra", '1,2,"X"y,2024-01-01']
)
def test_typed_csv_read_fails_on_malformed_record(spark, tmp_path, line):
    (tmp_path / "bad.csv").write_text(f"a,b,c,d\n{line}\n")
    with pytest.raises(Exception, match="bad.csv"):
        read_csv(spark, tmp_path / "bad.csv", schema.PROCEDURE_LOG.schema).collect()


def test_raw_csv_uses_header_names_and_casts_to_schema(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "procedure_date,procedure_id,encounter_id,procedure_name\n2024-01-02,x,5,Scan\n"
    )
    raw_df = read_raw_csv(spark, tmp_path / "raw.csv")
    assert collect_tuples(raw_df) == [("2024-01-02", "x", "5", "Scan")]
    assert collect_tuples(cast_to_schema(raw_df, schema.PROCEDURE_LOG.schema)) == [
        (date(2024, 1, 2), None, 5, "Scan")
    ]


@pytest.mark.parametrize(
    "job", [deliveries.read_patients_csv, deliveries.read_billing_csv_by_header]
)
def test_line_reader_matches_sql(result_of, dataset, job):
    assert_matches_sql(
        result_of(job, dataset), getattr(duckdb_sql, job.__name__.upper()), dataset
    )


def test_malformed_patient_lines_are_quarantined(spark, tmp_path):
    # These patients and malformed lines are synthetic test data.
    well_formed = 'x, Al ,"",F,2001-02-30,"B,""y""",MA,P,2020-01-01'
    lines = build_delivery_rows(
        {"a": {"patients": ["header", well_formed, "1,2", '1,a"b']}}
    )
    df = deliveries.read_patients_csv(
        spark, {"csv_lines": create_df(spark, schema.CSV_LINES, lines)}, tmp_path
    )
    assert collect_tuples(df) == [
        (2, None, " Al ", None, "F", None, 'B,"y"', "MA", "P", date(2020, 1, 1))
    ]
    assert collect_multiset(
        read_table(spark, resolve_current_folder(spark, tmp_path), schema.CSV_LINES)
    ) == collect_multiset(lines[2:])


def test_each_billing_file_is_read_by_its_own_header(spark):
    line = "1,2,3,4,Paid"
    lines = build_delivery_rows(
        {
            "swapped": {
                "billing": [
                    '"encounter_id",total_charge,patient_paid,insurance_paid,payment_status',
                    line,
                ]
            },
            "repeated": {
                "billing": [
                    "encounter_id,total_charge,total_charge,Patient_Paid,payment_status",
                    line,
                ]
            },
            "short": {"billing": ["encounter_id,total_charge", line, "1,2"]},
            "absent": {"billing": [None, line]},
        }
    )
    df = deliveries.read_billing_csv_by_header(
        spark, {"csv_lines": create_df(spark, schema.CSV_LINES, lines)}
    )
    assert {delivery: values for _, delivery, *values in collect_tuples(df)} == {
        "swapped": [1, 2, 4, 3, "Paid"],
        "repeated": [1, 2, None, None, "Paid"],
        "short": [None] * 5,
        "absent": [None] * 5,
    }


def test_delivery_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    files = {
        "north": {
            "billing": [f"line {number}" for number in range(5000)],
            "patients": ["header", "", "last"],
        },
        "south east": {"procedure_log": ["header", '"é"']},
    }
    for delivery, tables in files.items():
        (tmp_path / "in" / delivery).mkdir(parents=True)
        for name, lines in tables.items():
            (tmp_path / "in" / delivery / f"{name}.csv").write_bytes(
                "\r\n".join(lines).encode()
            )
    lines = deliveries.read_deliveries(spark, tmp_path / "in").lines
    assert collect_multiset(lines.select(schema.CSV_LINES.columns)) == collect_multiset(
        build_delivery_rows(files)
    )


def test_catalog_tables_reflect_latest_load(spark, small, empty):
    assert create_tables(spark, empty, database="clinic").count() == 8
    assert spark.table("clinic.billing").isEmpty()
    create_tables(spark, small, database="clinic")
    assert collect_multiset(spark.table("clinic.billing")) == collect_multiset(
        read_table(spark, small, schema.BILLING)
    )


def test_only_committed_releases_are_visible(spark, tmp_path):
    assert get_current_release(spark, tmp_path) is None
    assert resolve_current_folder(spark, tmp_path) == str(tmp_path)
    for run_number in range(1, 11):
        with pytest.raises(ZeroDivisionError), publish(spark, tmp_path, run="stopped"):
            raise ZeroDivisionError
        with publish(spark, tmp_path, run=run_number) as release:
            assert [
                previous.notes["run"] for previous in iter_releases(spark, tmp_path)
            ] == list(range(run_number - 1, 0, -1))
        assert get_current_release(spark, tmp_path) == release
    with pytest.raises(FileNotFoundError):
        require_current_release(spark, tmp_path / "elsewhere")


@pytest.mark.parametrize(("notes", "superseded"), [({}, 2), ({"appends": True}, 0)])
def test_old_releases_are_superseded_unless_new_ones_append(
    spark, tmp_path, notes, superseded
):
    for _ in range(4):
        with publish(spark, tmp_path, **notes) as release:
            Path(release.folder).mkdir()
    assert (
        list_superseded_folders(spark, tmp_path)
        == sorted(map(str, tmp_path.glob("v*")))[:superseded]
    )


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), publish(spark, tmp_path, writer="slow"):
        with publish(spark, tmp_path, writer="fast"):
            pass
    assert get_current_release(spark, tmp_path).notes == {"writer": "fast"}


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_folder = Path(urlparse(get_shared_folder(spark)).path)
    materialized_df = materialize(spark.range(3))
    with staged(spark.range(3)) as staged_df:
        files = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (materialized_df, staged_df)
        ]
        assert all(file.exists() and shared_folder in file.parents for file in files)
    assert [file.exists() for file in files] == [True, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "key long, value string", rows)


def test_upserts_replace_all_rows_with_matching_key(spark, tmp_path, pairs):
    table = ChangeTable(spark, tmp_path, pairs().schema, ["key"])
    assert not table.exists() and collect_tuples(table.read()) == []
    table.replace(pairs((1, "a"), (1, "b"), (2, "c"), (None, "d"), (4, "e")))
    table.apply(
        pairs((1, "new"), (None, "none"), (3, "added")), deletes=pairs((2,)), batch=0
    )
    after_first_batch = collect_multiset(
        [(1, "new"), (None, "none"), (3, "added"), (4, "e")]
    )
    assert collect_multiset(table.read()) == after_first_batch

    table.apply(pairs((1, "replayed")), batch=0)
    table.apply(pairs((2, "back")), deletes=pairs((3,)), batch=1)
    after_second_batch = collect_multiset(
        [(1, "new"), (None, "none"), (2, "back"), (4, "e")]
    )
    assert (
        collect_multiset(ChangeTable.open(spark, tmp_path).read()) == after_second_batch
    )
    assert collect_multiset(
        table.read(only=pairs((2,), (3,), (4,)))
    ) == collect_multiset([(2, "back"), (4, "e")])

    table.compact()
    assert (
        collect_multiset(table.read()),
        collect_multiset(table.read(before=1)),
        table.last_batch(),
    ) == (after_second_batch, after_first_batch, 1)


def test_accumulated_change_sets_are_compacted(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(change_table, "SETS_PER_FOLD", 2)
    table = ChangeTable(spark, tmp_path, pairs().schema, ["key"])
    table.replace(pairs((-1, "first"), (99, "untouched")))
    for batch in range(5):
        table.apply(
            pairs((batch, "passing"), (50, str(batch))),
            deletes=pairs((batch - 1,)),
            batch=batch,
        )
        assert len(table.notes()["changes"]) == (batch + 1).bit_count()
    assert collect_multiset(table.read()) == collect_multiset(
        [(4, "passing"), (50, "4"), (99, "untouched")]
    )

    files = table.read().union(table.read(before=4)).inputFiles()
    referenced_folders = {
        folder for file in files for folder in Path(urlparse(file).path).parents
    }
    assert (
        set(map(Path, list_superseded_folders(spark, tmp_path)))
        == set(tmp_path.glob("v*")) - referenced_folders
        != set()
    )


def test_lookup_prunes_files_by_key_range(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(change_table, "SETS_PER_FOLD", 2)
    keys = [i << change_table.RANGE_BITS for i in range(20)]
    table = ChangeTable(spark, tmp_path, pairs().schema, ["key"])
    table.replace(pairs(*((key, "first") for key in keys)))
    for value in ("second", "third"):
        table.apply(pairs(*((key, value) for key in keys)))
    actual = table.read(only=pairs((keys[7],)))
    assert collect_tuples(actual) == [(keys[7], "third")]
    assert 0 < count_scanned_files(actual) <= 3 and len(table.read().inputFiles()) == 40


def test_append_only_batches_are_compacted(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(change_table, "SETS_PER_FOLD", 2)
    log_table = ChangeTable(spark, tmp_path, pairs().schema, [])
    for batch in (0, 1, 1, 2, 3):
        log_table.apply(pairs((batch, "own"), (9, "same")), batch=batch)
    assert collect_multiset(log_table.read()) == collect_multiset(
        [*((batch, "own") for batch in range(4)), *[(9, "same")] * 4]
    )
    assert len(log_table.notes()["changes"]) == 1
