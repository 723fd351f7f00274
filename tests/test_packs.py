"""Tests for the jobs that publish multiple reports from a single load."""

import pytest

from tests.support import (
    VALID_ROWS,
    append_parquet_file,
    assert_matches_sql,
    build_csv_lines,
    build_delivery_rows,
    stop_at_call,
    collect_tuples,
    write_dataset,
)
from wardlens import schema
from wardlens.analyses import duckdb_sql as report_sql
from wardlens.plans import analysis_pack, duckdb_sql
from wardlens.plans.analysis_pack import run_analysis_pack
from wardlens.plans.headline_pack import (
    HEADLINE_REPORTS,
    run_headline_pack,
    run_headlines_from_csv,
)
from wardlens.sources.csv_files import read_raw_csv
from wardlens.sources.releases import resolve_current_folder, get_current_release


def test_interrupted_pack_resumes_without_duplicates(
    spark, typical, tmp_path, monkeypatch
):
    assert run_analysis_pack(spark, typical, tmp_path, topics=["stays"]).count() == 4
    with stop_at_call(monkeypatch, analysis_pack, "write_parquet", 9):
        run_analysis_pack(spark, typical, tmp_path)

    manifest = run_analysis_pack(spark, typical, tmp_path)
    assert_matches_sql(manifest, duckdb_sql.RUN_ANALYSIS_PACK, typical)
    for name, *_ in collect_tuples(manifest):
        release = get_current_release(spark, tmp_path / name)
        assert release.number == 1
        assert_matches_sql(
            spark.read.parquet(release.folder),
            getattr(report_sql, name.upper()),
            typical,
        )


def test_new_load_replaces_previous_results(spark, tmp_path):
    source = write_dataset(tmp_path / "in")
    assert_matches_sql(
        run_analysis_pack(spark, source, tmp_path / "out"),
        duckdb_sql.RUN_ANALYSIS_PACK,
        source,
    )
    append_parquet_file(tmp_path / "in", schema.PATIENTS, VALID_ROWS["patients"])
    run_analysis_pack(spark, source, tmp_path / "out", topics=["demographics"])
    assert collect_tuples(
        spark.read.parquet(resolve_current_folder(spark, tmp_path / "out/gender_split"))
    ) == [(1, 1, 0, 100.0)]
    assert (
        spark.read.parquet(
            resolve_current_folder(spark, tmp_path / "out/manifest")
        ).count()
        == 4
    )


def test_unknown_topic_is_rejected(spark, small):
    with pytest.raises(ValueError, match="weather"):
        run_analysis_pack(spark, small, topics=["weather"])


def test_headline_pack_matches_sql_and_writes_all_reports(
    spark, extreme_dataset, tmp_path
):
    metrics = run_headline_pack(spark, extreme_dataset, tmp_path)
    assert_matches_sql(metrics, duckdb_sql.RUN_HEADLINE_PACK, extreme_dataset)
    row_counts = dict(collect_tuples(metrics.groupBy("report").max("row_no")))
    for name in HEADLINE_REPORTS:
        report = read_raw_csv(
            spark, f"{resolve_current_folder(spark, tmp_path)}/{name}.csv"
        )
        assert len(report.columns) >= 3 and report.count() == row_counts.get(name, 0)


def test_headlines_from_csv_match_sql(spark, awkward, tmp_path):
    assert_matches_sql(
        run_headlines_from_csv(spark, awkward, tmp_path),
        duckdb_sql.RUN_HEADLINES_FROM_CSV,
        awkward,
    )


def test_headlines_from_csv_map_columns_by_header_and_quarantine_invalid_files(
    spark, tmp_path
):
    files = {
        "misnamed": {
            "billing": [
                "encounter_id,total_charge,total_charge,patient_paid,payment_status",
                "1,7,7,7,Paid",
            ]
        },
        "headless": {"billing": [None, "1,8,8,8,Paid"]},
        "reversed": {
            table.name: build_csv_lines(table, VALID_ROWS[table.name], reverse=True)
            for table in schema.CORE_TABLES
        },
    }
    source = write_dataset(tmp_path / "in", csv_lines=build_delivery_rows(files))
    metrics = run_headlines_from_csv(spark, source, tmp_path / "out")
    assert_matches_sql(metrics, duckdb_sql.RUN_HEADLINES_FROM_CSV, source)
    assert (
        "financial_summary",
        1,
        "total_billed",
        None,
        None,
        100.0,
    ) in collect_tuples(metrics)
    quarantine = spark.read.parquet(
        f"{resolve_current_folder(spark, tmp_path / 'out')}/tables/quarantine/*"
    )
    rejected_rows = sorted(collect_tuples(quarantine.select("delivery", "outcome")))
    assert rejected_rows == [("headless", "bad_header"), ("misnamed", "bad_header")]
