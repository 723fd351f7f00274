"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.support import VALID_ROWS, build_csv_lines, collect_tuples
from wardlens import cli
from wardlens.schema import CORE_TABLES
from wardlens.sources.csv_files import read_raw_csv


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"wardlens {name}" in capsys.readouterr().out


def test_parses_options_into_typed_values():
    args = cli.build_parser().parse_args(
        ["encounter_mart", "in", "out", "--months", "2024-01-01", "2024-02-01"]
    )
    assert (args.source, args.target, args.months) == (
        "in",
        "out",
        [date(2024, 1, 1), date(2024, 2, 1)],
    )


def test_prints_report(spark, small, capsys):
    cli.main(["top_locations", small, "--n", "2"])
    assert (
        len(
            [
                line
                for line in capsys.readouterr().out.splitlines()
                if line.startswith("|")
            ]
        )
        == 3
    )


def test_strict_validation_exits_with_error_message(spark, small):
    with pytest.raises(SystemExit, match="breaks the schema.*patients.gender"):
        cli.main(["validate_dataset", small, "--strict"])


def test_runs_ad_hoc_sql(spark, small, capsys):
    cli.main(
        [
            "run_sql",
            small,
            "--statement",
            "SELECT concat('wards: ', count(*)) FROM departments",
        ]
    )
    assert "wards: 25" in capsys.readouterr().out


def test_report_reads_and_writes_csv(spark, tmp_path):
    for table in CORE_TABLES:
        (tmp_path / f"{table.name}.csv").write_text(
            "\n".join(build_csv_lines(table, VALID_ROWS[table.name]))
        )
    cli.main(
        ["gender_split", str(tmp_path), "--csv", "--save", str(tmp_path / "report.csv")]
    )
    assert collect_tuples(read_raw_csv(spark, tmp_path / "report.csv")) == [
        ("1", "1", "0", "100.0")
    ]


def test_streaming_job_processes_backlog_and_saves_result(spark, small, tmp_path):
    target = str(tmp_path / "stream")
    output_path = str(tmp_path / "saved")
    cli.main(
        [
            "stream_monthly_admissions",
            small,
            target,
            "--files-per-batch",
            "1",
            "--save",
            output_path,
        ]
    )
    assert not spark.read.parquet(output_path).isEmpty()
