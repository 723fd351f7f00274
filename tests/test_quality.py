"""Tests for the data quality checks against reference SQL and injected defects."""

import pytest

from tests.support import (
    VALID_ROWS,
    assert_matches_sql,
    collect_multiset,
    create_df,
    collect_tuples,
    write_dataset,
)
from wardlens.quality import audits, checks, duckdb_sql
from wardlens.schema import PROCEDURE_LOG
from wardlens.sources.csv_files import read_raw_csv

AUDITS = [
    audits.table_row_counts,
    audits.check_required_values,
    audits.check_primary_keys,
    audits.check_foreign_keys,
    audits.check_row_rules,
    audits.check_csv_types,
    audits.validate_dataset,
    audits.reconcile_claims,
]


@pytest.mark.parametrize("job", AUDITS)
def test_audit_matches_sql(result_of, dataset, job):
    assert_matches_sql(
        result_of(job, dataset), getattr(duckdb_sql, job.__name__.upper()), dataset
    )


def test_valid_data_passes_strict_validation(spark, tmp_path):
    report = audits.validate_dataset(
        spark, write_dataset(tmp_path, **VALID_ROWS), strict=True
    )
    assert [violations for *_, violations in collect_tuples(report)] == [0] * 64


def test_strict_validation_reports_each_violation_once(spark, tmp_path):
    # These invalid records are synthetic test data.
    invalid_rows = {
        "patients": [
            (2, "A", "B", "F", "1990-01-01", "", "MA", "Payer", "2020-01-01"),
            (3, "A", "B", "X", "1990-01-01", " ", "MAS", "Payer", "2020-01-01"),
        ],
        "encounters": [
            (2, 99, 1, 1, "2024-01-02", "2024-01-02", "Urgent", "Home"),
            (3, 1, 1, 1, "2024-01-02", "2024-01-01", "Urgent", "Home"),
        ],
        "billing": [(1, "5", "0", "0", "Pending")],
    }
    source = write_dataset(
        tmp_path,
        **{name: rows + invalid_rows.get(name, []) for name, rows in VALID_ROWS.items()}
    )
    with pytest.raises(
        audits.InvalidDataset, match="patients.city: 1 x required"
    ) as exc_info:
        audits.validate_dataset(spark, source, strict=True)
    assert set(map(tuple, exc_info.value.findings)) == {
        ("patients", "required", "city", 1),
        ("patients", "row_rule", "gender", 1),
        ("patients", "row_rule", "state", 1),
        ("encounters", "foreign_key", "patient_id", 1),
        ("encounters", "row_rule", "discharge_date", 1),
        ("billing", "primary_key", "encounter_id", 2),
    }


def test_primary_key_check_distinguishes_exact_duplicates_from_conflicts(spark):
    df = create_df(
        spark,
        "id long, x string",
        [(1, None), (1, None), (2, "a"), (2, "A"), (3, "a"), (None, "a")],
    )
    assert collect_multiset(checks.check_primary_key(df, "id")) == collect_multiset(
        [(1, 2, 1), (2, 2, 2), (None, 1, 1)]
    )


def test_nulls_pass_domain_and_foreign_key_checks(spark):
    df = create_df(
        spark,
        "parent long, gender string",
        [(1, "F"), (2, "f"), (2, "M"), (None, None)],
    )
    assert collect_tuples(checks.check_domain(df, "gender", ["M", "F"])) == [(2, "f")]
    parent_df = create_df(spark, "id long", [(1,), (1,), (None,)])
    assert collect_tuples(checks.check_foreign_key(df, "parent", parent_df, "id")) == [
        (2, 2)
    ]


def test_type_check_reports_unparseable_csv_values(spark, tmp_path):
    # These malformed values are synthetic test data.
    lines = [",".join(PROCEDURE_LOG.columns), "1,,Scan,2024-01-02", "x,2,7,2024"]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    violations = checks.check_types(
        read_raw_csv(spark, tmp_path / "raw.csv"), "procedure_id", PROCEDURE_LOG.schema
    )
    assert collect_multiset(violations) == collect_multiset(
        [("x", "procedure_id", "x"), ("x", "procedure_date", "2024")]
    )
