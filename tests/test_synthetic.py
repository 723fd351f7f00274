"""Synthetic data is valid, reproducible and follows the distributions defined in ``vocabulary``."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, collect_tuples
from wardlens.analyses import demographics, providers, readmissions, revenue, stays
from wardlens.hospital import open_hospital
from wardlens.schema import CORE_TABLES
from wardlens.sources.csv_files import read_csv_dataset
from wardlens.synthetic import tables, vocabulary
from wardlens.synthetic.dataset import generate_dataset


@pytest.fixture(scope="module")
def hospital(spark):
    return open_hospital(
        spark, tables.generate_tables(spark, patients=40_000, providers=200, seed=42)
    )


def test_published_synthetic_dataset_has_expected_counts_and_rows(
    spark, small, tmp_path
):
    audit = collect_tuples(generate_dataset(spark, small, tmp_path))
    counts = {
        name: row_count for name, row_count, violations in audit if violations == 0
    }
    patient_count = open_hospital(spark, small).patients.count()
    encounter_count = counts["encounters"]
    assert (
        counts.items()
        >= {
            "departments": 12,
            "providers": 60,
            "patients": patient_count,
            "billing": encounter_count,
        }.items()
    )
    assert abs(encounter_count - 2.34 * patient_count) < 9 * math.sqrt(patient_count)
    for name, rows_per_encounter in {
        "diagnoses": 2.5,
        "procedure_log": 1.5,
        "prescriptions": 2,
    }.items():
        assert abs(counts[name] - rows_per_encounter * encounter_count) < 8 * math.sqrt(
            encounter_count
        )

    written = read_csv_dataset(spark, tmp_path)
    generated = tables.generate_tables(spark, patient_count, 60, 42)
    for table in CORE_TABLES:
        assert generated[table.name].dtypes == written[table.name].dtypes
        assert collect_multiset(generated[table.name]) == collect_multiset(
            written[table.name]
        )


def test_rows_depend_on_seed_not_task_count(spark, monkeypatch):
    def generate_rows(seed):
        return [
            collect_multiset(table)
            for table in tables.generate_tables(spark, 300, 20, seed).values()
        ]

    single_task_rows = generate_rows(1)
    monkeypatch.setattr(tables, "PATIENTS_PER_TASK", 41)
    assert generate_rows(1) == single_task_rows
    assert all(
        reseeded != baseline
        for reseeded, baseline in zip(generate_rows(2), single_task_rows)
    )


def test_category_distributions_match_weights(hospital):
    def compute_shares(df, column):
        counts = dict(collect_tuples(df.groupBy(column).agg(F.count("*"))))
        return {
            value: 100 * count / sum(counts.values()) for value, count in counts.items()
        }

    visit_counts = hospital.encounters.groupBy("patient_id").count()
    payer_shares = {name: share for name, (share, _) in vocabulary.PAYERS.items()}
    assert compute_shares(visit_counts, "count") == pytest.approx(
        vocabulary.VISITS_PER_PATIENT, abs=1
    )
    assert compute_shares(hospital.patients, "insurance_provider") == pytest.approx(
        payer_shares, abs=1
    )
    assert compute_shares(hospital.encounters, "admission_type") == pytest.approx(
        vocabulary.ADMISSION_TYPES, abs=1
    )
    assert compute_shares(
        hospital.encounters, "discharge_disposition"
    ) == pytest.approx(vocabulary.DISPOSITIONS, abs=1)
    assert compute_shares(hospital.billing, "payment_status") == pytest.approx(
        vocabulary.PAYMENT_STATUSES, abs=1
    )


def test_cross_table_consistency(hospital):
    encounters = hospital.encounters.join(hospital.department_names, "department_id")
    primary_diagnoses = hospital.diagnoses.filter("is_primary").join(
        encounters, "encounter_id"
    )
    assert primary_diagnoses.count() == encounters.count()
    conditions = primary_diagnoses.select(
        "icd10_code", "diagnosis_description", "department_name"
    ).distinct()
    assert collect_multiset(conditions) == collect_multiset(list(vocabulary.CONDITIONS))
    assert (
        encounters.join(hospital.providers, "provider_id")
        .filter("specialty <> department_name")
        .isEmpty()
    )
    procedures = hospital.procedure_log.join(encounters, "encounter_id")
    assert procedures.filter(
        "procedure_date NOT BETWEEN admit_date AND discharge_date"
    ).isEmpty()
    assert hospital.billing.filter(
        "insurance_paid + patient_paid > total_charge OR patient_paid < 0"
    ).isEmpty()
    assert (
        dict(collect_tuples(hospital.patients.select("city", "state").distinct()))
        == vocabulary.CITY_STATES
    )


def test_reports_on_synthetic_data_are_plausible(spark, hospital):
    assert readmissions.readmission_rate(spark, hospital).first()[2] == pytest.approx(
        10.2, abs=0.7
    )
    assert revenue.financial_summary(spark, hospital).first()[3] == pytest.approx(
        92.5, abs=0.7
    )
    collection_rates = {
        payer: rate
        for payer, *_, rate in collect_tuples(revenue.revenue_by_payer(spark, hospital))
    }
    assert (
        collection_rates["Medicaid"],
        collection_rates["Self-Pay"],
    ) == pytest.approx((96.4, 75), abs=0.7)
    avg_los = {
        name: mean
        for name, _, mean, _ in collect_tuples(stays.los_by_department(spark, hospital))
    }
    assert (
        avg_los["Cardiology"],
        avg_los["Psychiatry"],
        avg_los["Emergency"],
    ) == pytest.approx((5.8, 1.75, 0.8), abs=0.15)
    assert collect_tuples(demographics.age_distribution(spark, hospital))[-1][
        2
    ] == pytest.approx(27.7, abs=1)
    assert collect_tuples(providers.department_throughput(spark, hospital))[-1] == (
        "Radiology",
        "Diagnostic",
        0,
        0.0,
    )


def test_unstaffed_department_falls_back_to_other_providers(spark):
    encounters = tables.generate_tables(spark, 200, 2, 1)["encounters"]
    assert collect_multiset(
        encounters.select("provider_id").distinct()
    ) == collect_multiset([(1,), (2,)])
    with pytest.raises(ValueError):
        tables.generate_tables(spark, 200, 0, 1)
