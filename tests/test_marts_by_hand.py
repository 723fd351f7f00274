"""Tests for the marts, compared with hand-computed results for a tiny dataset. All records are synthetic."""

from datetime import date
from functools import partial

import pytest

from tests.support import collect_multiset, write_dataset
from wardlens.marts import finance, operations, population, readmissions, treatments

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

# Measures: (claims, distinct patients, billed, collected, outstanding). Patient 1 has claims in both departments and months.
HEART = (3, 2, 300, 130, 170)
LUNG = (2, 2, 200, 150, 50)
LUNG_A = (1, 1, 50, 50, 0)
LUNG_B = (1, 1, 150, 100, 50)

EXPECTED = {
    finance.revenue_cube: [
        (0, "Heart", "A", JANUARY, *HEART),
        (0, "Lung", "A", FEBRUARY, *LUNG_A),
        (0, "Lung", "B", FEBRUARY, *LUNG_B),
        (1, "Heart", "A", None, *HEART),
        (1, "Lung", "A", None, *LUNG_A),
        (1, "Lung", "B", None, *LUNG_B),
        (2, "Heart", None, JANUARY, *HEART),
        (2, "Lung", None, FEBRUARY, *LUNG),
        (3, "Heart", None, None, *HEART),
        (3, "Lung", None, None, *LUNG),
        (4, None, "A", JANUARY, *HEART),
        (4, None, "A", FEBRUARY, *LUNG_A),
        (4, None, "B", FEBRUARY, *LUNG_B),
        (5, None, "A", None, 4, 2, 350, 180, 170),
        (5, None, "B", None, *LUNG_B),
        (6, None, None, JANUARY, *HEART),
        (6, None, None, FEBRUARY, *LUNG),
        (7, None, None, None, 5, 3, 500, 280, 220),
    ],
    finance.patient_spend_ranking: [
        (2, 200, 3, 1, 200, 40),
        (1, 150, 1, 2, 350, 70),
        (3, 150, 2, 2, 500, 100),
    ],
    finance.collections_worklist: [
        (2, "A", 140, 1, date(2024, 1, 16), 1),
        (1, "A", 30, 1, date(2024, 1, 5), 2),
        (3, "B", 50, 1, date(2024, 2, 13), 1),
    ],
    population.cohort_retention: [
        (JANUARY, 0, 2, 3, 2, 100),
        (JANUARY, 1, 1, 1, 2, 50),
        (FEBRUARY, 0, 1, 1, 1, 100),
    ],
    population.population_growth: [
        (date(2023, 1, 1), "A", 1, 1, 100),
        (date(2023, 1, 1), "B", 0, 0, 0),
        (date(2023, 2, 1), "A", 1, 2, 66.7),
        (date(2023, 2, 1), "B", 1, 1, 33.3),
    ],
    operations.department_scorecard: [
        (1, JANUARY, 3, 2, 2, 3.67, 300, 43.3),
        (2, FEBRUARY, 2, 2, 0, 2.5, 200, 75),
    ],
    operations.provider_case_mix_los: [(1, 3, 11, 10, 11 / 10), (2, 2, 5, 6, 5 / 6)],
    partial(readmissions.readmission_by_diagnosis, min_discharges=2): [
        ("X", 3, 2, 66.67, 100),
        ("Y", 2, 0, 0, 0),
    ],
    readmissions.readmission_flows: [(1, 2, 1, 0, 28, 50), (1, 1, 1, 1, -1, 50)],
    treatments.top_medications_by_diagnosis: [
        ("X", "M", 2, 1, 66.7),
        ("X", "N", 1, 2, 33.3),
        ("Y", "N", 1, 1, 50),
    ],
    treatments.procedure_timing: [
        (1, "Scan", 3, 2, 1, 0, 2.5),
        (2, "Scan", 1, 0, 0, 1, None),
    ],
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    registrations = [
        (1, "A", "2023-01-10"),
        (2, "A", "2023-02-05"),
        (3, "B", "2023-02-20"),
    ]
    procedures = [
        (1, 1, "2024-01-02"),
        (1, 1, "2024-01-02"),
        (2, 3, "2024-01-14"),
        (3, 4, "2024-01-20"),
        (4, 2, None),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("tiny"),
        departments=[(1, "Heart"), (2, "Lung")],
        providers=[(1,), (2,)],
        patients=[
            (patient_id, *[None] * 6, payer, day)
            for patient_id, payer, day in registrations
        ],
        encounters=[
            (1, 1, 1, 1, "2024-01-01", "2024-01-05"),
            (2, 1, 2, 2, "2024-02-02", "2024-02-04"),
            (3, 2, 1, 1, "2024-01-10", "2024-01-16"),
            (4, 2, 1, 1, "2024-01-15", "2024-01-16"),
            (5, 3, 2, 2, "2024-02-10", "2024-02-13"),
        ],
        diagnoses=[
            (encounter_id, encounter_id, code, None, True)
            for encounter_id, code in enumerate("XXXYY", start=1)
        ],
        procedure_log=[
            (procedure_id, encounter_id, "Scan", day)
            for procedure_id, encounter_id, day in procedures
        ],
        prescriptions=[(1, 1, "M"), (2, 1, "M"), (3, 2, "M"), (4, 3, "N"), (5, 4, "N")],
        billing=[
            *[(1, "100", "60", "10")] * 2,
            (2, "50", "50"),
            (3, "150"),
            (4, "50", "60"),
            (5, "150", "100"),
        ],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_mart_matches_expected_rows(result_of, tiny, job):
    assert collect_multiset(result_of(job, tiny)) == collect_multiset(EXPECTED[job])
