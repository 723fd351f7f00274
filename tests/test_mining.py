"""Tests that exact mining jobs match brute-force results and approximate jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import (
    assert_matches_sql,
    reference_page_rank,
    create_df,
    query_duckdb,
    collect_tuples,
    write_dataset,
)
from wardlens import schema
from wardlens.duckdb_sql import READMISSION_GAPS_CTE
from wardlens.hospital import open_hospital
from wardlens.mining import comorbidities, duckdb_sql, sketches
from wardlens.mining.consolidation import consolidate_patients
from wardlens.mining.duplicates import duplicate_patient_groups
from wardlens.mining.handovers import provider_handover_rank
from wardlens.sources.releases import resolve_current_folder


@pytest.mark.parametrize(
    "job",
    [
        duplicate_patient_groups,
        consolidate_patients,
        comorbidities.comorbidity_pairs,
        comorbidities.frequent_diagnosis_sets,
    ],
)
def test_job_matches_reference_sql(result_of, dataset, job):
    assert_matches_sql(
        result_of(job, dataset), getattr(duckdb_sql, job.__name__.upper()), dataset
    )


def test_merging_duplicate_patients_detects_readmission(spark, tmp_path):
    # The patient is synthetic.
    demographics = ("Ana", "Ruiz", "F", "1980-05-05", "Alton", "MA")
    encounters = [
        (1, 4, 1, 1, "2024-01-01", "2024-01-02"),
        (2, 9, 1, 1, "2024-01-10", "2024-01-11"),
        (3, 77),
        (4, None),
    ]
    patients = [
        (4, *demographics, "Old", None),
        (9, *demographics, "New", "2024-01-10"),
    ]
    source = write_dataset(tmp_path / "in", patients=patients, encounters=encounters)
    assert collect_tuples(consolidate_patients(spark, source, tmp_path / "out")) == [
        (4, 9, "New", 2, 2, 0, 1)
    ]
    merged = open_hospital(spark, tmp_path / "out")
    assert collect_tuples(merged.payers) == [(4, "New")]
    assert dict(
        collect_tuples(merged.encounters.select("encounter_id", "patient_id"))
    ) == {1: 4, 2: 4, 3: 77, 4: None}


def test_duplicate_patients_are_grouped_transitively(spark):
    # The patients are synthetic.
    records = [
        (4, " ÉVA ", "Roth", "1980-01-01", "Alton"),
        (3, "éva", "roth", "1980-01-01", "Brigg"),
        (2, "Éva", "Lund", "1980-01-01", "BRIGG"),
        (1, None, "Lund", "1980-01-01", "Brigg"),
        (5, "Eva", "Roth", "1980-01-01", "Corby"),
        (6, "Éva", "Roth", "1980-01-02", "Alton"),
        (7, "Al", " ", "1970-01-01", ""),
        (8, "Al", " ", "1970-01-01", ""),
        (9, "No", "Date", "1900-01-01", "Alton"),
        (10, "No", "Date", "1900-01-01", "Alton"),
    ]
    patients_df = create_df(
        spark,
        schema.PATIENTS,
        [
            (*id_and_names, "F", birth_date, city)
            for *id_and_names, birth_date, city in records
        ],
    )
    groups = sorted(
        collect_tuples(duplicate_patient_groups(spark, {"patients": patients_df}))
    )
    assert groups == [(patient_id, 1, 4) for patient_id in range(1, 5)] + [
        (patient_id, patient_id, 1) for patient_id in range(5, 11)
    ]


def test_handover_scores_match_reference_page_rank(spark, extreme_dataset):
    provider_ids = [
        provider_id
        for (provider_id,) in query_duckdb(
            extreme_dataset, "SELECT provider_id FROM providers ORDER BY 1"
        )
    ]
    edges = query_duckdb(
        extreme_dataset,
        f"""WITH {READMISSION_GAPS_CTE} SELECT gaps.provider_id AS src, later.provider_id AS dst, count(*)
        FROM gaps JOIN encounters later ON later.encounter_id = next_id
        WHERE src <> dst AND src IN (SELECT provider_id FROM providers) AND dst IN (SELECT provider_id FROM providers)
        GROUP BY ALL""",
    )
    expected = [
        (
            provider_id,
            sum(weight for _, dst, weight in edges if dst == provider_id),
            sum(weight for src, _, weight in edges if src == provider_id),
            pytest.approx(score, rel=1e-8),
        )
        for provider_id, score in zip(
            provider_ids, reference_page_rank(provider_ids, edges, 0.85)
        )
    ]
    assert (
        sorted(collect_tuples(provider_handover_rank(spark, extreme_dataset)))
        == expected
    )


def test_distinct_patient_estimates(spark, dataset, tmp_path):
    exact = query_duckdb(
        dataset,
        """SELECT department_id, date_trunc('month', admit_date)::DATE AS month, count(*), count(DISTINCT patient_id)
        FROM encounters WHERE patient_id IS NOT NULL AND department_id IS NOT NULL AND admit_date IS NOT NULL
        GROUP BY CUBE (department_id, month) HAVING count(*) > 0""",
    )
    estimates = collect_tuples(
        sketches.approx_distinct_patients(spark, dataset, tmp_path)
    )
    assert len(estimates) == len(exact)
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )
    sketches_df = spark.read.parquet(resolve_current_folder(spark, tmp_path))
    assert sketches.combine_patient_sketches(sketches_df).count() == len(exact)


def test_charge_percentile_estimates(spark, dataset):
    charges = dict(
        query_duckdb(
            dataset,
            """SELECT insurance_provider, list(total_charge ORDER BY total_charge)
            FROM (SELECT DISTINCT * FROM billing) JOIN encounters USING (encounter_id) JOIN patients USING (patient_id)
            WHERE total_charge IS NOT NULL GROUP BY ALL""",
        )
    )
    estimates = collect_tuples(sketches.approx_charge_percentiles(spark, dataset))
    assert sorted((row[:2] for row in estimates), key=str) == sorted(
        (
            (payer, percentile)
            for payer in charges
            for percentile in (25, 50, 75, 90, 99)
        ),
        key=str,
    )
    for payer, percentile, claim_count, estimate in estimates:
        lower_rank = bisect_left(charges[payer], estimate)
        upper_rank = bisect_right(charges[payer], estimate)
        assert claim_count == len(charges[payer]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.005) * claim_count + 1
        assert upper_rank >= (percentile / 100 - 0.005) * claim_count - 1


def assert_frequent_descriptions(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {text for text, count in exact_counts.items() if 1000 * count >= total} <= {
        text for text, *_ in estimates
    }
    for text, estimate, total_count in estimates:
        assert total_count == total
        assert (
            2000 * exact_counts[text]
            >= total
            >= 2000 * abs(estimate - exact_counts[text])
        )


def test_frequent_description_estimates(spark, dataset):
    exact_counts = query_duckdb(
        dataset,
        "SELECT diagnosis_description AS d, count(*) FROM diagnoses WHERE d NOTNULL GROUP BY 1",
    )
    assert_frequent_descriptions(
        collect_tuples(sketches.approx_frequent_diagnoses(spark, dataset)),
        dict(exact_counts),
    )


def test_frequent_description_estimates_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = {f"note {i}": 1 for i in range(150_000)} | {
        "": 49_500,
        "on the line": 200,
        "rare": 99,
        "é": 201,
    }
    rows = [
        (0, 0, None, text) for text, count in exact_counts.items() for _ in range(count)
    ]
    source = {"diagnoses": create_df(spark, schema.DIAGNOSES, rows).repartition(5)}
    assert_frequent_descriptions(
        collect_tuples(sketches.approx_frequent_diagnoses(spark, source)), exact_counts
    )
