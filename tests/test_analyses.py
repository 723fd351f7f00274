"""Tests for the analyses and headline reports against reference SQL and hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_matches_sql, create_df, collect_tuples, write_dataset
from wardlens import schema
from wardlens.analyses import (
    demographics,
    diagnoses,
    duckdb_sql,
    headlines,
    providers,
    readmissions,
    revenue,
    stays,
)

SORTED_REPORTS = [
    demographics.gender_split,
    demographics.age_distribution,
    demographics.insurance_mix,
    demographics.top_locations,
    stays.monthly_admissions,
    stays.admissions_growth,
    stays.los_by_department,
    stays.los_by_admission_type,
    stays.same_day_share,
    stays.los_percentiles,
    readmissions.readmission_flags,
    readmissions.readmission_rate,
    readmissions.readmission_by_department,
    providers.provider_leaderboard,
    providers.top_provider_per_department,
    providers.department_throughput,
    providers.encounters_per_provider,
    revenue.financial_summary,
    revenue.revenue_by_payer,
    revenue.revenue_by_department,
    revenue.outstanding_by_status,
    revenue.monthly_revenue,
    revenue.cumulative_revenue,
    revenue.spend_quartiles,
    diagnoses.diagnosis_pareto,
    headlines.headline_gender,
    headlines.headline_age,
    headlines.headline_insurance,
    headlines.headline_los,
    headlines.headline_readmission,
    headlines.headline_readmission_by_department,
    headlines.headline_top_providers,
    headlines.headline_financials,
    headlines.headline_payer_collections,
    headlines.headline_top_departments,
    headlines.headline_top_diagnoses,
    headlines.headline_los_distribution,
]


@pytest.mark.parametrize("job", SORTED_REPORTS)
def test_report_matches_reference_sql_in_order(result_of, dataset, job):
    assert_matches_sql(
        result_of(job, dataset),
        getattr(duckdb_sql, job.__name__.upper()),
        dataset,
        in_order=True,
    )


def test_all_readmission_flags_match_reference_sql(spark, dataset):
    assert_matches_sql(
        readmissions.readmission_flags_all(spark, dataset),
        duckdb_sql.READMISSION_FLAGS_ALL,
        dataset,
    )


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    # All people and encounters are synthetic.
    return write_dataset(
        tmp_path_factory.mktemp("clinic"),
        departments=[
            (department_id, name, "Inpatient", 1)
            for department_id, name in enumerate("ABCD", start=1)
        ],
        providers=[
            (1, "Ana", "Ruiz", "A", 1),
            (2, "Ana", "Ruiz", "A", 1),
            (3, "Bo", "Li", "B", 2),
            (4, "Cy", "Ng", "C", 3),
            (5, "Di", "Oz", "C", 3),
        ],
        encounters=[
            (1, 1, 1, 1, "2024-01-01", "2024-01-05"),
            (2, 1, 3, 2, "2024-02-04", "2024-02-04"),
            (3, 1, 1, 1, "2024-03-06", "2024-03-08"),
            (4, 2, 2, 1, "2024-01-10", "2024-01-20"),
            (5, 2, 3, 2, "2024-01-15", "2024-01-16"),
            (6, 3, 3, 2, "2024-05-01", "2024-05-01"),
            (7, 3, 3, 1, "2024-05-01", "2024-05-02"),
        ],
        billing=[
            (1, "100", "80", "10", "Paid"),
            (2, "100", "90", "20", "Paid"),
            (3, "0", "0", "0", "Pending"),
        ],
    )


def test_day_30_and_overlaps_are_readmissions_but_day_31_is_not(spark, clinic):
    flags_df = readmissions.readmission_flags(spark, clinic)
    assert collect_tuples(
        flags_df.select("encounter_id", "days_to_next_admit", "is_readmission_index")
    ) == [
        (4, -5, True),
        (6, 0, True),
        (1, 30, True),
        (2, 31, False),
    ]
    assert collect_tuples(readmissions.readmission_rate(spark, clinic)) == [
        (7, 3, 42.86)
    ]
    assert collect_tuples(readmissions.readmission_rate(spark, clinic, days=31)) == [
        (7, 4, 57.14)
    ]


def test_readmission_rate_excludes_departments_below_min_discharges(spark, clinic):
    assert collect_tuples(readmissions.readmission_by_department(spark, clinic)) == []
    assert collect_tuples(
        readmissions.readmission_by_department(spark, clinic, min_discharges=4)
    ) == [("A", 4, 2, 50.0)]


def test_providers_without_encounters_tie_for_last_rank(spark, clinic):
    leaderboard_df = providers.provider_leaderboard(spark, clinic).select(
        "provider_id", "workload_rank", "avg_los_days"
    )
    assert collect_tuples(leaderboard_df) == [
        (3, 1, 0.5),
        (1, 2, 3.0),
        (2, 3, 10.0),
        (4, 4, None),
        (5, 4, None),
    ]


def test_top_provider_groups_by_name_and_keeps_zero_count_ties(spark, clinic):
    assert collect_tuples(providers.top_provider_per_department(spark, clinic)) == [
        ("B", "Bo Li", 4),
        ("A", "Ana Ruiz", 3),
        ("C", "Cy Ng", 0),
        ("C", "Di Oz", 0),
    ]


def test_throughput_uses_encounter_department_and_workload_uses_provider_department(
    spark, clinic
):
    throughput_df = providers.department_throughput(spark, clinic).drop(
        "department_type"
    )
    assert collect_tuples(throughput_df) == [
        ("A", 4, 57.1),
        ("B", 3, 42.9),
        ("C", 0, 0.0),
        ("D", 0, 0.0),
    ]
    workload_df = providers.encounters_per_provider(spark, clinic)
    assert collect_tuples(workload_df) == [
        ("B", 1, 4, 4.0),
        ("A", 2, 3, 1.5),
        ("C", 2, 0, 0.0),
    ]


def test_admissions_growth_skips_missing_months(spark, clinic):
    growth_df = stays.admissions_growth(spark, clinic).select(
        "admissions", "pct_change"
    )
    assert collect_tuples(growth_df) == [(3, None), (1, -66.7), (1, 0.0), (2, 100.0)]


def test_same_day_share(spark, clinic):
    assert collect_tuples(stays.same_day_share(spark, clinic)) == [
        ("Overnight+", 5, 71.4),
        ("Same-day", 2, 28.6),
    ]


def test_los_reports_use_different_p90_definitions(spark, clinic):
    assert collect_tuples(stays.los_percentiles(spark, clinic))[0] == ("A", 4, 3.0, 8.2)
    assert collect_tuples(headlines.headline_los_distribution(spark, clinic))[0] == (
        "A",
        4,
        3.0,
        4,
    )


def test_overpayment_offsets_outstanding_balance(spark, clinic):
    assert collect_tuples(revenue.financial_summary(spark, clinic)) == [
        (200, 200, 0, 100.0)
    ]
    assert collect_tuples(revenue.spend_quartiles(spark, clinic)) == [
        (1, 1, 200, 200, 200, 3.0)
    ]


def test_claim_deduplication_distinguishes_null_from_zero(spark):
    billing_df = create_df(
        spark, schema.BILLING, [(1, "5.50", None), (1, "5.50", "0"), (1, "5.50", "0")]
    )
    assert collect_tuples(
        revenue.outstanding_by_status(spark, {"billing": billing_df})
    ) == [(None, 2, Decimal("11.00"), 100.0)]


def test_collection_rate_is_null_when_billed_amount_is_zero(spark):
    billing_df = create_df(spark, schema.BILLING, [(1, "0", "3", "0")])
    assert collect_tuples(
        revenue.financial_summary(spark, {"billing": billing_df})
    ) == [(0, 3, -3, None)]


def test_age_reports_assign_different_bands_on_birthday(spark):
    source = {
        "patients": create_df(
            spark, schema.PATIENTS, [(1, None, None, "F", "2005-06-01")]
        )
    }
    birthday = date(2023, 6, 1)
    assert collect_tuples(
        demographics.age_distribution(spark, source, as_of=birthday)
    ) == [("18-34 (Young adult)", 1, 100.0)]
    assert collect_tuples(headlines.headline_age(spark, source, as_of=birthday)) == [
        ("0-17  Pediatric", 1, 100.0)
    ]


def test_pareto_accumulates_tied_diagnoses_row_by_row(spark):
    rows = [
        (i, 1, "X", description, True)
        for i, description in enumerate([None, None, "b", "b", "a"])
    ]
    pareto_df = diagnoses.diagnosis_pareto(
        spark, {"diagnoses": create_df(spark, schema.DIAGNOSES, rows + rows[:1])}
    )
    assert collect_tuples(pareto_df) == [
        ("b", 2, 40.0, 40.0),
        (None, 2, 40.0, 80.0),
        ("a", 1, 20.0, 100.0),
    ]
