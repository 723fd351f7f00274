"""Tests for the marts, compared with reference SQL and hand-computed results."""

from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    collect_multiset,
    create_df,
    collect_tuples,
    write_dataset,
)
from wardlens import schema
from wardlens.marts import (
    duckdb_sql,
    finance,
    operations,
    population,
    readmissions,
    treatments,
)
from wardlens.marts.encounters import encounter_mart, read_encounter_mart

MARTS = [
    encounter_mart,
    finance.patient_spend_ranking,
    finance.collections_worklist,
    finance.revenue_cube,
    population.cohort_retention,
    population.population_growth,
    operations.department_scorecard,
    operations.daily_bed_census,
    operations.long_stay_worklist,
    operations.provider_case_mix_los,
    readmissions.readmission_by_diagnosis,
    readmissions.readmission_flows,
    readmissions.care_episodes,
    readmissions.time_to_readmission,
    treatments.top_medications_by_diagnosis,
    treatments.procedure_timing,
]


@pytest.mark.parametrize("job", MARTS)
def test_mart_matches_reference_sql(result_of, dataset, job):
    assert_matches_sql(
        result_of(job, dataset), getattr(duckdb_sql, job.__name__.upper()), dataset
    )


def make_single_department_source(spark, *stays):
    """Build a single-department source from (patient_id, admit_date, discharge_date) tuples."""
    encounters = [
        (encounter_id, patient_id, 1, 1, *dates, "Urgent")
        for encounter_id, (patient_id, *dates) in enumerate(stays, start=1)
    ]
    return {
        "departments": create_df(spark, schema.DEPARTMENTS, [(1, "A")]),
        "encounters": create_df(spark, schema.ENCOUNTERS, encounters),
        "billing": create_df(
            spark, schema.BILLING, [(1, "10"), (2, "5"), (2, "5"), (2, "1")]
        ),
    }


def test_encounter_mart_overwrites_only_requested_month_partitions(spark, tmp_path):
    def write_source(name, admit_dates, charge):
        encounters = [
            (encounter_id, 1, 1, 1, admit_date)
            for encounter_id, admit_date in admit_dates.items()
        ]
        return write_dataset(
            tmp_path / name,
            encounters=encounters,
            billing=[(encounter_id, charge) for encounter_id in admit_dates],
        )

    target = tmp_path / "mart"
    encounter_mart(
        spark,
        write_source(
            "old", {1: "2024-01-05", 2: "2024-02-05", 3: "2024-03-05", 4: None}, "1"
        ),
        target,
    )
    january_files = read_encounter_mart(spark, target, [date(2024, 1, 1)]).inputFiles()

    updated_source = write_source(
        "new", {1: "2024-01-05", 2: "2024-02-05", 5: "2024-02-06"}, "2"
    )
    mart_df = encounter_mart(
        spark, updated_source, target, months=[date(2024, 2, 1), date(2024, 3, 15)]
    )
    assert collect_multiset(
        mart_df.select("encounter_id", "total_billed")
    ) == collect_multiset([(1, 1), (2, 2), (5, 2), (4, 1)])
    assert (
        read_encounter_mart(spark, target, [date(2024, 1, 1)]).inputFiles()
        == january_files
    )
    assert collect_tuples(
        read_encounter_mart(spark, target, [None]).select("encounter_id", "admit_month")
    ) == [(4, None)]


def test_bed_census_counts_midnight_occupancy(spark):
    source = make_single_department_source(
        spark,
        (1, "2023-12-20", None),
        (2, "2023-12-30", "2024-01-01"),
        (3, "2024-01-01", "2024-01-01"),
        (4, "2024-01-02", "2024-01-03"),
        (5, "2024-01-03", "2024-01-02"),
    )
    census_df = operations.daily_bed_census(
        spark, source, first_day=date(2024, 1, 1), last_day=date(2024, 1, 3)
    )
    assert [row[2:] for row in sorted(collect_tuples(census_df))] == [
        (1, 2, 1),
        (1, 0, 2),
        (0, 1, 1),
    ]


def test_long_stay_worklist_excludes_stay_exactly_at_p90(spark):
    source = make_single_department_source(
        spark, *[(1, "2024-01-01", f"2024-01-{day:02d}") for day in range(1, 32)]
    )
    long_stays_df = operations.long_stay_worklist(spark, source).select(
        "los_days", "p90_los"
    )
    assert collect_multiset(long_stays_df) == collect_multiset(
        [(28, 27.0), (29, 27.0), (30, 27.0)]
    )


def test_stay_without_discharge_date_ends_care_episode(spark):
    source = make_single_department_source(
        spark,
        (1, "2024-01-01", "2024-01-09"),
        (1, "2024-01-05", None),
        (1, "2024-01-06", None),
        (None, "2024-01-01", None),
    )
    assert sorted(collect_tuples(readmissions.care_episodes(spark, source))) == [
        (1, 1, 1, date(2024, 1, 1), date(2024, 1, 9), 2, 16),
        (3, 1, 2, date(2024, 1, 6), None, 1, 0),
    ]


def test_survival_curve_censors_recent_discharges(spark):
    source = make_single_department_source(
        spark,
        (1, "2024-12-01", "2024-12-02"),
        (1, "2024-12-04", None),
        (2, "2024-12-01", "2024-12-28"),
        (3, "2024-11-01", "2024-11-02"),
        (3, "2024-11-12", None),
    )
    first_point, second_point = sorted(
        collect_tuples(readmissions.time_to_readmission(spark, source))
    )
    assert (first_point, second_point) == (
        ("Urgent", 2, 3, 1, pytest.approx(2 / 3)),
        ("Urgent", 10, 1, 1, 0.0),
    )
