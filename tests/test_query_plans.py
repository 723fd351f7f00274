"""Tests for the physical plan properties that let reports scale to 1000x the data volume."""

import re

import pytest

from tests.support import get_final_plan
from tests.test_analyses import SORTED_REPORTS
from tests.test_marts import MARTS
from tests.test_quality import AUDITS
from wardlens.analyses import providers, readmissions, revenue, stays
from wardlens.analyses.headlines import headline_top_diagnoses
from wardlens.hospital import Hospital, open_hospital
from wardlens.marts.encounters import build_encounter_mart
from wardlens.marts.treatments import procedure_timing
from wardlens.mining.sketches import approx_charge_percentiles
from wardlens.models.fitting import with_admission_features
from wardlens.quality.screening import validate_foreign_keys, validate_rows
from wardlens.schema import ENCOUNTERS
from wardlens.synthetic.tables import generate_tables


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcast joins and lowering the AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.parametrize("report", [*SORTED_REPORTS, *MARTS, *AUDITS])
def test_plan_has_no_python_udfs_cross_joins_or_unbounded_broadcasts(
    spark, small, as_if_large, report
):
    plan = get_physical_plan(report(spark, small))
    assert not re.search("Python|Pandas|InArrow|CartesianProduct|NestedLoop", plan)
    # Only sliced window offsets may be broadcast explicitly, because their row count is bounded.
    assert all("_slice" in join for join in re.findall("BroadcastHashJoin.*", plan))


def test_scans_prune_columns_and_push_down_filters(spark, small, as_if_large):
    assert "ReadSchema: struct<admit_date:date>" in get_physical_plan(
        stays.monthly_admissions(spark, small)
    )
    diagnoses_plan = get_physical_plan(headline_top_diagnoses(spark, small))
    assert (
        "EqualTo(is_primary,true)" in diagnoses_plan
        and "icd10_code" not in diagnoses_plan
    )


@pytest.mark.parametrize(
    "report", [providers.provider_leaderboard, stays.los_by_department]
)
def test_encounters_are_aggregated_before_first_shuffle(
    spark, small, as_if_large, report
):
    plan_above_scan = re.split(
        r"FileScan.*encounters\.parquet", get_physical_plan(report(spark, small))
    )[0]
    assert "partial_count" in plan_above_scan.rsplit("Exchange", 1)[1]


@pytest.mark.parametrize(
    "report", [readmissions.readmission_rate, revenue.spend_quartiles]
)
def test_large_windows_are_partitioned_by_slice(spark, awkward, report):
    windows = re.findall(r"Window \[.*", get_physical_plan(report(spark, awkward)))
    # Exclude the windows that compute offsets, since they process only one row per slice.
    row_level_windows = [
        window for window in windows if not re.search("_before|_overall", window)
    ]
    assert row_level_windows and all(
        re.search(r"\], \[[^\]]*_slice#\d+\]", window) for window in row_level_windows
    )


@pytest.mark.parametrize(
    "report",
    [
        procedure_timing,
        approx_charge_percentiles,
        lambda _, hospital: build_encounter_mart(hospital),
        lambda _, hospital: validate_foreign_keys(
            validate_rows(hospital.encounters, ENCOUNTERS), ENCOUNTERS, hospital
        ),
        lambda _, hospital: with_admission_features(hospital.encounters, hospital),
    ],
)
def test_row_level_joins_split_skewed_partitions(spark, awkward, as_if_large, report):
    assert "skew=true" in get_final_plan(report(spark, open_hospital(spark, awkward)))


def test_next_admissions_scans_encounters_once(spark, awkward):
    assert (
        get_physical_plan(open_hospital(spark, awkward).next_admissions).count(
            "FileScan"
        )
        == 1
    )


def test_claims_with_unique_keys_are_shuffled_once(spark, small, as_if_large):
    hospital = Hospital(open_hospital(spark, small).table, unique_keys=True)
    assert get_physical_plan(hospital.billed_encounters).count("Exchange") == 2


def test_synthetic_data_is_generated_without_shuffle(spark):
    assert not any(
        "Exchange" in get_physical_plan(df)
        for df in generate_tables(spark, 10**9, 1000, seed=1).values()
    )
