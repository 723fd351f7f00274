"""Tests for the models: holdout accuracy, data leakage and scoring coverage."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    collect_multiset,
    query_duckdb,
    collect_tuples,
    write_dataset,
)
from wardlens.duckdb_sql import ENCOUNTER_AMOUNTS_CTE, READMISSION_GAPS_CTE, STAYS_CTE
from wardlens.hospital import open_hospital
from wardlens.models import duckdb_sql
from wardlens.models.charges import charge_regression
from wardlens.models.forecast import admissions_forecast
from wardlens.models.readmission_risk import (
    build_discharge_features,
    readmission_risk_model,
)
from wardlens.models.segments import (
    Segmentation,
    build_patient_profiles,
    patient_segments,
)
from wardlens.models.stay_length import los_model
from wardlens.schema import CORE_TABLES
from wardlens.sources.releases import get_current_release


def make_source_with_encounters(spark, folder, transform):
    """Return the core tables by name, with `transform` applied to the encounters."""
    hospital = open_hospital(spark, folder)
    return {table.name: hospital.table(table) for table in CORE_TABLES} | {
        "encounters": transform(hospital.encounters)
    }


def test_readmission_risk_meets_auc_and_calibration_thresholds(
    spark, typical, tmp_path
):
    scores = readmission_risk_model(spark, typical, tmp_path)
    holdout_sql = f"WITH {READMISSION_GAPS_CTE} SELECT encounter_id, came_back AS readmitted FROM gaps"
    holdout_sql += " WHERE patient_id NOTNULL AND admit_date NOTNULL AND discharge_date BETWEEN '2024-07-01' AND '2024-12-01'"
    assert_matches_sql(scores.drop("risk"), holdout_sql, typical)

    _, readmitted, risk = map(np.array, zip(*collect_tuples(scores)))
    ranks = pd.Series(risk).rank()
    positives = readmitted.sum()
    auc = (ranks[readmitted].mean() - (positives + 1) / 2) / (len(risk) - positives)
    assert (
        auc >= 0.62
        and abs(risk.mean() - readmitted.mean()) < 0.1
        and 0 < risk.min() < risk.max() < 1
    )
    assert get_current_release(spark, tmp_path).notes[
        "area_under_roc"
    ] == pytest.approx(auc, abs=1e-3)


def test_risk_features_do_not_depend_on_later_encounters(spark, awkward):
    truncated_source = make_source_with_encounters(
        spark, awkward, lambda df: df.where("admit_date < '2024-03-01'")
    )
    truncated_features = collect_multiset(
        build_discharge_features(open_hospital(spark, truncated_source)).drop("label")
    )
    assert truncated_features and truncated_features <= collect_multiset(
        build_discharge_features(open_hospital(spark, awkward)).drop("label")
    )


def test_los_model_beats_median_baseline_without_target_leakage(
    spark, typical, tmp_path
):
    predictions = los_model(spark, typical, tmp_path)
    holdout_sql = f"WITH {STAYS_CTE} SELECT encounter_id, los AS los_days FROM stays"
    holdout_sql += " WHERE los >= 0 AND admit_date >= '2024-07-01'"
    assert_matches_sql(predictions.drop("predicted_days"), holdout_sql, typical)

    median_sql = f"WITH {STAYS_CTE} SELECT median(los) FROM stays WHERE los >= 0 AND discharge_date < '2024-07-01'"
    ((median,),) = query_duckdb(typical, median_sql)
    _, actual, predicted = map(np.array, zip(*sorted(collect_tuples(predictions))))
    mae = np.abs(predicted - actual).mean()
    assert mae <= 0.9 * np.abs(median - actual).mean() and predicted.min() >= 0
    assert get_current_release(spark, tmp_path).notes[
        "mean_absolute_error"
    ] == pytest.approx(mae)

    is_scored = F.expr("admit_date >= '2024-07-01' AND discharge_date >= admit_date")
    delayed_discharge = F.when(is_scored, F.date_add("discharge_date", 50)).otherwise(
        F.col("discharge_date")
    )
    perturbed_predictions = los_model(
        spark,
        make_source_with_encounters(
            spark,
            typical,
            lambda df: df.withColumn("discharge_date", delayed_discharge),
        ),
    )
    assert [
        row[2] for row in sorted(collect_tuples(perturbed_predictions))
    ] == pytest.approx(predicted, abs=1e-6)


@pytest.mark.parametrize("model", [readmission_risk_model, los_model])
def test_minimal_encounter_is_scored_without_training_data(
    spark, tmp_path, model, caplog
):
    source = write_dataset(
        tmp_path, encounters=[(1, 5, None, None, "2024-08-01", "2024-08-03")]
    )
    ((encounter_id, _, score),) = collect_tuples(model(spark, source))
    assert encounter_id == 1 and 0 <= score <= 1
    assert "placeholder" in caplog.text


@pytest.mark.parametrize(
    ("model", "expected"), [(readmission_risk_model, 0), (los_model, 6)]
)
def test_model_uses_no_placeholder_when_training_data_exists(
    spark, tmp_path, model, expected, caplog
):
    stays = [
        (1, 5, None, None, "2024-08-01", "2024-08-03"),
        (2, 6, None, None, "2024-01-01", "2024-01-07"),
    ]
    ((_, _, score),) = collect_tuples(
        model(spark, write_dataset(tmp_path, encounters=stays))
    )
    assert score == pytest.approx(expected) and "placeholder" not in caplog.text


def test_charge_regression_matches_sql(spark, dataset):
    assert_matches_sql(
        charge_regression(spark, dataset), duckdb_sql.CHARGE_REGRESSION, dataset
    )


def test_charge_regression_recovers_coefficients_unless_features_are_collinear(
    spark, tmp_path
):
    cases = [(1, n % 7 + 1, n % 3) for n in range(60)] + [
        (2, 3 * (n % 4) + 1, n % 4) for n in range(60)
    ]
    admit_date = date(2024, 1, 1)
    source = write_dataset(
        tmp_path,
        departments=[(1,), (2,)],
        encounters=[
            (n, 1, 1, dept_id, admit_date, admit_date + timedelta(days))
            for n, (dept_id, days, _) in enumerate(cases)
        ],
        procedure_log=[
            (10 * n + i, n)
            for n, (*_, procedure_count) in enumerate(cases)
            for i in range(procedure_count)
        ],
        billing=[
            (n, str(100 + 20 * days + 3 * procedure_count))
            for n, (_, days, procedure_count) in enumerate(cases)
        ],
    )
    exact_fit, collinear_fit = sorted(collect_tuples(charge_regression(spark, source)))
    assert exact_fit == pytest.approx((1, 60, 100, 20, 3, 0), abs=1e-9)
    assert collinear_fit == (2, 60, None, None, None, None)


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_segments_are_compact_ordered_and_reproducible_from_saved_model(
    spark, request, data, tmp_path
):
    source = request.getfixturevalue(data)
    segments = patient_segments(spark, source, tmp_path)
    profiles_sql = f"""WITH {STAYS_CTE}, {ENCOUNTER_AMOUNTS_CTE}
        SELECT patient_id, count(*) AS encounters, coalesce(sum(los) FILTER (los > 0), 0)::BIGINT AS bed_days,
            coalesce(sum(charge), 0)::DECIMAL(22, 2) AS lifetime_billed
        FROM stays LEFT JOIN encounter_money USING (encounter_id) WHERE patient_id NOTNULL GROUP BY 1"""
    assert_matches_sql(segments.drop("segment"), profiles_sql, source)

    rows = np.array(collect_tuples(segments), dtype=float)
    features = np.log1p(rows[:, 1:4].clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_masks = [rows[:, 4] == segment for segment in (1, 2, 3, 4)]
    assert (
        sum(
            ((features[mask] - features[mask].mean(axis=0)) ** 2).sum()
            for mask in segment_masks
        )
        <= 0.4 * (features**2).sum()
    )
    assert np.all(np.diff([rows[mask, 3].mean() for mask in segment_masks]) > 0)

    segment_col = Segmentation.load(spark, tmp_path).segment()
    assert collect_multiset(
        build_patient_profiles(open_hospital(spark, source)).withColumn(
            "segment", segment_col
        )
    ) == collect_multiset(segments)


@pytest.mark.parametrize("visits", [[], [1, 2], [1, 2, 2]])
def test_fewer_distinct_profiles_than_segments(spark, tmp_path, visits):
    segments = patient_segments(
        spark, write_dataset(tmp_path, encounters=list(enumerate(visits)))
    )
    assert dict(collect_tuples(segments.select("patient_id", "segment"))) == Counter(
        visits
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, typical):
    cutoff_date = date(2024, 12, 3)
    admission_counts = Counter(
        query_duckdb(typical, "SELECT department_id, admit_date FROM encounters")
    )
    rows = sorted(collect_tuples(admissions_forecast(spark, typical)))
    dept_ids = [
        dept_id
        for (dept_id,) in query_duckdb(
            typical, "SELECT department_id FROM departments ORDER BY 1"
        )
    ]
    forecast_dates = [cutoff_date + timedelta(horizon) for horizon in range(1, 29)]
    assert [row[:3] for row in rows] == [
        (dept_id, day, admission_counts[dept_id, day])
        for dept_id in dept_ids
        for day in forecast_dates
    ]

    def predict_seasonal_naive(dept_id, day):
        return admission_counts[
            dept_id, cutoff_date - timedelta((cutoff_date - day).days % 7)
        ]

    naive_error = sum(
        (predict_seasonal_naive(dept_id, day) - actual) ** 2
        for dept_id, day, actual, _ in rows
    )
    assert (
        sum((forecast - actual) ** 2 for *_, actual, forecast in rows)
        <= 0.9 * naive_error
    )
    depts_with_history = {
        dept_id for dept_id, day in admission_counts if day and day <= cutoff_date
    }
    assert all(
        forecast >= 0 if dept_id in depts_with_history else forecast == 0
        for dept_id, *_, forecast in rows
    )

    truncated_source = make_source_with_encounters(
        spark,
        typical,
        lambda encounters: encounters.where(F.col("admit_date") <= cutoff_date),
    )
    assert [
        row[3]
        for row in sorted(collect_tuples(admissions_forecast(spark, truncated_source)))
    ] == [row[3] for row in rows]


def test_forecast_is_zero_without_admission_history(spark, tmp_path):
    source = write_dataset(
        tmp_path, departments=[(1,)], encounters=[(1, 1, 1, 1, "2024-12-04")]
    )
    assert collect_multiset(
        admissions_forecast(spark, source).select("admissions", "forecast")
    ) == collect_multiset([(1, 0)] + [(0, 0)] * 27)
