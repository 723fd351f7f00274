"""Streaming jobs match the batch result after every run, regardless of arrival order, batch size or interruptions."""

import os

import numpy as np
import pytest

from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    collect_multiset,
    read_dataset,
    stop_at_call,
    collect_tuples,
    write_dataset,
)
from wardlens.schema import BILLING_FEED, ENCOUNTER_FEED, ENCOUNTERS
from wardlens.sources import releases
from wardlens.sources.change_table import ChangeTable
from wardlens.streaming import duckdb_sql
from wardlens.streaming.activity import (
    stream_department_activity,
    stream_monthly_admissions,
)
from wardlens.streaming.alerts import stream_readmission_alerts
from wardlens.streaming.billing import (
    stream_payer_collections,
    stream_unbilled_discharges,
)
from wardlens.streaming.ingest import read_ingested, stream_feed_ingest
from wardlens.streaming.runner import Pace

STREAMED_TABLES = {
    stream_feed_ingest: [ENCOUNTER_FEED],
    stream_monthly_admissions: [ENCOUNTERS],
    stream_department_activity: [ENCOUNTER_FEED],
    stream_readmission_alerts: [ENCOUNTERS],
    stream_payer_collections: [ENCOUNTER_FEED, BILLING_FEED],
    stream_unbilled_discharges: [ENCOUNTER_FEED, BILLING_FEED],
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_job_matches_reference_sql(result_of, extreme_dataset, job):
    result = result_of(job, extreme_dataset)
    assert_matches_sql(
        result, getattr(duckdb_sql, job.__name__.upper()), extreme_dataset
    )


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_job_resumes_with_out_of_order_data(spark, small, job, tmp_path, monkeypatch):
    reference_sql = getattr(duckdb_sql, job.__name__.upper())
    target = tmp_path / "out"
    tables = read_dataset(small)
    pending_batches = {}
    for table in STREAMED_TABLES[job]:
        rows = tables.pop(table.name)
        shuffled_indices = np.random.default_rng(1).permutation(len(rows))
        pending_batches[table] = [
            rows.take(indices) for indices in np.array_split(shuffled_indices, 3)
        ]
    source = write_dataset(
        tmp_path / "in",
        **tables,
        **{table.name: batches.pop() for table, batches in pending_batches.items()},
    )

    # Interrupt the job twice: before anything is committed, then just after the batch's first table is committed.
    with stop_at_call(monkeypatch, releases, "create_text", 1):
        job(spark, source, target)
    assert_matches_sql(job(spark, source, target), reference_sql, source)
    for table, batches in pending_batches.items():
        for batch in batches:
            append_parquet_file(tmp_path / "in", table, batch)
    with stop_at_call(monkeypatch, releases, "create_text", 1, after=True):
        job(spark, source, target, pace=Pace(files_per_batch=1))
    assert_matches_sql(
        job(spark, source, target, pace=Pace(files_per_batch=1)), reference_sql, small
    )


def test_ingest_reads_single_file_and_quarantines_invalid_rows(spark, small, tmp_path):
    stream_feed_ingest(spark, small, tmp_path)
    accepted, quarantine = (
        read_ingested(spark, tmp_path, name) for name in ("accepted", "quarantine")
    )
    assert set(collect_multiset(accepted.select("outcome"))) == {
        ("accepted",),
        ("delete",),
    }
    assert set(collect_multiset(quarantine.select("outcome"))) <= {
        ("missing",),
        ("date_order",),
        ("orphan",),
    }
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_arriving_encounter_replaces_alert(spark, tmp_path):
    def make_encounter(encounter_id, admit_day, discharge_day):
        return (
            encounter_id,
            7,
            1,
            1,
            f"2024-01-{admit_day:02d}",
            discharge_day and f"2024-01-{discharge_day:02d}",
        )

    def run_and_read_alerts():
        stream_readmission_alerts(spark, source, tmp_path / "out")
        alerts = ChangeTable.open(spark, tmp_path / "out/result").read()
        return collect_tuples(
            alerts.select("index_encounter_id", "return_encounter_id", "gap_days")
        )

    source = write_dataset(
        tmp_path / "in", encounters=[make_encounter(1, 1, 2), make_encounter(2, 20, 21)]
    )
    assert run_and_read_alerts() == [(1, 2, 18)]
    backdated_file = append_parquet_file(
        tmp_path / "in", ENCOUNTERS, [make_encounter(3, 10, None)]
    )
    os.utime(backdated_file, (1e9, 1e9))
    assert run_and_read_alerts() == [(1, 3, 8)]


def test_late_arriving_claim_within_deadline_retracts_unbilled_discharge(
    spark, tmp_path
):
    def make_discharge_event(encounter_id, day):
        return (
            encounter_id,
            encounter_id,
            False,
            f"{day}T12:00",
            f"{day}T12:00",
            1,
            1,
            1,
            "2025-01-01",
            day,
        )

    def append_claim_and_get_overdue_ids(*claim):
        append_parquet_file(tmp_path / "in", BILLING_FEED, [(*claim, "2025-02-01")])
        return sorted(
            row[0]
            for row in collect_tuples(
                stream_unbilled_discharges(spark, source, tmp_path / "out")
            )
        )

    source = write_dataset(
        tmp_path / "in",
        encounter_feed=[
            make_discharge_event(1, "2025-01-02"),
            make_discharge_event(2, "2025-01-03"),
        ],
    )
    assert append_claim_and_get_overdue_ids(1, 99, "2025-01-10T12:00") == [1]
    assert append_claim_and_get_overdue_ids(2, 99, "2025-01-10T12:00:00.000001") == [
        1,
        2,
    ]
    assert append_claim_and_get_overdue_ids(3, 1, "2025-01-09T12:00") == [2]


def test_removes_payer_with_no_remaining_claims(spark, tmp_path):
    patients = [
        (patient_id, *[None] * 6, payer)
        for patient_id, payer in ((1, "Old"), (2, "New"))
    ]
    claim = (1, 5, "2025-01-01", "2025-01-01", "9", "2", None)
    source = write_dataset(
        tmp_path / "in", patients=patients, encounters=[(5, 1)], billing_feed=[claim]
    )
    assert collect_tuples(
        stream_payer_collections(spark, source, tmp_path / "out")
    ) == [("Old", 1, 9, 2, 7)]
    append_parquet_file(
        tmp_path / "in", ENCOUNTER_FEED, [(1, 5, False, "2025-01-02", "2025-01-02", 2)]
    )
    assert collect_tuples(
        stream_payer_collections(spark, source, tmp_path / "out")
    ) == [("New", 1, 9, 2, 7)]
