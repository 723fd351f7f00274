"""Incremental jobs end where a full recomputation would, however they are cut, stopped or repeated."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    collect_multiset,
    create_df,
    read_dataset,
    stop_at_call,
    collect_tuples,
    write_dataset,
)
from wardlens import schema
from wardlens.hospital import open_hospital
from wardlens.incremental import duckdb_sql, feeds
from wardlens.incremental.claim_history import claim_status_history
from wardlens.incremental.closes import receivables_aging
from wardlens.incremental.merges import (
    MergedTable,
    merge_billing_feed,
    merge_encounter_feed,
)
from wardlens.incremental.refreshes import (
    refresh_monthly_revenue,
    refresh_readmission_flags,
)
from wardlens.session import run_concurrently
from wardlens.sources import releases

JOBS = [
    merge_encounter_feed,
    merge_billing_feed,
    refresh_monthly_revenue,
    refresh_readmission_flags,
    claim_status_history,
]
FEEDS = [schema.ENCOUNTER_FEED, schema.BILLING_FEED]


@pytest.mark.parametrize("job", [*JOBS, receivables_aging])
def test_job_matches_a_full_recomputation(result_of, extreme_dataset, job):
    result = result_of(job, extreme_dataset)
    assert_matches_sql(
        result, getattr(duckdb_sql, job.__name__.upper()), extreme_dataset
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_follows_a_growing_feed_through_a_stop_and_a_rerun(
    spark, small, job, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    statement = getattr(duckdb_sql, job.__name__.upper())
    target = tmp_path / "out"
    tables = read_dataset(small)
    in_january = pc.field("received_at") < datetime(2025, 2, 1)
    january = {feed.name: tables[feed.name].filter(in_january) for feed in FEEDS}
    source = write_dataset(tmp_path / "in", **tables | january)
    assert_matches_sql(job(spark, source, target), statement, source)

    for feed in FEEDS:
        append_parquet_file(
            tmp_path / "in", feed, tables[feed.name].filter(~in_january)
        )
    with stop_at_call(monkeypatch, releases, "create_text", 1):
        job(spark, source, target)
    for _ in range(2):
        assert_matches_sql(job(spark, source, target), statement, small)


def test_jobs_take_in_delayed_files_and_those_of_the_last_moment(
    spark, small, tmp_path
):
    tables = read_dataset(small)
    arrivals = [{}, {}, {}]
    for feed in FEEDS:
        rows = tables.pop(feed.name).sort_by("received_at")
        delayed, tied = (
            rows.filter(pc.equal(pc.bit_wise_and(rows["message_id"], 3), rest))
            for rest in (0, 1)
        )
        on_time = rows.filter(pc.greater(pc.bit_wise_and(rows["message_id"], 3), 1))
        last = on_time["received_at"][-1]
        tied = tied.set_column(
            feed.columns.index("received_at"), "received_at", pa.repeat(last, len(tied))
        )
        for files, rows in zip(
            arrivals,
            (on_time, delayed.filter(pc.less(delayed["received_at"], last)), tied),
        ):
            files[feed] = rows
    source = write_dataset(tmp_path / "in", **tables)
    for files in arrivals:
        for feed, rows in files.items():
            append_parquet_file(tmp_path / "in", feed, rows)
        results = run_concurrently(
            spark,
            lambda job: job(spark, source, tmp_path / job.__name__).toArrow(),
            JOBS,
        )
        for job, result in results.items():
            assert_matches_sql(
                result, getattr(duckdb_sql, job.__name__.upper()), source
            )


def test_stored_results_start_over_from_a_new_load(spark, tmp_path):
    def stay(number):
        return number, 7, 1, 1, f"2024-03-0{number}", f"2024-03-0{number}"

    def results():
        jobs = [refresh_monthly_revenue, merge_billing_feed, refresh_readmission_flags]
        return list(
            run_concurrently(
                spark,
                lambda job: collect_tuples(job(spark, source, tmp_path / job.__name__)),
                jobs,
            ).values()
        )

    source = write_dataset(tmp_path / "in", encounters=[stay(1)], billing=[(1, "10")])
    assert results()[0] == [(date(2024, 3, 1), 10, 10, 0, 10)]
    append_parquet_file(tmp_path / "in", schema.ENCOUNTERS, [stay(2)])
    append_parquet_file(tmp_path / "in", schema.BILLING, [(2, "100")])
    append_parquet_file(
        tmp_path / "in", schema.BILLING_FEED, [(1, 2, "2025-01-01", "2025-01-01", "5")]
    )
    append_parquet_file(
        tmp_path / "in",
        schema.ENCOUNTER_FEED,
        [(*make_encounter_message(1, 2, 1, 8), *stay(2)[2:])],
    )
    revenue, claims, flags = results()
    assert revenue == [(date(2024, 3, 1), 110, 15, -95, 15)]
    assert sorted((claim[1], claim[-1]) for claim in claims) == [
        (5, "updated"),
        (10, "kept"),
    ]
    assert flags == [(1, True, False)]


def test_a_close_knows_only_what_had_arrived(spark, tmp_path):
    source = write_dataset(
        tmp_path / "in",
        encounters=[(1, 7, 1, 1, "2024-11-28", "2024-12-01")],
        billing=[(1, "100", "20"), (1, "100", "20"), (None, "5"), (9, "5", "7")],
        billing_feed=[(1, 1, "2024-12-30", "2025-01-01T00:00", "100", "90")],
    )
    first = date(2024, 12, 31)
    second = date(2025, 1, 1)
    unchanged = [
        (day, None, *rest)
        for day in (first, second)
        for rest in (("undated", 1, 5), ("credit", 1, -2))
    ]
    receivables_aging(spark, source, tmp_path / "out", close_dates=[first])
    closes = receivables_aging(
        spark, source, tmp_path / "out", close_dates=[first, second, first]
    )
    assert collect_multiset(closes) == collect_multiset(
        [(first, None, "0-30", 1, 80), (second, None, "31-60", 1, 10), *unchanged]
    )


def make_encounter_message(number, encounter, day, patient):
    """An encounter message that changed on a day of January; without a patient it is a deletion."""
    return (
        number,
        encounter,
        patient is None,
        f"2025-01-{day:02d}",
        f"2025-02-{number:02d}",
        patient,
    )


def test_an_older_message_never_undoes_a_newer_one(spark, tmp_path):
    table = MergedTable(spark, tmp_path, schema.ENCOUNTERS)
    table.start_from(create_df(spark, schema.ENCOUNTERS, [(1, 10), (2, 20), (3, 30)]))

    def apply(*messages):
        table.apply(create_df(spark, schema.ENCOUNTER_FEED, messages))
        return sorted(
            collect_tuples(table.read().select("encounter_id", "patient_id", "origin"))
        )

    first = [
        make_encounter_message(1, 1, 5, None),
        make_encounter_message(2, 2, 5, 21),
        make_encounter_message(3, 4, 5, None),
    ]
    assert apply(*first) == apply(*first) == [(2, 21, "updated"), (3, 30, "kept")]
    table.stored.compact()
    late_or_tied = [
        make_encounter_message(4, 1, 4, 11),
        make_encounter_message(5, 2, 5, 22),
        make_encounter_message(6, 4, 4, 40),
    ]
    assert apply(*late_or_tied) == [(2, 22, "updated"), (3, 30, "kept")]
    assert apply(
        make_encounter_message(7, 1, 6, 12),
        make_encounter_message(8, 4, 6, 41),
        make_encounter_message(9, 2, 1, None),
    ) == [
        (1, 12, "updated"),
        (2, 22, "updated"),
        (3, 30, "kept"),
        (4, 41, "inserted"),
    ]


@pytest.mark.parametrize("as_files", [True, False])
def test_batches_cover_every_message_once_it_is_received(
    spark, tmp_path, monkeypatch, as_files
):
    monkeypatch.setattr(feeds, "PARTS_PER_INTAKE", 4)

    def unread_after(*numbers):
        append_parquet_file(
            tmp_path / "in",
            schema.ENCOUNTER_FEED,
            [make_encounter_message(number, 1, 1, 1) for number in numbers],
        )
        hospital = open_hospital(spark, tmp_path / "in")
        if not as_files:
            hospital = open_hospital(spark, {"encounter_feed": hospital.encounter_feed})
        batches = feeds.iter_unprocessed_batches(
            hospital, [schema.ENCOUNTER_FEED], str(tmp_path / "state"), 7
        )
        return [
            sorted(row[0] for row in collect_tuples(messages))
            for _, messages in batches
        ]

    assert unread_after(2, 3, 4, 28) == [[2, 3, 4], [], [], [], [], [], [28]]
    assert unread_after() == []
    assert unread_after(1) == [[1]]


def test_a_neighbour_moving_away_changes_a_flag(spark):
    stays = [
        (1, 7, 1, 1, "2024-01-01", "2024-01-02"),
        (2, 7, 1, 1, "2024-01-10", "2024-01-11"),
    ]
    moved = (*make_encounter_message(1, 2, 1, 8), 1, 1, "2024-01-10", "2024-01-11")
    source = {
        "encounters": create_df(spark, schema.ENCOUNTERS, stays),
        "encounter_feed": create_df(
            spark, schema.ENCOUNTER_FEED, [moved, make_encounter_message(2, 9, 1, None)]
        ),
    }
    assert collect_tuples(refresh_readmission_flags(spark, source)) == [
        (1, True, False)
    ]


def test_a_late_message_splits_a_stored_period(spark):
    messages = [
        (1, 5, "2025-01-01", "2025-01-01", "9", "0", "0", "Pending"),
        (2, 5, "2025-01-03", "2025-01-03", "9", "1", None, "Pending"),
        (3, 5, "2025-01-02", "2025-01-20", "9", "9", "0", None),
    ]
    periods = claim_status_history(
        spark,
        {"billing_feed": create_df(spark, schema.BILLING_FEED, messages * 2)},
        batches=2,
    )
    first, second, third = (datetime(2025, 1, day) for day in (1, 2, 3))
    assert sorted(collect_tuples(periods)) == [
        (5, 1, "Pending", first, second, 1, 9),
        (5, 2, None, second, third, 1, 0),
        (5, 3, "Pending", third, None, 1, 8),
    ]
