"""Tests that reads, checks and loads shuffle only the rows that must be co-located. All records are synthetic."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    VALID_ROWS,
    assert_matches_sql,
    collect_multiset,
    reference_page_rank,
    get_final_plan,
    create_df,
    count_shuffled_rows,
    write_dataset,
)
from wardlens.hospital import open_hospital
from wardlens.operators import id_sets
from wardlens.operators.graphs import page_rank
from wardlens.plans.duckdb_sql import REBUILD_WAREHOUSE
from wardlens.plans.warehouse import rebuild_warehouse
from wardlens.quality import audits, checks, duckdb_sql
from wardlens.quality.screening import validate_foreign_keys, validate_rows
from wardlens.schema import DIAGNOSES
from wardlens.sources.csv_records import read_records

ROWS = 6400


@pytest.fixture
def shuffled(monkeypatch):
    """Return a function that counts the rows shuffled for a DataFrame, including intermediate Parquet writes."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        shuffle_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return lambda df: count_shuffled_rows(df) + sum(shuffle_counts)


def test_only_multiline_records_are_shuffled(spark, tmp_path, configure, shuffled):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    texts = [f"{i},plain" if i % 500 else f'{i},"a\nb\nc\nd"' for i in range(ROWS)]
    (tmp_path / "notes.csv").write_text("\n".join(texts))
    records_df = read_records(spark, [str(tmp_path)]).select("record_no", "record_text")
    assert shuffled(records_df) < ROWS / 20
    assert collect_multiset(records_df) == collect_multiset(
        list(enumerate(texts, start=1))
    )


def test_materialized_lines_are_much_smaller_than_source_file(spark, tmp_path):
    csv_path = tmp_path / "prescriptions.csv"
    csv_path.write_text(
        "".join(f"{10**9 + i},{i // 3},Syrup {i % 7},Oral\n" for i in range(50_000))
    )
    materialized_files = [
        Path(urlparse(uri).path)
        for uri in read_records(spark, [str(csv_path)]).inputFiles()
    ]
    assert (
        sum(part.stat().st_size for part in materialized_files)
        < csv_path.stat().st_size / 10
    )


def test_duplicate_key_check_avoids_shuffling_unique_keys(spark, shuffled):
    duplicate_keys = range(0, ROWS, 100)
    invalid_keys_df = checks.find_invalid_keys(
        create_df(
            spark,
            "id long",
            [(key,) for key in sorted([*range(ROWS), *duplicate_keys])],
        ),
        "id",
    )
    assert shuffled(invalid_keys_df) < ROWS / 10
    assert collect_multiset(invalid_keys_df) == collect_multiset(
        [(key, 2) for key in duplicate_keys]
    )


def generate_edge_case_keys(seed, key_type):
    """Generate dense, sparse, negative, boundary and null keys, each occurring up to five times."""
    rng = random.Random(seed)
    keys = [*range(-300, 300), *(rng.randrange(-(2**63), 2**63) for _ in range(50))]
    sampled_keys = [
        key
        for key in keys
        for _ in range(rng.choices(range(6), [20, 200, 10, 1, 1, 1])[0])
    ]
    return [
        *map(
            key_type,
            sampled_keys + [-(2**63), 2**63 - 1] * seed + [1000] * 3 + [2000] * 4,
        ),
        None,
    ]


KEY_CASES = [
    ("long", int, id_sets.MAX_BROADCAST_WORDS),
    ("long", int, 0),
    ("string", str, 0),
]


@pytest.mark.parametrize(("data_type", "kind", "words"), KEY_CASES)
def test_duplicate_key_counts_are_exact(
    spark, monkeypatch, configure, data_type, kind, words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(id_sets, "MAX_BROADCAST_WORDS", words)
    keys = generate_edge_case_keys(2, kind)
    invalid_keys_df = checks.find_invalid_keys(
        create_df(spark, f"id {data_type}", zip(keys)), "id"
    )
    assert collect_multiset(invalid_keys_df) == collect_multiset(
        [
            (key, count)
            for key, count in Counter(keys).items()
            if key is None or count > 1
        ]
    )


@pytest.mark.parametrize(("data_type", "kind", "words"), KEY_CASES)
def test_orphan_key_counts_are_exact(
    spark, monkeypatch, configure, data_type, kind, words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(id_sets, "MAX_BROADCAST_WORDS", words)
    foreign_keys = generate_edge_case_keys(2, kind)
    parent_keys = generate_edge_case_keys(0, kind)
    child_df = create_df(spark, f"parent {data_type}", zip(foreign_keys))
    parent_df = create_df(spark, f"id {data_type}", zip(parent_keys))
    expected = [
        (key, count)
        for key, count in Counter(foreign_keys).items()
        if key not in parent_keys
    ]
    assert collect_multiset(
        checks.check_foreign_key(child_df, "parent", parent_df, "id")
    ) == collect_multiset(expected)


@pytest.fixture(scope="module")
def mostly_valid(tmp_path_factory):
    """Write many encounters with one diagnosis each, plus a duplicate, a conflicting and an orphaned diagnosis."""
    encounters = [
        (encounter_id, *VALID_ROWS["encounters"][0][1:]) for encounter_id in range(ROWS)
    ]
    diagnoses = [(key, key, "X1", "Cough", True) for key in [*range(ROWS + 1), 7]] + [
        (9, 9, "X2", "Flu", True)
    ]
    tables = VALID_ROWS | {"encounters": encounters, "diagnoses": diagnoses}
    return write_dataset(tmp_path_factory.mktemp("mostly_valid"), **tables)


def test_validation_shuffles_far_fewer_rows_than_it_reads(
    spark, mostly_valid, shuffled
):
    report_df = audits.validate_dataset(spark, mostly_valid)
    assert shuffled(report_df) < ROWS / 4
    assert_matches_sql(report_df, duckdb_sql.VALIDATE_DATASET, mostly_valid)


def test_warehouse_rebuild_avoids_shuffling_rows_with_unique_keys(
    spark, mostly_valid, shuffled
):
    audit_df = rebuild_warehouse(spark, mostly_valid)
    assert shuffled(audit_df) < ROWS / 4
    assert_matches_sql(audit_df, REBUILD_WAREHOUSE, mostly_valid)


def test_page_rank_iterations_do_not_broadcast_scores(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_final_plan(writer._df))
        or original_write(writer, path),
    )
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1)]
    nodes_df = spark.range(4).toDF("node")
    edges_df = create_df(spark, "src long, dst long, weight long", edges)
    ranks_df = page_rank(nodes_df, edges_df, damping=0.2, tolerance=1e-3).orderBy(
        "node"
    )
    assert [row.score for row in ranks_df.collect()] == pytest.approx(
        reference_page_rank(range(4), edges, 0.2), abs=1e-3
    )
    iteration_plans = [
        plan.split("InMemoryTableScan")[0]
        for plan in plans
        if "InMemoryTableScan" in plan
    ]
    assert len(iteration_plans) > 1 and all(
        plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
        for plan in iteration_plans
    )


def test_foreign_key_check_avoids_shuffling_matched_keys(spark, mostly_valid, shuffled):
    orphans_df = audits.check_foreign_keys(spark, mostly_valid)
    assert shuffled(orphans_df) < ROWS / 4
    assert collect_multiset(orphans_df) == collect_multiset(
        [("diagnoses", "encounter_id", ROWS, 1)]
    )


def test_child_rows_are_not_shuffled_when_parent_exceeds_broadcast_threshold(
    spark, mostly_valid, configure, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    hospital = open_hospital(spark, mostly_valid)
    validated_df = validate_foreign_keys(
        validate_rows(hospital.diagnoses, DIAGNOSES),
        DIAGNOSES,
        hospital,
        whole_parents=True,
    )
    assert shuffled(validated_df) < ROWS / 20
    assert collect_multiset(
        validated_df.select("diagnosis_id", "fault").dropna()
    ) == collect_multiset([(ROWS, "orphan")])
