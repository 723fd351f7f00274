"""Tests for child table aggregation in the encounter mart. All records are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    VALID_ROWS,
    collect_multiset,
    get_final_plan,
    create_df,
    count_shuffled_rows,
    write_dataset,
)
from wardlens.hospital import open_hospital
from wardlens.marts.encounters import build_encounter_mart
from wardlens.operators.distinct import count_distinct_rows


def test_diagnoses_and_treatments_are_shuffled_once(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    child_rows = [(key, key) for key in range(2000)]
    tables = VALID_ROWS | {
        "diagnoses": child_rows,
        "procedure_log": child_rows,
        "prescriptions": child_rows,
    }
    mart_df = build_encounter_mart(
        open_hospital(spark, write_dataset(tmp_path, **tables))
    )
    assert count_shuffled_rows(mart_df) < 3.1 * len(child_rows)


def test_mart_handles_duplicate_rows_null_ids_and_duplicate_ids(spark, tmp_path):
    diagnoses = [
        (5, 1, "B", "x", True),
        (5, 1, "B", "y", True),
        (5, 1, "C", "x", False),
        (4, 1, "A", "x", None),
    ]
    diagnoses += [
        (None, 1, "N", "x", True),
        (6, None, "D", "x", True),
        (7, 2, None, "x", True),
        (8, 2, "E", "x", True),
    ]
    treatments = [(1, 1), (1, 1), (2, 1), (None, 1), (None, 2), (1, 3), (3, None)]
    tables = {
        "diagnoses": diagnoses,
        "procedure_log": treatments,
        "prescriptions": treatments,
    }
    mart_df = build_encounter_mart(
        open_hospital(
            spark, write_dataset(tmp_path, encounters=[(1,), (2,), (3,)], **tables)
        )
    )
    counts_df = mart_df.select(
        "encounter_id",
        "primary_code",
        "diagnosis_count",
        "procedure_count",
        "prescription_count",
    )
    assert collect_multiset(counts_df) == collect_multiset(
        [(1, "B", 4, 2, 2), (2, None, 2, 0, 0), (3, None, 0, 1, 1)]
    )


@pytest.mark.parametrize("distinct", [1, 5000])
def test_skewed_key_bypasses_window(spark, distinct):
    rows = [(-1, i % distinct) for i in range(10_000)] + [
        (key, 7) for key in range(3000)
    ] * 2
    counts_df = count_distinct_rows(
        create_df(spark, "key long, id long", rows), "key", "ids", least=F.min("id")
    )
    assert "hashpartitioning(key" in get_final_plan(
        counts_df
    ) and "Union" in get_final_plan(counts_df)
    assert collect_multiset(counts_df) == collect_multiset(
        [(-1, distinct, 0), *((key, 1, 7) for key in range(3000))]
    )
