"""Shared fixtures: the Spark session and the three datasets used by most job tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import ALL_TABLES, append_parquet_file, write_dataset
from wardlens.session import build_session

# Columns skewed in the ``awkward`` dataset: one hot value is assigned to a third of the rows.
SKEWED_COLUMNS = {
    "providers": ["department_id"],
    "patients": ["birth_date", "last_name", "insurance_provider"],
    "encounters": ["patient_id", "provider_id", "admit_date"],
    "diagnoses": ["encounter_id", "icd10_code"],
    "procedure_log": ["encounter_id"],
    "prescriptions": ["encounter_id"],
    "billing": ["encounter_id", "total_charge"],
    "encounter_feed": ["encounter_id", "changed_at"],
    "billing_feed": ["encounter_id", "changed_at"],
}
# Source system guarantees: columns that are never null, and tables that never receive duplicate rows.
NON_NULL_COLUMNS = {
    "billing": [],
    "csv_lines": ["line_id", "delivery", "table_name", "line_no", "line_text"],
    "encounter_feed": [
        "message_id",
        "encounter_id",
        "is_delete",
        "changed_at",
        "received_at",
    ],
    "billing_feed": ["message_id", "encounter_id", "changed_at", "received_at"],
}
TABLES_WITHOUT_DUPLICATES = {
    "departments",
    "providers",
    "patients",
    "encounters",
    "csv_lines",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_folder():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def typical(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward(typical, tmp_path_factory):
    """Shuffle the ``typical`` tables across several files, adding hot keys and many more nulls and duplicates."""
    rng = np.random.default_rng(7)
    data_dir = tmp_path_factory.mktemp("awkward")
    for table in ALL_TABLES:
        rows = pq.read_table(Path(typical) / f"{table.name}.parquet")
        # Deduplicate first: rows are mutated independently, so existing duplicates would no longer be identical.
        rows = rows.group_by(table.columns, use_threads=False).aggregate([])
        columns = {name: rows[name].combine_chunks() for name in table.columns}
        for name in SKEWED_COLUMNS.get(table.name, []):
            hot_value = columns[name].drop_null()[len(rows) // 2]
            columns[name] = pc.if_else(
                rng.random(len(rows)) < 1 / 3, hot_value, columns[name]
            )
        for name in table.columns:
            if name not in NON_NULL_COLUMNS.get(table.name, [table.key]):
                columns[name] = pc.if_else(
                    rng.random(len(rows)) < 0.04, None, columns[name]
                )
        duplicate_indices = rng.integers(
            len(rows),
            size=0 if table.name in TABLES_WITHOUT_DUPLICATES else len(rows) // 10,
        )
        for row_indices in np.array_split(
            rng.permutation(np.append(np.arange(len(rows)), duplicate_indices)), 3
        ):
            append_parquet_file(data_dir, table, pa.table(columns).take(row_indices))
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward", "empty"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["awkward", "empty"])
def extreme_dataset(request):
    """Provide only the edge-case datasets, for slower jobs that other tests already run on typical data."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started_jobs():
    return {}


@pytest.fixture
def result_of(spark, request, started_jobs):
    """Return a function that collects ``job(spark, data_dir)`` as an Arrow table, for tests parametrized by ``job``.

    A single job leaves most cores idle on small data, so all of the test's selected jobs run concurrently.
    """
    cases = (
        item for item in request.session.items if item.function is request.function
    )
    jobs = dict.fromkeys(case.callspec.params["job"] for case in cases)

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    def get_result(job, data_dir):
        if (job, data_dir) not in started_jobs:
            with ThreadPoolExecutor(4) as pool:
                started_jobs.update(
                    {
                        (job_fn, data_dir): pool.submit(run_job, job_fn, data_dir)
                        for job_fn in jobs
                    }
                )
        return started_jobs[job, data_dir].result()

    return get_result
