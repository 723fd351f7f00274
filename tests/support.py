"""Helpers for building small tables and for comparing Spark's results with DuckDB's."""

import itertools
import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from wardlens import schema
from wardlens.schema import Table

ALL_TABLES = (
    *schema.CORE_TABLES,
    schema.CSV_LINES,
    schema.ENCOUNTER_FEED,
    schema.BILLING_FEED,
)

# Minimal dataset that satisfies every constraint. All people and records are synthetic.
VALID_ROWS = {
    "departments": [(1, "Ward", "Inpatient", 2)],
    "providers": [(1, "Bo", "Li", "Ward", 1, "2015-01-01")],
    "patients": [
        (1, "Ana", "Ruiz", "F", "1980-05-05", "Alton", "MA", "Payer", "2020-01-01")
    ],
    "encounters": [(1, 1, 1, 1, "2024-01-01", "2024-01-03", "Urgent", "Home")],
    "diagnoses": [(1, 1, "X1", "Cough", True)],
    "procedure_log": [(1, 1, "Scan", "2024-01-02")],
    "prescriptions": [(1, 1, "Syrup", "Oral")],
    "billing": [(1, "100.00", "80.00", "10.00", "Paid")],
}

_STRING_PARSERS = {
    schema.DATE: date.fromisoformat,
    schema.TIME: datetime.fromisoformat,
    schema.MONEY: Decimal,
}


def create_arrow_table(spark_schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples, parsing date, timestamp and decimal strings and null-padding short rows."""
    records = [
        {
            field.name: (
                _STRING_PARSERS.get(field.dataType, str)(value)
                if isinstance(value, str)
                else value
            )
            for field, value in zip(spark_schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark: SparkSession, table_schema: Table | str, rows) -> DataFrame:
    """Create a DataFrame with the schema of a table definition or DDL string."""
    table_schema = (
        table_schema.schema
        if isinstance(table_schema, Table)
        else DataType.fromDDL(table_schema)
    )
    return spark.createDataFrame(create_arrow_table(table_schema, rows), table_schema)


def append_parquet_file(dataset_dir: Path, table: Table, rows) -> Path:
    """Append one Parquet file to a table's directory to simulate a feed, and return its path."""
    table_dir = dataset_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else create_arrow_table(table.schema, rows)
    )
    file_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(arrow_table, file_path)
    return file_path


def write_dataset(dataset_dir: Path, **rows) -> str:
    """Write a dataset from rows keyed by table name and return its path. Omitted tables are written empty."""
    for table in ALL_TABLES:
        append_parquet_file(dataset_dir, table, rows.get(table.name, []))
    return str(dataset_dir)


def read_dataset(dataset_dir) -> dict[str, pa.Table]:
    """Read a dataset into Arrow tables keyed by table name."""
    return {
        table.name: pq.read_table(Path(dataset_dir) / f"{table.name}.parquet")
        for table in ALL_TABLES
    }


def build_csv_lines(table: Table, rows, *, reverse: bool = False) -> list[str]:
    """Return the CSV header and data lines. Values must not require quoting."""
    return [
        ",".join(map(str, reversed(row) if reverse else row))
        for row in [table.columns, *rows]
    ]


def build_delivery_rows(deliveries: dict[str, dict[str, list]]) -> list[tuple]:
    """Build ``csv_lines`` rows from lines keyed by delivery and table name. ``None`` marks a missing line."""
    lines = [
        (delivery, name, line_no, text)
        for delivery, tables in deliveries.items()
        for name, texts in tables.items()
        for line_no, text in enumerate(texts, start=1)
        if text is not None
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


@contextmanager
def stop_at_call(monkeypatch, module, name: str, number: int, *, after: bool = False):
    """Inject a failure before (or ``after``) call ``number`` of ``module.name`` and expect the block to raise it."""
    original = getattr(module, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        call_number = next(call_counter)
        if call_number < number:
            return original(*args, **kwargs)
        if after and call_number == number:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(module, name, inject_failure)
        yield


def connect_duckdb(dataset_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(dataset_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(path.stem)
    return connection


def query_duckdb(dataset_dir, query: str) -> list[tuple]:
    """Run a DuckDB query against a dataset and return the rows."""
    with connect_duckdb(dataset_dir) as connection:
        return connection.sql(query).fetchall()


def collect_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(rows).columns)))


def collect_multiset(rows) -> Counter:
    """Collect rows into a multiset for order-insensitive comparison."""
    return Counter(rows if isinstance(rows, list) else collect_tuples(rows))


def assert_matches_sql(
    result: DataFrame | pa.Table, query: str, dataset_dir, *, in_order: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB result, comparing doubles with a tolerance."""
    with connect_duckdb(dataset_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual = _to_arrow(result)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = collect_tuples(actual)
    expected_rows = collect_tuples(expected)
    if not in_order:
        actual_rows.sort(key=_non_float_sort_key)
        expected_rows.sort(key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        num_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return num_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_scanned_files(df: DataFrame) -> int:
    """Count the Parquet files a DataFrame scans after partition and bucket pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(
        len(partition.files())
        for scan in scans
        for partition in scan.inputRDD().partitions()
    )


def reference_page_rank(nodes, edges, damping: float) -> list[float]:
    """Compute PageRank for ``nodes`` by solving the linear system of the (source, destination, weight) ``edges``."""
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(index), len(index)))
    for source, destination, weight in edges:
        weights[index[destination], index[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(index)) - damping * weights / weights.sum(axis=0),
        np.ones(len(index)),
    )
    return list(scores / scores.sum())


def _to_arrow(rows: DataFrame | pa.Table) -> pa.Table:
    return rows if isinstance(rows, pa.Table) else rows.toArrow()


def _non_float_sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
