"""Readers for CSV files delivered by remote sites and stored line by line in ``csv_lines``.

A delivery has one file per table, and line 1 of each file is its header. Storing raw lines lets a load
report exactly which line it rejected, and lets a large file be split across any number of tasks.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.csv_text import field_at, split_record
from wardlens.hospital import Source, open_hospital
from wardlens.schema import BILLING, COUNT, CSV_LINES, PATIENTS, TEXT, Table, struct
from wardlens.session import create_local_dataframe
from wardlens.sources.csv_files import TABLE_BY_FILE_NAME, cast_to_schema
from wardlens.sources.csv_records import read_records
from wardlens.sources.folders import Location, join_path, literal_pattern, walk_files
from wardlens.sources.parquet import write_table
from wardlens.sources.releases import publish
from wardlens.sources.scratch import materialize, resolve_output_folder

_TABLE_FILE = re.compile(rf"({'|'.join(TABLE_BY_FILE_NAME)})\.csv(/part-[^/]*\.csv)?")
_FILES = struct(
    file=TEXT,
    delivery=TEXT,
    file_path=TEXT,
    table_name=TEXT,
    data_records=COUNT,
    ids_before=COUNT,
    lines_before=COUNT,
)
_RECORDS = struct(file=TEXT, record_no=COUNT, file_records=COUNT, record_text=TEXT)


class Deliveries(NamedTuple):
    """``lines`` holds ``csv_lines`` rows with their ``file_path`` and ``record_no``. ``files`` lists every file."""

    lines: DataFrame
    files: DataFrame


def read_deliveries(spark: SparkSession, folder: Location) -> Deliveries:
    """Read each ``<folder>/<delivery>/<table>.csv`` (a file or a folder of ``part-*.csv``) as one line per record.

    Lines are numbered in path order, and ``line_no`` continues across a table's part files. Unrecognized
    files are listed with a null ``table_name`` and are not opened.
    """
    discovered_files = []
    for relative_path, file in walk_files(spark, folder):
        delivery, file_path = (
            relative_path.split("/", 1) if "/" in relative_path else ("", relative_path)
        )
        table_match = delivery and _TABLE_FILE.fullmatch(file_path)
        discovered_files.append(
            (
                delivery,
                file_path,
                file,
                TABLE_BY_FILE_NAME[table_match[1]].name if table_match else None,
            )
        )
    table_paths = [
        literal_pattern(join_path(folder, delivery, file_path))
        for delivery, file_path, _, table in discovered_files
        if table
    ]
    records = (
        read_records(spark, table_paths)
        if table_paths
        else create_local_dataframe(spark, [], _RECORDS)
    )

    record_counts = Counter(
        dict(
            records.filter(F.col("record_no") == 1)
            .select("file", "file_records")
            .collect()
        )
    )
    file_rows = []
    id_offset = 0
    line_offsets = Counter()
    for delivery, file_path, file, table in sorted(discovered_files):
        data_records = max(record_counts[file] - 1, 0)
        file_rows.append(
            (
                file,
                delivery,
                file_path,
                table,
                data_records,
                id_offset,
                line_offsets[delivery, table],
            )
        )
        id_offset += record_counts[file]
        line_offsets[delivery, table] += data_records
    files = create_local_dataframe(spark, file_rows, _FILES)
    record_no = F.col("record_no")
    lines = records.join(files, "file").withColumns(
        {
            "line_id": F.col("ids_before") + record_no,
            "line_no": F.when(record_no > 1, F.col("lines_before") + record_no)
            .otherwise(1)
            .cast("int"),
            "line_text": F.col("record_text"),
        }
    )
    return Deliveries(
        lines.select(*CSV_LINES.columns, "file_path", "record_no"),
        files.select("delivery", "file_path", "table_name", "data_records"),
    )


def read_patients_csv(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Parse delivered patient lines into typed rows by field position. Empty and unparseable fields are null.

    Malformed lines are quarantined: they are published to ``target`` as a ``csv_lines`` table.
    """
    parsed_lines = parse_fields_by_position(
        open_hospital(spark, source).csv_lines, PATIENTS
    )
    with publish(
        spark, resolve_output_folder(spark, target, "malformed_patients")
    ) as release:
        write_table(
            parsed_lines.filter(~F.col("well_formed")), release.folder, CSV_LINES
        )
    return cast_to_schema(parsed_lines.filter("well_formed"), PATIENTS.schema).select(
        "line_id", *PATIENTS.columns
    )


def read_billing_csv_by_header(spark: SparkSession, source: Source) -> DataFrame:
    """Parse well-formed delivered claim lines into typed rows, mapping columns by each file's header."""
    lines = open_hospital(spark, source).csv_lines
    parsed_lines = parse_fields_by_header(
        lines, extract_file_headers(lines, [BILLING]), BILLING
    )
    return cast_to_schema(parsed_lines.filter("well_formed"), BILLING.schema).select(
        "line_id", "delivery", *BILLING.columns
    )


def parse_fields_by_position(lines: DataFrame, table: Table) -> DataFrame:
    """Parse a table's data lines into string columns by position, ignoring the header, and add ``well_formed``."""
    return _select_named_fields(
        _split_lines(lines, table),
        {name: index for index, name in enumerate(table.columns)},
    )


def parse_fields_by_header(
    lines: DataFrame, headers: DataFrame, table: Table
) -> DataFrame:
    """Like ``parse_fields_by_position``, but map each column to the first field of that name, or null if missing.

    ``header_fits`` is true if the file's header contains exactly the table's columns, in any order.
    """
    positions = F.array(
        *(F.array_position("header", name).cast("int") for name in table.columns)
    )
    usable_headers = headers.filter(
        (F.col("table_name") == table.name) & (F.size("header") == len(table.columns))
    )
    lines_with_positions = _split_lines(lines, table).join(
        usable_headers.select("delivery", positions.alias("_positions")),
        "delivery",
        "left",
    )
    parsed_lines = _select_named_fields(
        lines_with_positions,
        {
            name: F.get("_positions", index) - 1
            for index, name in enumerate(table.columns)
        },
    )
    header_matches = F.coalesce(F.array_min("_positions") > 0, F.lit(False))
    return parsed_lines.withColumn("header_fits", header_matches).drop("_positions")


def extract_file_headers(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the ``header`` fields of each file delivered for ``tables``.

    The result is materialized so the planner knows it is small and can join it without shuffling the lines.
    """
    header_lines = lines.filter(
        (F.col("line_no") == 1)
        & F.col("table_name").isin([table.name for table in tables])
    )
    headers = header_lines.groupBy("delivery", "table_name").agg(
        F.min_by("line_text", "line_id").alias("header")
    )
    return materialize(headers.withColumn("header", split_record("header")))


def _split_lines(lines: DataFrame, table: Table) -> DataFrame:
    data_lines = lines.filter(
        (F.col("table_name") == table.name) & (F.col("line_no") > 1)
    )
    tokenized_lines = data_lines.withColumn("_fields", split_record("line_text"))
    return tokenized_lines.withColumn(
        "well_formed", F.equal_null(F.array_size("_fields"), F.lit(len(table.columns)))
    )


def _select_named_fields(
    tokenized_lines: DataFrame, field_indexes: Mapping[str, int | Column]
) -> DataFrame:
    """Extract fields into named columns. Malformed lines get all nulls because their field positions are ambiguous."""
    fields = F.when(F.col("well_formed"), F.col("_fields"))
    return tokenized_lines.withColumns(
        {name: field_at(fields, index) for name, index in field_indexes.items()}
    ).drop("_fields")
