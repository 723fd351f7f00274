"""Read and write CSV datasets: directories with a ``<table>.csv`` file or subdirectory for each table.

Files are UTF-8 with a header. Fields are quoted as needed, embedded quotes are doubled, whitespace is
preserved, and backslashes are literal. Nulls and empty strings are both written as empty fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardlens.functions.csv_text import (
    field_at,
    format_value,
    parse_value,
    split_record,
    unquoted,
)
from wardlens.schema import CORE_TABLES, PROCEDURE_LOG, TEXT, Table
from wardlens.session import run_concurrently
from wardlens.sources.csv_records import read_records
from wardlens.sources.folders import Location, join_path, exists
from wardlens.sources.releases import resolve_current_folder

# Maps file names to tables. ``procedures`` is accepted as an alias for the procedure log.
TABLE_BY_FILE_NAME = {table.name: table for table in CORE_TABLES} | {
    "procedures": PROCEDURE_LOG
}
# Cap the output file size because other readers cannot split CSV files that contain quoted line breaks.
MAX_RECORDS_PER_FILE = 2_000_000

_WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
}


def csv_location(folder: Location, name: str) -> str:
    """Return the path of the table or report ``name`` within a CSV dataset."""
    return join_path(folder, f"{name}.csv")


def write_csv(df: DataFrame, location: Location) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header."""
    formatted_df = df.select(
        *(format_value(field).alias(field.name) for field in df.schema)
    )
    formatted_df.write.options(**_WRITE_OPTIONS).csv(str(location))


def read_csv(spark: SparkSession, location: Location, schema: StructType) -> DataFrame:
    """Read CSV files into ``schema`` by position, skipping headers. Malformed records or values fail on evaluation."""
    records_df = _split_records(read_records(spark, [str(location)]), len(schema))
    return records_df.select(
        *(
            _parse_or_fail(field, index).alias(field.name)
            for index, field in enumerate(schema)
        )
    )


def read_raw_csv(spark: SparkSession, location: Location) -> DataFrame:
    """Read CSV files as string columns named by the header, which must match across all files at ``location``."""
    records_df = read_records(spark, [str(location)])
    header_fields = F.transform(split_record("record_text"), unquoted)
    headers = (
        records_df.filter(F.col("record_no") == 1)
        .select(header_fields)
        .distinct()
        .take(2)
    )
    if len(headers) != 1 or headers[0][0] is None:
        raise ValueError(f"the files at {location} do not share one well-formed header")
    columns = [
        field_at("fields", index).alias(name or f"_c{index}")
        for index, name in enumerate(headers[0][0])
    ]
    return _split_records(records_df, len(columns)).select(columns)


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema``, matching by name. Unparseable values become null."""
    return raw_df.withColumns(
        {field.name: parse_value(field.name, field.dataType) for field in schema}
    )


def read_csv_dataset(spark: SparkSession, folder: Location) -> dict[str, DataFrame]:
    """Read a CSV dataset's core tables as typed DataFrames keyed by name, usable as the source of any report."""
    folder = resolve_current_folder(spark, folder)

    def read_table(table: Table) -> DataFrame:
        paths = [
            csv_location(folder, name)
            for name, candidate in TABLE_BY_FILE_NAME.items()
            if candidate is table
        ]
        return read_csv(
            spark,
            next((path for path in paths if exists(spark, path)), paths[0]),
            table.schema,
        )

    return {
        table.name: df
        for table, df in run_concurrently(spark, read_table, CORE_TABLES).items()
    }


def _split_records(records_df: DataFrame, num_columns: int) -> DataFrame:
    """Split data records into a ``fields`` array. Blank records are skipped unless there is only one column."""
    data_df = records_df.filter(
        (F.col("record_no") > 1) & ((F.col("record_text") != "") | (num_columns == 1))
    )
    validated_fields = F.when(
        F.array_size("fields") == num_columns, F.col("fields")
    ).otherwise(_raise_record_error("a record is malformed"))
    return data_df.withColumn("fields", split_record("record_text")).withColumn(
        "fields", validated_fields
    )


def _parse_or_fail(field: StructField, index: int) -> Column:
    raw_value = field_at("fields", index)
    if field.dataType == TEXT:
        return raw_value
    parse_error = _raise_record_error(
        f"a value of {field.name} is not a {field.dataType.simpleString()}"
    )
    return F.coalesce(
        parse_value(raw_value, field.dataType),
        F.when(F.isnotnull(raw_value), parse_error),
    )


def _raise_record_error(message: str) -> Column:
    # Report the file and record number but omit the value, to keep patient data out of the logs.
    return F.raise_error(
        F.format_string(f"{message} in %s, record %d", "file", "record_no")
    )
