"""Parquet dataset I/O. A dataset is a folder with one ``<table>.parquet`` file or folder per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.schema import Table
from wardlens.session import create_local_dataframe
from wardlens.sources.folders import Location, join_path, exists


def table_location(folder: Location, table: Table) -> str:
    """Return the path of ``table`` within a dataset."""
    return join_path(folder, f"{table.name}.parquet")


def read_table(spark: SparkSession, folder: Location, table: Table) -> DataFrame:
    """Read a table with its declared schema, which also avoids schema inference from the file footers."""
    return spark.read.schema(table.schema).parquet(table_location(folder, table))


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_local_dataframe(spark, [], schema)
    )


def write_parquet(rows: DataFrame, location: str, **options: str) -> DataFrame:
    """Write ``rows`` to a new folder and read them back. ``options`` are passed to the Parquet writer."""
    rows.write.options(**options).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def write_table(
    rows: DataFrame,
    folder: Location,
    table: Table,
    *provenance_cols: str,
    **options: str,
) -> DataFrame:
    """Write the table's columns followed by any ``provenance_cols``, and read them back."""
    return write_parquet(
        rows.select(*table.columns, *provenance_cols),
        table_location(folder, table),
        **options,
    )


def list_table_files(
    spark: SparkSession, folder: Location, tables: Sequence[Table]
) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of the tables' files without reading their contents."""
    locations = [
        location
        for table in tables
        if exists(spark, location := table_location(folder, table))
    ]
    if not locations:
        raise FileNotFoundError(f"{folder} holds no tables")
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(locations)
        .drop("content")
    )


def compute_fingerprint(rows: DataFrame) -> str:
    """Return an order-independent checksum of ``rows`` for change detection."""
    return str(
        rows.agg(
            F.zeroifnull(
                F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
            )
        ).first()[0]
    )
