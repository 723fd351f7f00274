"""Export the eight core tables as CSV for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.csv_text import format_value
from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.operators.joins import union_all
from wardlens.schema import CORE_TABLES
from wardlens.session import run_concurrently
from wardlens.sources.csv_files import csv_location, read_csv_dataset, write_csv
from wardlens.sources.folders import Location, join_path
from wardlens.sources.parquet import write_parquet
from wardlens.sources.releases import publish
from wardlens.sources.scratch import resolve_output_folder


def export_csv_dataset(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Export the eight tables as CSV, including duplicates, and publish once the files read back successfully.

    Returns row, non-empty value and character counts per column from the written files, for downstream reconciliation.
    """
    with publish(spark, resolve_output_folder(spark, target, "export")) as release:
        write_csv_dataset(spark, open_hospital(spark, source), release.folder)
        exported_dfs = read_csv_dataset(spark, release.folder)
        audit_df = union_all(
            _profile_columns(name, df) for name, df in exported_dfs.items()
        )
        return write_parquet(audit_df, join_path(release.folder, "audit"))


def write_csv_dataset(spark: SparkSession, hospital: Hospital, folder: str) -> None:
    """Write one CSV folder per table, in the layout ``read_csv_dataset`` expects."""
    run_concurrently(
        spark,
        lambda table: write_csv(
            hospital.table(table), csv_location(folder, table.name)
        ),
        CORE_TABLES,
    )


def _profile_columns(table_name: str, rows: DataFrame) -> DataFrame:
    lengths_df = rows.select(
        *(F.length(format_value(field)).alias(field.name) for field in rows.schema)
    )
    column_stats = F.array(
        *(
            F.struct(F.lit(name), F.count("*"), F.count(name), F.sum(name))
            for name in rows.columns
        )
    )
    return (
        lengths_df.agg(column_stats.alias("columns"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.inline("columns").alias(
                "column_name", "row_count", "filled", "characters"
            ),
        )
        .fillna(0, "characters")
    )
