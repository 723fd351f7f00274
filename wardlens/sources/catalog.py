"""Expose the core tables as views for ad hoc SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.hospital import Source, open_hospital
from wardlens.schema import CORE_TABLES
from wardlens.sources.folders import Location, qualify_path
from wardlens.sources.parquet import table_location
from wardlens.sources.releases import resolve_current_folder


def run_sql(spark: SparkSession, source: Source, *, statement: str) -> DataFrame:
    """Run a Spark SQL statement with the core tables of ``source`` registered as temporary views."""
    hospital = open_hospital(spark, source)
    for table in CORE_TABLES:
        hospital.table(table).createOrReplaceTempView(table.name)
    return spark.sql(statement)


def create_tables(spark: SparkSession, source: Location, *, database: str) -> DataFrame:
    """Register the core tables in ``database`` for other SQL clients and list its views. Rerun after each load.

    The tables are views over the current Parquet files, so replacing or dropping one never affects the data.
    """
    folder = resolve_current_folder(spark, source)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for table in CORE_TABLES:
        quoted_path = _quote_identifier(
            qualify_path(spark, table_location(folder, table))
        )
        view = f"{_quote_identifier(database)}.{table.name}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(table.columns)} FROM parquet.{quoted_path}"
        )
    return (
        spark.sql(f"SHOW VIEWS IN {_quote_identifier(database)}")
        .filter("NOT isTemporary")
        .select("namespace", "viewName")
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
