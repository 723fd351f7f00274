"""Publish a synthetic dataset as CSV for demos, development and load tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.hospital import Source, open_hospital
from wardlens.plans.export import write_csv_dataset
from wardlens.quality.audits import table_row_counts, validate_dataset
from wardlens.sources.csv_files import read_csv_dataset
from wardlens.sources.folders import Location, join_path
from wardlens.sources.parquet import write_parquet
from wardlens.sources.releases import publish
from wardlens.sources.scratch import resolve_output_folder, staged_together
from wardlens.synthetic.tables import generate_tables

DEFAULT_SEED = 42
DEFAULT_PROVIDERS = 60


def write_synthetic_dataset(
    spark: SparkSession,
    target: Location,
    *,
    patients: int = 2000,
    providers: int = DEFAULT_PROVIDERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the eight tables as CSV if the written files pass all constraint checks.

    The same sizes and seed produce the same rows on any cluster. Returns row and violation counts per table.
    """
    tables = open_hospital(spark, generate_tables(spark, patients, providers, seed))
    with publish(
        spark, target, patients=patients, providers=providers, seed=seed
    ) as release:
        write_csv_dataset(spark, tables, release.folder)
        csv_tables = read_csv_dataset(spark, release.folder)
        # Validation takes several passes, so stage the tables to parse the CSV only once.
        with staged_together(spark, csv_tables.get, csv_tables) as staged_tables:
            validation_df = validate_dataset(spark, staged_tables, strict=True)
            violations_df = validation_df.groupBy("table_name").agg(
                F.sum("violations").alias("violations")
            )
            audit_df = table_row_counts(spark, staged_tables).join(
                violations_df, "table_name"
            )
            return write_parquet(audit_df, join_path(release.folder, "audit"))


def generate_dataset(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    providers: int = DEFAULT_PROVIDERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a synthetic dataset with the same patient count as ``source``, without copying any of its values."""
    patient_count = open_hospital(spark, source).patients.count()
    target = resolve_output_folder(spark, target, "synthetic")
    return write_synthetic_dataset(
        spark, target, patients=patient_count, providers=providers, seed=seed
    )
