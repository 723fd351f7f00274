"""Build the eight core tables from typed extracts or a CSV dataset.

Every run is a full refresh that publishes all eight tables together. The target can then be used
as the source for any report.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.operators.id_sets import flag_possible_duplicates
from wardlens.operators.joins import null_safe_join
from wardlens.quality.audits import table_row_counts, validate_dataset
from wardlens.quality.checks import find_invalid_keys
from wardlens.quality.screening import (
    add_validation_error,
    validate_foreign_keys,
    validate_rows,
)
from wardlens.schema import CORE_TABLES, COUNT, LOAD_STEPS, TEXT, Table, struct
from wardlens.session import Result, create_local_dataframe, run_concurrently
from wardlens.sources.csv_files import read_csv_dataset
from wardlens.sources.folders import Location, join_path
from wardlens.sources.parquet import write_parquet, write_table
from wardlens.sources.releases import publish
from wardlens.sources.scratch import (
    COMPACT_PARQUET_OPTIONS,
    resolve_output_folder,
    staged,
)

_AUDIT = struct(
    table_name=TEXT,
    input_rows=COUNT,
    repeated_rows=COUNT,
    rejected_rows=COUNT,
    loaded_rows=COUNT,
)


def rebuild_warehouse(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Load the raw extract rows that satisfy all constraints and return audit counts per table.

    Exact duplicates count once. Conflicting rows with the same key are all rejected, since the correct
    one cannot be determined, and rejection cascades to dependent rows. No data is repaired. Rejected
    rows are written with their ``fault`` to the release's ``rejected`` folder.
    """
    extracts = open_hospital(spark, source)
    with publish(
        spark, resolve_output_folder(spark, target, "warehouse"), unique_keys=True
    ) as release:
        audit_rows = load_in_dependency_order(
            spark, release.folder, partial(_load_extract, extracts, release.folder)
        )
        return write_parquet(
            create_local_dataframe(spark, audit_rows, _AUDIT),
            join_path(release.folder, "audit"),
        )


def load_csv_dataset(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Load a CSV dataset that is expected to be clean and return the row counts of the loaded tables.

    Any invalid value or constraint violation fails the load and leaves the published tables unchanged.
    """
    tables = read_csv_dataset(spark, source)
    with publish(
        spark, resolve_output_folder(spark, target, "warehouse"), unique_keys=True
    ) as release:
        run_concurrently(
            spark,
            lambda table: _write_compressed_table(
                tables[table.name], release.folder, table
            ),
            CORE_TABLES,
        )
        # Validate the unpublished Parquet copy so that the CSV is parsed only once.
        validate_dataset(spark, release.folder, strict=True)
    return table_row_counts(spark, release.folder)


def load_in_dependency_order(
    spark: SparkSession, folder: str, load: Callable[[Hospital, Table], Result]
) -> list[Result]:
    """Call ``load(loaded, table)`` for each table once its parents can be read from ``loaded``.

    ``load`` must write the table to ``folder``. Independent tables are loaded concurrently.
    """
    loaded = open_hospital(spark, folder)
    return [
        result
        for step in LOAD_STEPS
        for result in run_concurrently(spark, partial(load, loaded), step).values()
    ]


def _load_extract(
    extracts: Hospital, folder: str, loaded: Hospital, table: Table
) -> tuple[str, int, int, int, int]:
    extract_df = flag_possible_duplicates(
        extracts.table(table), table.key, "may_repeat"
    )
    # Rows with a unique key cannot be duplicates or conflicts, so only possible duplicates are shuffled.
    unique_df = extract_df.filter(~F.col("may_repeat")).select(
        *table.columns, F.lit(1).cast(COUNT).alias("copies")
    )
    with ExitStack() as stack:
        deduplicated_df = (
            extract_df.filter("may_repeat")
            .groupBy(*table.columns)
            .agg(F.count("*").alias("copies"))
        )
        deduplicated_df = stack.enter_context(staged(deduplicated_df))
        with_key_counts_df = null_safe_join(
            deduplicated_df,
            find_invalid_keys(deduplicated_df, table.key),
            [table.key],
            "left",
        )
        distinct_df = validate_rows(
            unique_df.unionByName(with_key_counts_df, allowMissingColumns=True), table
        )
        validated_df = stack.enter_context(
            staged(
                validate_foreign_keys(distinct_df, table, loaded, whole_parents=True),
                **COMPACT_PARQUET_OPTIONS
            )
        )
        flagged_df = add_validation_error(
            validated_df, F.when(F.col("row_count") > 1, "duplicate_key")
        )
        loaded_df = _write_compressed_table(
            flagged_df.filter(F.isnull("fault")), folder, table
        )
        rejected_df = _write_compressed_table(
            flagged_df.filter(F.isnotnull("fault")),
            join_path(folder, "rejected"),
            table,
            "fault",
            "copies",
        )
        input_count, distinct_count = validated_df.agg(
            F.zeroifnull(F.sum("copies")), F.count("*")
        ).first()
    return (
        table.name,
        input_count,
        input_count - distinct_count,
        rejected_df.count(),
        loaded_df.count(),
    )


def _write_compressed_table(
    rows: DataFrame, folder: str, table: Table, *metadata_cols: str
) -> DataFrame:
    return write_table(rows, folder, table, *metadata_cols, compression="zstd")
