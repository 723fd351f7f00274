"""Load CSV deliveries by either rejecting invalid files or quarantining invalid lines."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import any_of
from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.operators.joins import null_safe_join, union_all
from wardlens.plans.warehouse import load_in_dependency_order
from wardlens.quality.screening import (
    add_validation_error,
    validate_lines,
    validate_foreign_keys,
)
from wardlens.schema import CORE_TABLES, CSV_LINES, Table
from wardlens.sources.deliveries import parse_fields_by_position, read_deliveries
from wardlens.sources.folders import Location, join_path
from wardlens.sources.parquet import write_parquet, write_table
from wardlens.sources.releases import publish
from wardlens.sources.scratch import (
    materialize,
    resolve_output_folder,
    staged,
    staged_together,
)

_FILE = ["delivery", "table_name"]


def load_csv_strict(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Load each delivery as a separate dataset, rejecting any file that contains an invalid line.

    Rejection cascades to dependent files. The typed tables include a ``delivery`` column
    because IDs are scoped to their delivery. Returns one audit row per file.
    """
    lines = open_hospital(spark, source).csv_lines

    def validate_table(table: Table) -> DataFrame:
        return _validate_by_position(lines, table).select(
            *_FILE, "line_no", "fault", *table.columns
        )

    with (
        staged_together(spark, validate_table, CORE_TABLES) as validated_dfs,
        publish(spark, resolve_output_folder(spark, target, "deliveries")) as release,
    ):
        files_df = materialize(_validate_files(lines, validated_dfs))
        valid_files_df = files_df.filter(F.isnull("first_bad_line"))

        def load_table(_: Hospital, table: Table) -> DataFrame:
            loaded_df = write_table(
                validated_dfs[table].join(valid_files_df, _FILE, "left_semi"),
                release.folder,
                table,
                "delivery",
            )
            return loaded_df.select("delivery", F.lit(table.name).alias("table_name"))

        counts_df = (
            union_all(load_in_dependency_order(spark, release.folder, load_table))
            .groupBy(*_FILE)
            .count()
        )
        audit_df = files_df.join(counts_df, _FILE, "left").select(
            *files_df.columns, F.zeroifnull("count").alias("loaded_rows")
        )
        return write_parquet(audit_df, join_path(release.folder, "audit"))


def load_csv_with_quarantine(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Load all deliveries as one dataset, keeping valid lines and quarantining the rest.

    Returns line counts by table and outcome, computed from the written tables and the quarantine.
    """
    lines = open_hospital(spark, source).csv_lines
    with publish(
        spark, resolve_output_folder(spark, target, "warehouse"), unique_keys=True
    ) as release:
        outcomes_df = load_valid_lines(
            spark, partial(_validate_by_position, lines), release.folder
        )
        audit_df = outcomes_df.groupBy("table_name", "outcome").agg(
            F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
        )
        return write_parquet(audit_df, join_path(release.folder, "audit"))


def ingest_deliveries(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Ingest one CSV folder per delivery, quarantining invalid records and auditing every file and record.

    Returns each data record with its ``outcome``, and a row with ``record_no`` 0 for each ``unknown_file`` and each
    file with ``no_records``. The release also stores all records as ``csv_lines``, so ``target`` can be used as the
    source for ``load_csv_strict`` or any report.
    """
    lines, files_df = read_deliveries(spark, source)
    lineage_cols = ("file_path", "record_no")
    with publish(
        spark, resolve_output_folder(spark, target, "warehouse"), unique_keys=True
    ) as release:
        lines = write_table(lines, release.folder, CSV_LINES, *lineage_cols)
        files_df = write_parquet(files_df, join_path(release.folder, "files"))
        outcomes_df = load_valid_lines(
            spark, partial(_validate_by_position, lines), release.folder, *lineage_cols
        )
    records_df = lines.join(outcomes_df, ["line_id", "table_name"]).withColumnRenamed(
        "line_text", "record_text"
    )
    outcome = F.when(F.isnull("table_name"), "unknown_file").otherwise("no_records")
    skipped_files_df = files_df.filter(F.col("data_records") == 0).withColumns(
        {"record_no": F.lit(0), "outcome": outcome}
    )
    audit_df = records_df.unionByName(skipped_files_df, allowMissingColumns=True)
    return audit_df.select(
        "delivery", *lineage_cols, "table_name", "record_text", "outcome"
    )


def load_valid_lines(
    spark: SparkSession, screen: Callable[[Table], DataFrame], folder: str, *origin: str
) -> DataFrame:
    """Validate each table's lines with ``screen`` and write the eight tables and ``quarantine`` to ``folder``.

    A line is loaded if it passes validation, its parent rows are loaded, and it is the first such line for its
    key. Loaded rows keep their ``line_id``; quarantined rows also keep the ``origin`` lineage columns. Returns
    ``table_name``, ``line_id`` and ``outcome`` for the written rows.
    """

    def load_table(loaded_tables: Hospital, table: Table) -> DataFrame:
        with (
            staged(
                validate_foreign_keys(
                    screen(table), table, loaded_tables, whole_parents=True
                )
            ) as validated_df,
            staged(_find_duplicate_keys(validated_df, table.key)) as duplicate_keys_df,
        ):
            is_duplicate = F.col("line_id") > F.col("first_line_id")
            flagged_df = add_validation_error(
                null_safe_join(validated_df, duplicate_keys_df, [table.key], "left"),
                F.when(is_duplicate, "duplicate_key"),
            )
            loaded_df = write_table(
                flagged_df.filter(F.isnull("fault")), folder, table, "line_id"
            )
            rejected_df = flagged_df.filter(F.isnotnull("fault")).withColumnRenamed(
                "fault", "outcome"
            )
            rejected_df = rejected_df.select(*CSV_LINES.columns, *origin, "outcome")
            quarantined_df = write_parquet(
                rejected_df, join_path(folder, "quarantine", table.name)
            )
        loaded_df = loaded_df.select(
            F.lit(table.name).alias("table_name"),
            "line_id",
            F.lit("loaded").alias("outcome"),
        )
        return loaded_df.unionByName(quarantined_df.select(*loaded_df.columns))

    return union_all(load_in_dependency_order(spark, folder, load_table))


def _validate_by_position(lines: DataFrame, table: Table) -> DataFrame:
    return validate_lines(parse_fields_by_position(lines, table), table)


def _find_duplicate_keys(validated_df: DataFrame, key: str) -> DataFrame:
    """Return ``first_line_id`` per duplicate key among valid lines. A small result joins back without a shuffle."""
    return (
        validated_df.filter(F.isnull("fault"))
        .groupBy(key)
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )


def _validate_files(
    lines: DataFrame, validated_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return ``data_lines`` and ``first_bad_line`` for each file.

    All files are first validated together, assuming their parents are accepted. If an ancestor file
    is rejected, none of its IDs are loaded, so the dependent file fails at its first data line.
    """
    data_line_no = F.when(F.col("line_no") > 1, F.col("line_no"))
    files_df = (
        lines.filter(F.col("table_name").isin([table.name for table in CORE_TABLES]))
        .groupBy(*_FILE)
        .agg(
            F.count(data_line_no).alias("data_lines"),
            F.min(data_line_no).alias("first_data_line"),
        )
    )
    file_errors_df = (
        _find_invalid_lines(validated_dfs)
        .groupBy(*_FILE)
        .agg(F.min("line_no").alias("first_own_fault"))
    )
    invalid_tables = F.collect_set(
        F.when(F.isnotnull("first_own_fault"), F.col("table_name"))
    )
    has_rejected_ancestor = any_of(
        (F.col("table_name") == table.name)
        & F.arrays_overlap(
            "faulty", F.lit([ancestor.name for ancestor in table.ancestors])
        )
        for table in CORE_TABLES
        if table.parents
    )
    first_bad_line = F.when(has_rejected_ancestor, F.col("first_data_line")).otherwise(
        F.col("first_own_fault")
    )
    return (
        files_df.join(file_errors_df, _FILE, "left")
        .withColumn("faulty", invalid_tables.over(Window.partitionBy("delivery")))
        .select(
            *_FILE, "data_lines", first_bad_line.cast("long").alias("first_bad_line")
        )
    )


def _find_invalid_lines(validated_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return lines that fail validation, are a key's first duplicate, or reference an ID not in their delivery."""
    line_cols = [*_FILE, "line_no"]
    keys_df = union_all(
        df.select(*line_cols, F.col(table.key).alias("id"), "fault")
        for table, df in validated_dfs.items()
    )
    # Filtering on the rank lets each task drop a key's later lines before the shuffle.
    key_rank = F.dense_rank().over(Window.partitionBy(*_FILE, "id").orderBy("line_no"))
    duplicates_df = keys_df.withColumn("nth_use", key_rank).filter(
        F.col("nth_use") == 2
    )

    relationships = [
        (table, parent) for table in CORE_TABLES for parent in table.parents
    ]
    references_df = union_all(
        validated_dfs[table].select(
            *line_cols,
            F.lit(parent.name).alias("parent"),
            F.col(parent.key).alias("id"),
        )
        for table, parent in relationships
    )
    first_references_df = references_df.groupBy(*_FILE, "parent", "id").agg(
        F.min("line_no").alias("line_no")
    )
    parent_keys_df = keys_df.select(
        "delivery", F.col("table_name").alias("parent"), "id"
    ).filter(F.col("parent").isin({parent.name for _, parent in relationships}))
    orphans_df = first_references_df.join(
        parent_keys_df.distinct(), ["delivery", "parent", "id"], "left_anti"
    )
    return union_all(
        df.select(*line_cols)
        for df in (keys_df.filter(F.isnotnull("fault")), duplicates_df, orphans_df)
    )
