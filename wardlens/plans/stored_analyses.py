"""End-to-end pipeline: load valid rows, store them in a layout for joins and lookups, and run the analyses."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import asc_sort_keys
from wardlens.hospital import Source, open_hospital
from wardlens.operators.joins import union_all
from wardlens.operators.ordered import sort_within_groups
from wardlens.plans.analysis_pack import TOPICS, run_analysis_pack
from wardlens.plans.layouts import write_layout
from wardlens.plans.warehouse import rebuild_warehouse
from wardlens.schema import CORE_TABLES, TEXT
from wardlens.sources.bucketed import LookupLayout
from wardlens.sources.folders import Location, TemporaryFolder, join_path
from wardlens.sources.releases import Release, resolve_current_folder, publish_once
from wardlens.sources.scratch import (
    materialize,
    resolve_output_folder,
    get_shared_folder,
)

# These analyses have a composite key of their first two columns; all others are keyed by their first column.
_TWO_COLUMN_KEYS = {
    "top_locations",
    "top_provider_per_department",
    "department_throughput",
}


def run_analyses_from_layout(
    spark: SparkSession,
    source: Source,
    store: Location | None = None,
    target: Location | None = None,
    *,
    topics: Sequence[str] = tuple(TOPICS),
) -> DataFrame:
    """Write rows that satisfy all constraints to a lookup layout, then run ``run_stored_analyses`` on it.

    A store built from the same input is reused. Its release also contains the load's ``audit`` table.
    """
    extracts = open_hospital(spark, source)
    store = resolve_output_folder(spark, store, "store")

    def write_release(release: Release) -> None:
        with closing(
            TemporaryFolder(spark, get_shared_folder(spark))
        ) as staging_folder:
            rebuild_warehouse(spark, extracts, staging_folder.location).write.parquet(
                join_path(release.folder, "audit")
            )
            write_layout(
                open_hospital(spark, staging_folder.location), CORE_TABLES, release
            )

    publish_once(
        spark,
        store,
        write_release,
        load=extracts.fingerprint(*CORE_TABLES),
        unique_keys=True,
    )
    return run_stored_analyses(spark, store, target, topics=topics)


def run_stored_analyses(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    topics: Sequence[str] = tuple(TOPICS),
) -> DataFrame:
    """Publish the analyses in ``topics`` from the store at ``source`` and return one row per result cell.

    Rows are numbered in key order. Doubles are returned in ``figure`` and all other values in ``cell_text``.
    """
    target = resolve_output_folder(spark, target, "analyses")
    manifest_df = run_analysis_pack(
        spark, LookupLayout(spark, source).hospital(), target, topics=topics
    )
    result_folders = {
        row.analysis: resolve_current_folder(spark, join_path(target, row.analysis))
        for row in manifest_df.collect()
    }
    results_df = materialize(
        union_all(
            _unpivot_result(name, spark.read.parquet(folder))
            for name, folder in result_folders.items()
        )
    )
    sort_keys = [
        *asc_sort_keys("number_key"),
        *asc_sort_keys("first_key"),
        *asc_sort_keys("second_key"),
    ]
    numbered_df = (
        sort_within_groups(results_df, ["analysis"], sort_keys)
        .accumulate(row_no=F.lit(1))
        .rows
    )
    return numbered_df.select("analysis", "row_no", F.inline("cells"))


def _unpivot_result(analysis: str, result_df: DataFrame) -> DataFrame:
    (first_col, first_type), (second_col, _) = result_df.dtypes[:2]
    numeric_key = {"bigint": F.col(first_col), "date": F.unix_date(first_col)}.get(
        first_type, F.lit(0)
    )
    cells = (
        F.struct(
            F.lit(name).alias("column_name"),
            (F.lit(None) if data_type == "double" else F.col(name))
            .cast(TEXT)
            .alias("cell_text"),
            (F.col(name) if data_type == "double" else F.lit(None))
            .cast("double")
            .alias("figure"),
        )
        for name, data_type in result_df.dtypes
    )
    return result_df.select(
        F.lit(analysis).alias("analysis"),
        numeric_key.cast("long").alias("number_key"),
        F.col(first_col).cast(TEXT).alias("first_key"),
        (F.col(second_col) if analysis in _TWO_COLUMN_KEYS else F.lit("")).alias(
            "second_key"
        ),
        F.array(*cells).alias("cells"),
    )
