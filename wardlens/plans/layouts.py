"""Partitioned and bucketed file layouts that speed up lookups and joins.

* Encounters are partitioned by admit month and bucketed by patient. A second copy is partitioned by
  department and bucketed by provider. If claims are stored, a third copy is bucketed by encounter.
* All other tables use the same bucket count and are bucketed and sorted by encounter, or else by primary key.
* Primary diagnoses are stored in a separate partition.
"""

import math
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.analyses.providers import provider_leaderboard
from wardlens.functions.dates import month_start
from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.operators.joins import union_all
from wardlens.schema import (
    BILLING,
    DIAGNOSES,
    ENCOUNTERS,
    PRESCRIPTIONS,
    PROCEDURE_LOG,
    Table,
)
from wardlens.session import run_concurrently
from wardlens.sources.bucketed import (
    ENCOUNTERS_BY_ID,
    ENCOUNTERS_BY_STAFF,
    BucketSpec,
    LookupLayout,
    write_bucketed,
)
from wardlens.sources.folders import Location
from wardlens.sources.parquet import table_location
from wardlens.sources.releases import Release, publish, publish_once
from wardlens.sources.scratch import resolve_output_folder

ACCESS_PATHS = {
    ENCOUNTERS: ("patient_id", "provider_id", "department_id", "admit_date"),
    DIAGNOSES: ("encounter_id",),
    PROCEDURE_LOG: ("encounter_id",),
    PRESCRIPTIONS: ("encounter_id",),
}
# Sort columns within the encounter files, for each supported bucket column.
ENCOUNTER_ORDERS = {
    "patient_id": ["department_id", "provider_id"],
    "encounter_id": ["patient_id"],
}

# Each bucket spans roughly 24 monthly partitions, giving about a million rows per file.
ENCOUNTERS_PER_BUCKET = 32_000_000
MIN_BUCKETS = 4
# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000


def write_lookup_layout(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    encounters_by: str = "patient_id",
    buckets: int | None = None,
) -> DataFrame:
    """Store encounters and their child tables unchanged, laid out for lookups through ``LookupLayout``.

    Bucketing encounters by ``patient_id`` optimises patient lookups; bucketing by ``encounter_id``
    optimises joins to child tables instead. A rerun with the same input and options writes nothing.
    Returns key distribution statistics for each access path.
    """
    if encounters_by not in ENCOUNTER_ORDERS:
        raise ValueError(
            f"encounters can be bucketed by one of {list(ENCOUNTER_ORDERS)}"
        )
    target = resolve_output_folder(spark, target, "lookup_layout")
    release = _publish_layout(
        spark,
        source,
        target,
        ACCESS_PATHS,
        encounters_by=encounters_by,
        buckets=buckets,
    )
    # Read as plain files so that a skewed bucket is split across multiple tasks.
    stored_tables = open_hospital(spark, release.folder)
    return union_all(
        _profile_key_distribution(stored_tables.table(table), table, column)
        for table, columns in ACCESS_PATHS.items()
        for column in columns
    )


def lookup_encounters(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Store the encounters for ``find_encounters`` and run drill-down lookups for the workload reports.

    Returns encounters for the leaderboard providers and for the highest- and lowest-volume departments.
    """
    hospital = open_hospital(spark, source)
    store = resolve_output_folder(spark, target, "encounter_store")
    _publish_layout(spark, hospital, store, [ENCOUNTERS])
    volumes_df = (
        hospital.encounters.groupBy("department_id")
        .count()
        .join(hospital.departments, "department_id")
    )
    min_max_exprs = (
        F.min_by("department_id", F.struct(sign * F.col("count"), "department_id"))
        for sign in (1, -1)
    )
    lookup_ids = {
        "provider_id": [
            row.provider_id for row in provider_leaderboard(spark, hospital).collect()
        ],
        "department_id": list(volumes_df.agg(*min_max_exprs).first()),
    }
    return union_all(
        find_encounters(spark, store, by=column, ids=ids).select(
            F.lit(column).alias("looked_up_by"), "*"
        )
        for column, ids in lookup_ids.items()
    )


def find_encounters(
    spark: SparkSession, source: Location, *, by: str, ids: Sequence[int]
) -> DataFrame:
    """Return encounters from a stored layout that match ``ids`` on patient_id, provider_id or department_id."""
    return LookupLayout(spark, source).encounters_with(by, ids)


def write_layout(
    hospital: Hospital,
    tables: Collection[Table],
    release: Release,
    *,
    encounters_by: str = "patient_id",
    buckets: int | None = None,
) -> None:
    """Write all layouts of ``tables`` to a release. ``tables`` is expected to include encounters."""
    encounters_df = hospital.encounters
    if buckets is None:
        buckets = min(
            max(math.ceil(encounters_df.count() / ENCOUNTERS_PER_BUCKET), MIN_BUCKETS),
            MAX_BUCKETS,
        )

    def build_bucket_spec(table: Table) -> BucketSpec:
        key = "encounter_id" if "encounter_id" in table.columns else table.key
        return BucketSpec(
            key, buckets, [key], ["is_primary"] if table is DIAGNOSES else []
        )

    layouts = {
        table: (hospital.table(table), build_bucket_spec(table)) for table in tables
    }
    layouts[ENCOUNTERS] = (
        encounters_df.withColumn("admit_month", month_start("admit_date")),
        BucketSpec(
            encounters_by, buckets, ENCOUNTER_ORDERS[encounters_by], ["admit_month"]
        ),
    )
    layouts[ENCOUNTERS_BY_STAFF] = encounters_df, BucketSpec(
        "provider_id", buckets, ["provider_id"], ["department_id"]
    )
    if BILLING in tables:
        layouts[ENCOUNTERS_BY_ID] = encounters_df, build_bucket_spec(ENCOUNTERS)

    def write_table_layout(table: Table) -> None:
        df, bucket_spec = layouts[table]
        write_bucketed(df, release, table, bucket_spec)

    run_concurrently(encounters_df.sparkSession, write_table_layout, layouts)


def write_primary_diagnoses(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Write deduplicated diagnoses partitioned by ``is_primary`` and read back only the primary partition."""
    diagnoses_df = open_hospital(spark, source).diagnoses.distinct()
    with publish(
        spark, resolve_output_folder(spark, target, "primary_diagnoses")
    ) as release:
        sorted_df = diagnoses_df.sortWithinPartitions("is_primary", "encounter_id")
        sorted_df.write.partitionBy("is_primary").parquet(
            table_location(release.folder, DIAGNOSES)
        )
    return open_hospital(spark, release.folder).diagnoses.filter("is_primary")


def _publish_layout(
    spark: SparkSession,
    source: Source,
    target: str,
    tables: Collection[Table],
    **options: object,
) -> Release:
    hospital = open_hospital(spark, source)
    write_release = partial(write_layout, hospital, tables, **options)
    return publish_once(
        spark,
        target,
        write_release,
        load=hospital.fingerprint(*tables),
        options=options,
    )


def _profile_key_distribution(rows: DataFrame, table: Table, column: str) -> DataFrame:
    rows_per_key = F.col("count")
    is_null = F.isnull(column)
    return (
        rows.groupBy(column)
        .count()
        .agg(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.sum(rows_per_key).alias("row_count"),
            F.sum(F.when(is_null, rows_per_key)).alias("null_rows"),
            F.count(column).alias("key_count"),
            F.max(F.when(~is_null, rows_per_key)).alias("largest_key_rows"),
        )
        .fillna(0)
    )
