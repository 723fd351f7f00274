"""Bucketed Parquet tables that can be reused across Spark sessions.

Spark stores bucketing metadata only in its catalog, which may not outlive the session. The release
therefore also records each table's layout, so readers can re-register tables missing from the catalog.
"""

from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.hospital import Hospital
from wardlens.schema import ENCOUNTERS, Table
from wardlens.sources.folders import Location, qualify_path
from wardlens.sources.parquet import read_table, table_location
from wardlens.sources.releases import Release, require_current_release

# Copies of the encounters table laid out for other access patterns, similar to secondary indexes.
ENCOUNTERS_BY_STAFF = Table("encounters_by_staff", ENCOUNTERS.schema)
ENCOUNTERS_BY_ID = Table("encounters_by_id", ENCOUNTERS.schema)

_TABLE_BY_LOOKUP_KEY = {
    "patient_id": ENCOUNTERS,
    "provider_id": ENCOUNTERS_BY_STAFF,
    "department_id": ENCOUNTERS_BY_STAFF,
}


@dataclass(frozen=True)
class BucketSpec:
    """A table's bucket key, bucket count, sort columns and partition columns."""

    key: str
    buckets: int
    sort_by: list[str]
    folders_by: list[str]


def write_bucketed(
    df: DataFrame, release: Release, table: Table, spec: BucketSpec
) -> None:
    """Write a bucketed table to a release. Rebalancing limits small files and splits skewed buckets across tasks."""
    bucket_id = F.pmod(F.hash(spec.key), F.lit(spec.buckets))
    (
        df.withColumn("_bucket", bucket_id)
        .hint("rebalance", *spec.folders_by, "_bucket")
        .drop("_bucket")
        .write.partitionBy(spec.folders_by)
        .bucketBy(spec.buckets, spec.key)
        .sortBy(spec.sort_by)
        .saveAsTable(
            _catalog_name(release, table),
            format="parquet",
            path=_location(df.sparkSession, release, table),
        )
    )
    schema_ddl = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
    release.notes[table.name] = {"columns": schema_ddl, "bucketing": asdict(spec)}


class LookupLayout:
    """Reader for the bucketed tables in the latest release at ``target``."""

    def __init__(self, spark: SparkSession, target: Location):
        self._spark = spark
        self._release = require_current_release(spark, target)

    def table(self, table: Table) -> DataFrame:
        """Read a full table. Filters and joins on its bucket or partition columns use the layout automatically."""
        return self._stored(table).select(*table.columns)

    def hospital(self) -> Hospital:
        """Return the stored tables as a report source, using a bucketed join between claims and encounters.

        Other reads of encounters ignore bucketing, so a skewed patient's rows are not confined to a single task.
        """
        folder = self._release.folder

        def open_table(table: Table) -> DataFrame:
            return (
                read_table(self._spark, folder, table)
                if table is ENCOUNTERS
                else self.table(table)
            )

        dataset = Hospital(
            open_table, folder, self._release.notes.get("unique_keys", False)
        )
        if ENCOUNTERS_BY_ID.name in self._release.notes:
            stays_df = self.table(ENCOUNTERS_BY_ID).select(dataset.stays.columns)
            dataset.billed_encounters = stays_df.join(
                dataset.claim_totals, "encounter_id"
            )
        return dataset

    def encounters_with(self, column: str, ids: Collection[int | None]) -> DataFrame:
        """Look up encounters by patient, provider or department IDs, using bucket or partition pruning."""
        if column not in _TABLE_BY_LOOKUP_KEY:
            raise ValueError(
                f"encounters can be looked up by one of {list(_TABLE_BY_LOOKUP_KEY)}"
            )
        return self.table(_TABLE_BY_LOOKUP_KEY[column]).filter(
            F.col(column).isin([id_ for id_ in ids if id_ is not None])
        )

    def encounters_of_patient(self, patient_id: int) -> DataFrame:
        """Return the encounters for one patient."""
        return self.encounters_with("patient_id", [patient_id])

    def encounters_admitted(self, start: date, end: date) -> DataFrame:
        """Return the encounters admitted from ``start`` to ``end`` inclusive, pruning partitions by month."""
        in_period = F.col("admit_month").between(start.replace(day=1), end) & F.col(
            "admit_date"
        ).between(start, end)
        return self._stored(ENCOUNTERS).filter(in_period).select(*ENCOUNTERS.columns)

    def rows_of_encounter(self, table: Table, encounter_id: int) -> DataFrame:
        """Return one encounter's rows from a child table, scanning a single bucket."""
        return self.table(table).filter(F.col("encounter_id") == encounter_id)

    def _stored(self, table: Table) -> DataFrame:
        name = _catalog_name(self._release, table)
        if not self._spark.catalog.tableExists(name):
            self._register(name, table)
        return self._spark.table(name)

    def _register(self, name: str, table: Table) -> None:
        metadata = self._release.notes[table.name]
        spec = BucketSpec(**metadata["bucketing"])
        partition_clause = (
            f"PARTITIONED BY ({', '.join(spec.folders_by)})" if spec.folders_by else ""
        )
        self._spark.sql(
            f"CREATE TABLE {name} ({metadata['columns']}) USING parquet {partition_clause} CLUSTERED BY ({spec.key})"
            f" SORTED BY ({', '.join(spec.sort_by)}) INTO {spec.buckets} BUCKETS LOCATION :location",
            args={"location": _location(self._spark, self._release, table)},
        )
        if spec.folders_by:
            self._spark.catalog.recoverPartitions(name)


def _catalog_name(release: Release, table: Table) -> str:
    return f"{table.name}_{release.name.replace('-', '_')}"


def _location(spark: SparkSession, release: Release, table: Table) -> str:
    # Qualify the path because the catalog resolves relative paths against its warehouse directory.
    return qualify_path(spark, table_location(release.folder, table))
