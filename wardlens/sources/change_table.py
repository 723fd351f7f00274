"""A merge-on-read table that supports upserts and deletes without a full rewrite.

The table is a Parquet snapshot plus subsequent change sets, each published as a release. Applying a
batch writes only that batch; on read, the latest change for each key supersedes its earlier rows.
Snapshots and compacted change sets are partitioned by ID range. IDs grow over time, so a batch reads few partitions.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.operators.joins import null_safe_join, union_all
from wardlens.operators.ranking import get_latest_per_key
from wardlens.schema import FLAG, ID, INT, struct
from wardlens.sources.folders import Location, join_path
from wardlens.sources.parquet import read_folders
from wardlens.sources.releases import iter_releases, publish, require_current_release

# Monotonically increasing ID of a stream or feed batch.
BatchId = int | str

# Tiered compaction fan-in: this many change sets at one level are merged into one set at the next.
# This keeps read and write amplification low for long-running streams.
SETS_PER_FOLD = 8

# Each range covers 2 ** RANGE_BITS consecutive IDs. Ranges wrap modulo RANGE_FOLDERS to cap the partition count.
RANGE_BITS = 22
RANGE_FOLDERS = 4096

_BOOKKEEPING = struct(_release=INT, _deleted=FLAG, _range=INT)
_NEVER_WRITTEN = {"snapshot": [], "changes": [], "applied": 0, "batch": None}


class ChangeTable:
    """A merge-on-read table at ``target``. Each change replaces all rows with matching ``keys``.

    Without keys, the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: Location,
        schema: StructType,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.target = target
        self.schema = schema.toNullable()
        self.keys = list(keys)

    @classmethod
    def open(cls, spark: SparkSession, target: Location) -> "ChangeTable":
        """Open an existing table using the schema and keys in its release metadata."""
        notes = require_current_release(spark, target).notes
        return cls(spark, target, StructType.fromJson(notes["schema"]), notes["keys"])

    def notes(self, *, before: BatchId | None = None) -> dict[str, Any]:
        """Return the metadata of the current release, or of the latest release preceding batch ``before``."""
        for release in iter_releases(self.spark, self.target):
            if (
                before is None
                or release.notes["batch"] is None
                or release.notes["batch"] < before
            ):
                return release.notes
        return _NEVER_WRITTEN

    def exists(self) -> bool:
        """Return whether the table has a published release."""
        return self.notes() is not _NEVER_WRITTEN

    def last_batch(self) -> BatchId | None:
        """Return the ID of the last applied batch, if any."""
        return self.notes()["batch"]

    def read(
        self, *, only: DataFrame | None = None, before: BatchId | None = None
    ) -> DataFrame:
        """Read the current table state, or its state preceding batch ``before``.

        ``only`` is a materialized DataFrame of distinct values for the first key column or for all key columns. It
        is used to prune range partitions and to filter out other rows before any shuffle.
        """
        notes = self.notes(before=before)
        scans = [self._scan(notes["snapshot"]), self._scan(notes["changes"])]
        if only is not None and notes is not _NEVER_WRITTEN:
            keys_df = only.select(*(key for key in self.keys if key in only.columns))
            range_filter = F.col("_range").isin(
                keys_df.agg(F.collect_set(self._range())).first()[0]
            )
            scans = [
                null_safe_join(
                    df.filter(range_filter), keys_df, keys_df.columns, "left_semi"
                )
                for df in scans
            ]
        snapshot, changes = scans
        if self.keys:
            snapshot = null_safe_join(
                snapshot, changes.select(*self.keys), self.keys, "left_anti"
            )
        if len(notes["changes"]) > 1:
            changes = self._newest(changes)
        return snapshot.unionByName(changes.filter(~F.col("_deleted"))).select(
            *self.schema.fieldNames()
        )

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``rows`` and store ``notes`` in the release metadata."""
        with publish(
            self.spark, self.target, **self._carried_notes() | notes
        ) as release:
            _write_by_range(
                self._declared(rows).withColumn("_range", self._range()), release.folder
            )
            release.notes.update(snapshot=[release.name], changes=[], applied=0)

    def compact(self) -> None:
        """Rewrite the table as a single snapshot. This pays off once a large fraction of the keys has changed."""
        self.replace(self.read())

    def apply(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        *,
        batch: BatchId | None = None,
        **notes: Any
    ) -> None:
        """Publish a change set, which must contain each key at most once. Idempotent when ``batch`` is given."""
        metadata = self._carried_notes() | notes
        if batch is not None:
            if metadata["batch"] is not None and batch <= metadata["batch"]:
                return
            metadata["batch"] = batch
        changes = self._declared(upserts).withColumn("_deleted", F.lit(False))
        if deletes is not None:
            changes = changes.unionByName(
                deletes.select(*self.keys, F.lit(True).alias("_deleted")),
                allowMissingColumns=True,
            )
        metadata["applied"] += 1
        retained_sets, sets_to_compact = _split_for_compaction(
            metadata["changes"], metadata["applied"]
        )
        with publish(self.spark, self.target, **metadata) as release:
            changes = changes.withColumns(
                {"_release": F.lit(release.number), "_range": self._range()}
            )
            if sets_to_compact:
                _write_by_range(
                    self._newest(changes.unionByName(self._scan(sets_to_compact))),
                    release.folder,
                )
            else:
                changes.sortWithinPartitions("_range").write.parquet(release.folder)
            release.notes["changes"] = [*retained_sets, release.name]

    def _carried_notes(self) -> dict[str, Any]:
        return self.notes() | {"schema": self.schema.jsonValue(), "keys": self.keys}

    def _declared(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return (
            get_latest_per_key(changes, self.keys, ["_release"])
            if self.keys
            else changes
        )

    def _range(self) -> Column:
        if not self.keys or self.schema[self.keys[0]].dataType != ID:
            return F.lit(0)
        return F.pmod(
            F.shiftright(F.zeroifnull(self.keys[0]), RANGE_BITS), F.lit(RANGE_FOLDERS)
        ).cast(INT)

    def _scan(self, release_names: list[str]) -> DataFrame:
        storage_schema = StructType(self.schema.fields + _BOOKKEEPING.fields)
        path_groups = [[join_path(self.target, name)] for name in release_names]
        return union_all(
            read_folders(self.spark, paths, storage_schema)
            for paths in path_groups or [[]]
        )


def _write_by_range(rows: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by ID range. Rebalancing limits small files and splits skewed ranges across tasks."""
    rows.hint("rebalance", "_range").write.partitionBy("_range").parquet(folder)


def _split_for_compaction(
    change_sets: list[str], applied: int
) -> tuple[list[str], list[str]]:
    """Return the change sets to retain and the newest ones to merge into set number ``applied`` since the snapshot."""
    num_retained = len(change_sets)
    while applied % SETS_PER_FOLD == 0:
        num_retained = num_retained - (SETS_PER_FOLD - 1)
        applied = applied // SETS_PER_FOLD
    return change_sets[:num_retained], change_sets[num_retained:]
