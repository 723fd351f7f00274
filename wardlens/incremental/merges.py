"""Merge change data capture (CDC) feeds into stored tables without a full reload.

Each row stores the version of its source message, and deleted encounters are kept as tombstones.
Stale, late-arriving messages can therefore be detected and ignored regardless of batch order or size.
Reloading the extract reinitializes the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.hospital import Source, open_hospital
from wardlens.incremental.feeds import (
    DEFAULT_BATCHES,
    MESSAGE_ORDER,
    get_latest_messages,
    init_state_folder,
    iter_unprocessed_batches,
)
from wardlens.schema import (
    BILLING,
    BILLING_FEED,
    ENCOUNTER_FEED,
    ENCOUNTERS,
    FLAG,
    ID,
    TEXT,
    TIME,
    Table,
    struct,
)
from wardlens.sources.change_table import BatchId, ChangeTable
from wardlens.sources.folders import Location
from wardlens.sources.scratch import resolve_output_folder, staged

_VERSION = struct(origin=TEXT, is_delete=FLAG, changed_at=TIME, message_id=ID)


class MergedTable:
    """Encounter or claim table stored at ``target`` and updated from change messages keyed by ``encounter_id``."""

    def __init__(self, spark: SparkSession, target: Location, table: Table):
        self._columns = table.columns
        self.stored = ChangeTable(
            spark,
            target,
            StructType(table.schema.fields + _VERSION.fields),
            ["encounter_id"],
        )

    def start_from(self, rows: DataFrame, load: str = "") -> str:
        """Initialize the table from an extract, unless it was already built from this ``load``.

        Every message is treated as newer than the extract. Returns the state folder for feed checkpoints.
        """
        cdc_defaults = {
            "origin": F.lit("kept"),
            "is_delete": F.lit(False),
            **dict.fromkeys(MESSAGE_ORDER, F.lit(None)),
        }
        return init_state_folder(
            self.stored, load, lambda _: rows.withColumns(cdc_defaults)
        )

    def apply(self, messages: DataFrame, batch: BatchId | None = None) -> None:
        """Atomically upsert each encounter's latest message if it is newer than the stored version."""
        if "is_delete" not in messages.columns:
            messages = messages.withColumn("is_delete", F.lit(False))
        version = F.struct(*MESSAGE_ORDER)
        with staged(get_latest_messages(messages)) as latest:
            stored_versions = (
                self.stored.read(only=latest)
                .groupBy("encounter_id")
                .agg(
                    F.max(version).alias("known_version"),
                    F.bool_or(F.col("origin") != "inserted").alias("extracted"),
                )
            )
            changes = latest.join(stored_versions, "encounter_id", "left").filter(
                F.isnull("known_version") | (version > F.col("known_version"))
            )
            origin = F.when(F.col("extracted"), "updated").otherwise("inserted")
            self.stored.apply(changes.withColumn("origin", origin), batch=batch)

    def read(self) -> DataFrame:
        """Return current rows with ``origin`` relative to the extract: ``kept``, ``updated`` or ``inserted``."""
        return (
            self.stored.read()
            .filter(~F.col("is_delete"))
            .select(*self._columns, "origin")
        )


def merge_encounter_feed(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Apply admissions, corrections and deletions to the stored encounters, and return the table."""
    hospital = open_hospital(spark, source)
    table = MergedTable(
        spark, resolve_output_folder(spark, target, "merged_encounters"), ENCOUNTERS
    )
    state = table.start_from(hospital.encounters, hospital.fingerprint(ENCOUNTERS))
    for batch, messages in iter_unprocessed_batches(
        hospital, [ENCOUNTER_FEED], state, batches
    ):
        table.apply(messages, batch)
    return table.read()


def merge_billing_feed(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Upsert claims into the stored billing table, and return it. A message replaces all claims for its encounter."""
    hospital = open_hospital(spark, source)
    table = MergedTable(
        spark, resolve_output_folder(spark, target, "merged_billing"), BILLING
    )
    state = table.start_from(hospital.claims, hospital.fingerprint(BILLING))
    for batch, messages in iter_unprocessed_batches(
        hospital, [BILLING_FEED], state, batches
    ):
        table.apply(messages, batch)
    return table.read()
