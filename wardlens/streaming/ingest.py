"""Streaming ingestion of encounter messages: deduplicate, validate, store valid records and quarantine invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.columns import any_of, is_missing
from wardlens.hospital import Hospital, open_hospital
from wardlens.operators.joins import filter_by_ids
from wardlens.quality.screening import validate_foreign_keys
from wardlens.schema import ENCOUNTER_FEED, ENCOUNTERS, FLAG, TEXT, struct
from wardlens.sources.change_table import ChangeTable
from wardlens.sources.folders import Location, join_path
from wardlens.sources.scratch import resolve_output_folder, staged
from wardlens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    run_stream,
    deduplicate_messages,
)

# Discharge columns are not required because they are null until the patient is discharged.
REQUIRED_AT_ADMISSION = (
    "patient_id",
    "provider_id",
    "department_id",
    "admit_date",
    "admission_type",
)
LATE_AFTER = "INTERVAL 24 HOURS"

_JUDGED = StructType(
    ENCOUNTER_FEED.schema.fields + struct(outcome=TEXT, is_late=FLAG).fields
)


def stream_feed_ingest(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append each message once to ``accepted`` or ``quarantine``, and return the outcomes from both tables."""
    target = resolve_output_folder(spark, target, "feed_ingest")

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        # Reload the reference tables for every batch so that a long-running job sees newly registered patients.
        with staged(
            classify_messages(messages, open_hospital(spark, source))
        ) as classified_df:
            is_valid = F.col("outcome").isin("accepted", "delete")
            _open_output_table(spark, target, "accepted").apply(
                classified_df.filter(is_valid), batch=batch_id
            )
            _open_output_table(spark, target, "quarantine").apply(
                classified_df.filter(~is_valid), batch=batch_id
            )

    run_stream(
        deduplicate_messages(read_stream(spark, source, ENCOUNTER_FEED, pace)),
        target,
        write_batch,
        pace,
    )
    ingested_df = read_ingested(spark, target, "accepted").unionByName(
        read_ingested(spark, target, "quarantine")
    )
    return ingested_df.select("message_id", "encounter_id", "outcome", "is_late")


def read_ingested(spark: SparkSession, target: Location, output: str) -> DataFrame:
    """Read all messages written so far to ``accepted`` (including deletes) or ``quarantine``."""
    return _open_output_table(spark, target, output).read()


def classify_messages(messages: DataFrame, reference_tables: Hospital) -> DataFrame:
    """Add ``is_late`` and the first ``outcome`` that applies: delete, missing, date_order, orphan or accepted."""
    outcome = (
        F.when(F.col("is_delete"), "delete")
        .when(
            any_of(
                is_missing(ENCOUNTERS.schema[name]) for name in REQUIRED_AT_ADMISSION
            ),
            "missing",
        )
        .when(F.col("discharge_date") < F.col("admit_date"), "date_order")
    )
    # Filter the reference tables to the ids in the batch to avoid shuffling them in full for a small batch.
    filtered_tables = Hospital(
        lambda table: filter_by_ids(reference_tables.table(table), messages, table.key)
    )
    return validate_foreign_keys(
        messages.withColumn("fault", outcome), ENCOUNTERS, filtered_tables
    ).select(
        *ENCOUNTER_FEED.columns,
        F.coalesce("fault", F.lit("accepted")).alias("outcome"),
        (F.col("received_at") > F.col("changed_at") + F.expr(LATE_AFTER)).alias(
            "is_late"
        ),
    )


def _open_output_table(spark: SparkSession, target: Location, name: str) -> ChangeTable:
    """Open an append-only output table. Batches are compacted, so a read opens a few dozen folders at most."""
    return ChangeTable(spark, join_path(target, name), _JUDGED, keys=[])
