"""Streaming aggregations of department activity. Each micro-batch upserts changed groups into ``<target>/result``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import rounded_mean
from wardlens.functions.dates import length_of_stay, month_start
from wardlens.hospital import open_hospital
from wardlens.schema import ENCOUNTER_FEED, ENCOUNTERS
from wardlens.sources.change_table import ChangeTable
from wardlens.sources.folders import Location, join_path
from wardlens.sources.scratch import resolve_output_folder
from wardlens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    run_stream,
    deduplicate_messages,
)


def stream_monthly_admissions(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain admission counts, same-day discharges and average length of stay by month and department name."""
    monthly_admissions = (
        read_stream(spark, source, ENCOUNTERS, pace)
        .filter(F.isnotnull("admit_date"))
        .join(open_hospital(spark, source).department_names, "department_id")
        .groupBy(month_start("admit_date").alias("month"), "department_name")
        .agg(
            F.count("*").alias("admissions"),
            F.count_if(length_of_stay() == 0).alias("same_day"),
            rounded_mean(length_of_stay(), 2).alias("avg_los_days"),
        )
    )
    return _run_streaming_aggregation(
        monthly_admissions,
        ["month", "department_name"],
        resolve_output_folder(spark, target, "admissions"),
        pace,
    )


def stream_department_activity(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain message counts per department over 24-hour event-time windows that slide every 6 hours.

    This counts messages, not encounters: replays are deduplicated, but corrections do not retract earlier counts.
    """
    department_messages = read_stream(spark, source, ENCOUNTER_FEED, pace).filter(
        ~F.col("is_delete") & F.isnotnull("department_id")
    )
    windowed_counts = (
        deduplicate_messages(
            department_messages.select(
                "message_id",
                "changed_at",
                "department_id",
                "discharge_date",
                "admission_type",
            )
        )
        .groupBy(F.window("changed_at", "24 hours", "6 hours"), "department_id")
        .agg(
            F.count("*").alias("messages"),
            F.count("discharge_date").alias("discharge_messages"),
            F.count_if(F.col("admission_type") == "Emergency").alias(
                "emergency_messages"
            ),
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
    )
    return _run_streaming_aggregation(
        windowed_counts,
        ["window_start", "department_id"],
        resolve_output_folder(spark, target, "activity"),
        pace,
    )


def _run_streaming_aggregation(
    aggregates: DataFrame, keys: Sequence[str], target: str, pace: Pace
) -> DataFrame:
    result_table = ChangeTable(
        aggregates.sparkSession, join_path(target, "result"), aggregates.schema, keys
    )
    run_stream(
        aggregates,
        target,
        lambda updates, batch_id: result_table.apply(updates, batch=batch_id),
        pace,
    )
    return result_table.read()
