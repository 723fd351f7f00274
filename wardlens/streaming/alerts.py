"""Streaming readmission alerts that are updated for late-arriving encounters.

Timelines are stored in a table rather than in per-patient streaming state, because a single patient
can have more encounters than fit in one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.schema import COUNT, DATE, ENCOUNTERS, ID, struct
from wardlens.sources.change_table import ChangeTable
from wardlens.sources.folders import Location, join_path
from wardlens.sources.scratch import resolve_output_folder, staged
from wardlens.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream
from wardlens.timelines import gap_days, is_on_timeline, is_readmitted, build_timelines

_STAY = ["encounter_id", "patient_id", "admit_date", "discharge_date"]
_LINKED = struct(
    encounter_id=ID,
    patient_id=ID,
    admit_date=DATE,
    discharge_date=DATE,
    next_id=ID,
    next_admit_date=DATE,
)
_ALERTS = struct(
    index_encounter_id=ID,
    patient_id=ID,
    return_encounter_id=ID,
    return_admit_date=DATE,
    gap_days=COUNT,
)


def stream_readmission_alerts(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one alert in ``<target>/result`` for each encounter followed by a readmission.

    A late-arriving encounter that falls between two others updates or retracts their alert.
    """
    target = resolve_output_folder(spark, target, "readmission_alerts")
    timelines_table = ChangeTable(
        spark, join_path(target, "timelines"), _LINKED, ["patient_id", "encounter_id"]
    )
    alerts_table = ChangeTable(
        spark, join_path(target, "result"), _ALERTS, ["index_encounter_id"]
    )

    def process_batch(new_stays: DataFrame, batch_id: int) -> None:
        with (
            staged(
                new_stays.groupBy("patient_id").agg(
                    F.min("admit_date").alias("earliest_arrival")
                )
            ) as patients,
            staged(
                _with_timeline_tails(
                    new_stays,
                    patients,
                    timelines_table.read(only=patients, before=batch_id),
                )
            ) as stays,
            staged(_find_changed_successors(stays)) as changed_stays,
        ):
            alert_upserts = changed_stays.filter(is_readmitted())
            alert_deletes = changed_stays.filter(~is_readmitted() & F.col("had_alert"))
            alerts_table.apply(
                _as_alerts(alert_upserts), _as_alerts(alert_deletes), batch=batch_id
            )
            timelines_table.apply(changed_stays, batch=batch_id)

    run_stream(
        read_stream(spark, source, ENCOUNTERS, pace)
        .filter(is_on_timeline())
        .select(*_STAY),
        target,
        process_batch,
        pace,
    )
    return alerts_table.read()


def _with_timeline_tails(
    new_stays: DataFrame, patients: DataFrame, existing_stays: DataFrame
) -> DataFrame:
    """Union new stays with each patient's stored timeline, starting at the last stay before the earliest new one."""
    timeline_tails = (
        existing_stays.join(patients, "patient_id")
        .filter(
            F.isnull("next_admit_date")
            | (F.col("next_admit_date") >= F.col("earliest_arrival"))
        )
        .select(
            *_STAY,
            F.col("next_id").alias("old_next_id"),
            is_readmitted().alias("had_alert"),
        )
    )
    return timeline_tails.unionByName(new_stays, allowMissingColumns=True).withColumn(
        "is_new", F.isnull("had_alert")
    )


def _find_changed_successors(stays: DataFrame) -> DataFrame:
    """Return new stays, plus existing stays whose next encounter has changed."""
    linked_stays = build_timelines(stays, next_id="encounter_id").rows
    return linked_stays.filter(
        F.col("is_new") | ~F.equal_null("next_id", "old_next_id")
    )


def _as_alerts(stays: DataFrame) -> DataFrame:
    return stays.select(
        "encounter_id", "patient_id", "next_id", "next_admit_date", gap_days()
    ).toDF(*_ALERTS.names)
