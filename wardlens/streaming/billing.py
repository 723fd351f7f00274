"""Streaming jobs that consume both the encounter feed and the billing feed.

The streams are unioned and aggregated by encounter instead of using a stream-stream join. This keeps one state
row per encounter, and the min and max aggregates are unaffected by replays and out-of-order arrival.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.money import (
    charged_amount,
    collected_amount,
    to_money,
    money_sum,
)
from wardlens.hospital import Hospital, open_hospital
from wardlens.incremental.feeds import MESSAGE_ORDER
from wardlens.operators.joins import filter_by_ids, union_all
from wardlens.schema import (
    BILLING_FEED,
    COUNT,
    ENCOUNTER_FEED,
    ID,
    MONEY_TOTAL,
    TEXT,
    TIME,
    struct,
)
from wardlens.sources.change_table import ChangeTable
from wardlens.sources.folders import Location, join_path
from wardlens.sources.scratch import resolve_output_folder, staged
from wardlens.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

BILLING_DEADLINE = "INTERVAL 168 HOURS"

_AMOUNTS = {
    "claims": COUNT,
    "total_billed": MONEY_TOTAL,
    "total_collected": MONEY_TOTAL,
}
_LEDGER = struct(encounter_id=ID, insurance_provider=TEXT, **_AMOUNTS)
_PAYER_TOTALS = struct(insurance_provider=TEXT, **_AMOUNTS, outstanding=MONEY_TOTAL)
_WATCHED = struct(encounter_id=ID, discharged_at=TIME, first_claim_at=TIME)


def stream_payer_collections(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain billed, collected and outstanding totals per payer for the feed's claims in ``<target>/result``.

    ``<target>/ledger`` records each claim's contribution, so the previous amounts can be reversed when
    the claim is updated or its encounter is reassigned to another patient.
    """
    target = resolve_output_folder(spark, target, "payer_collections")
    ledger_table = ChangeTable(
        spark, join_path(target, "ledger"), _LEDGER, ["encounter_id"]
    )
    totals_table = ChangeTable(
        spark, join_path(target, "result"), _PAYER_TOTALS, ["insurance_provider"]
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        hospital = open_hospital(spark, source)
        with staged(_with_patients(updates, hospital)) as claims, staged(
            _with_payers(claims, hospital)
        ) as new_entries:
            previous_entries = ledger_table.read(only=new_entries, before=batch_id)
            reversals = previous_entries.withColumns(
                {name: -F.col(name) for name in _AMOUNTS}
            )
            with staged(
                _sum_per_payer(
                    totals_table.read(before=batch_id), reversals, new_entries
                )
            ) as payer_totals:
                totals_table.apply(
                    payer_totals.filter(F.col("claims") > 0),
                    payer_totals.filter(F.col("claims") == 0),
                    batch=batch_id,
                )
            ledger_table.apply(new_entries, batch=batch_id)

    claim = F.struct(
        *MESSAGE_ORDER,
        charged_amount().alias("billed"),
        collected_amount().alias("collected")
    )
    stay = F.struct(
        *MESSAGE_ORDER,
        F.when(~F.col("is_delete"), F.col("patient_id")).alias("patient_id")
    )
    latest_by_encounter = (
        _read_combined_feeds(spark, source, pace)
        .groupBy("encounter_id")
        .agg(
            F.max(F.when(_is_claim(), claim)).alias("claim"),
            F.max(F.when(~_is_claim(), stay)).alias("stay"),
        )
    )
    run_stream(latest_by_encounter, target, process_batch, pace)
    return totals_table.read()


def stream_unbilled_discharges(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Return discharges with no claim within seven days, as of the latest event time in either feed.

    They are stored in ``<target>/result``, and a late-arriving claim dated within the deadline retracts its entry.
    Discharges that are not yet overdue are stored in ``<target>/pending``, so a batch never rescans the overdue ones.
    """
    target = resolve_output_folder(spark, target, "unbilled_discharges")
    overdue_table = ChangeTable(
        spark, join_path(target, "result"), _WATCHED, ["encounter_id"]
    )
    pending_table = ChangeTable(
        spark, join_path(target, "pending"), _WATCHED, ["encounter_id"]
    )
    deadline = F.col("discharged_at") + F.expr(BILLING_DEADLINE)
    is_billed_on_time = F.coalesce(F.col("first_claim_at") <= deadline, F.lit(False))

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        previous_max_event_time = F.lit(
            pending_table.notes(before=batch_id).get("clock")
        ).cast(TIME)
        max_event_time = updates.agg(
            F.greatest(F.max("last_changed_at"), previous_max_event_time).cast(TEXT)
        ).first()[0]
        is_overdue = deadline < F.lit(max_event_time).cast(TIME)
        unchanged_pending = pending_table.read(before=batch_id).join(
            updates, "encounter_id", "left_anti"
        )
        unbilled = (
            updates.filter(F.isnotnull("discharged_at") & ~is_billed_on_time)
            .select(unchanged_pending.columns)
            .union(unchanged_pending)
        )
        overdue_deletes = overdue_table.read(only=updates.filter(is_billed_on_time))
        overdue_table.apply(
            unbilled.filter(is_overdue), deletes=overdue_deletes, batch=batch_id
        )
        pending_table.replace(
            unbilled.filter(~is_overdue), batch=batch_id, clock=max_event_time
        )

    # A message with a discharge date on an earlier day is a correction to a past stay and does not start a deadline.
    is_discharge = ~F.col("is_delete") & (
        F.col("discharge_date") == F.to_date("changed_at")
    )
    encounter_timestamps = (
        _read_combined_feeds(spark, source, pace)
        .groupBy("encounter_id")
        .agg(
            F.min(F.when(is_discharge, F.col("changed_at"))).alias("discharged_at"),
            F.min(F.when(_is_claim(), F.col("changed_at"))).alias("first_claim_at"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )
    run_stream(encounter_timestamps, target, process_batch, pace)
    return overdue_table.read()


def _read_combined_feeds(
    spark: SparkSession, source: Location, pace: Pace
) -> DataFrame:
    stays, claims = (
        read_stream(spark, source, feed, pace)
        for feed in (ENCOUNTER_FEED, BILLING_FEED)
    )
    return stays.unionByName(claims, allowMissingColumns=True)


def _is_claim() -> Column:
    """Identify claim messages by a null ``is_delete``, which only encounter messages populate."""
    return F.isnull("is_delete")


def _with_patients(updates: DataFrame, hospital: Hospital) -> DataFrame:
    """Add ``patient_id`` to updated claims from the latest encounter message, or from the extract if there is none."""
    extract_stays = filter_by_ids(hospital.stays, updates, "encounter_id")
    return (
        updates.filter(F.isnotnull("claim"))
        .join(extract_stays, "encounter_id", "left")
        .select(
            "encounter_id",
            F.when(F.isnull("stay"), F.col("patient_id"))
            .otherwise(F.col("stay.patient_id"))
            .alias("patient_id"),
            F.lit(1).alias("claims"),
            F.col("claim.billed").alias("total_billed"),
            F.col("claim.collected").alias("total_collected"),
        )
    )


def _with_payers(claims: DataFrame, hospital: Hospital) -> DataFrame:
    return claims.join(
        filter_by_ids(hospital.payers, claims, "patient_id"), "patient_id", "left"
    )


def _sum_per_payer(*parts: DataFrame) -> DataFrame:
    return (
        union_all(part.select("insurance_provider", *_AMOUNTS) for part in parts)
        .groupBy("insurance_provider")
        .agg(
            F.sum("claims").alias("claims"),
            money_sum("total_billed").alias("total_billed"),
            money_sum("total_collected").alias("total_collected"),
        )
        .withColumn(
            "outstanding", to_money(F.col("total_billed") - F.col("total_collected"))
        )
    )
