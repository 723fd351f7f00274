"""Incremental report refreshes from the change feeds, equivalent to a full recomputation.

A refresh reads only new messages and the stored rows near their ids. Reloading the extracts triggers a
full rebuild.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import month_start
from wardlens.functions.money import charged_amount, to_money, money_sum
from wardlens.hospital import Source, open_hospital
from wardlens.incremental.feeds import (
    MESSAGE_ORDER,
    get_latest_messages,
    init_state_folder,
    iter_unprocessed_batches,
)
from wardlens.operators.series import running_total
from wardlens.schema import (
    BILLING,
    BILLING_FEED,
    COUNT,
    DATE,
    ENCOUNTER_FEED,
    ENCOUNTERS,
    FLAG,
    ID,
    MONEY_TOTAL,
    TIME,
    struct,
)
from wardlens.sources.change_table import BatchId, ChangeTable
from wardlens.sources.folders import Location, join_path
from wardlens.sources.parquet import write_parquet
from wardlens.sources.releases import publish
from wardlens.sources.scratch import resolve_output_folder, staged
from wardlens.timelines import is_readmitted, with_next_admission

# Identifies the source message of a stored value; null for values loaded from the extract.
_VERSION = struct(changed_at=TIME, message_id=ID)
_MONTHS = struct(
    month=DATE, claims=COUNT, billed=MONEY_TOTAL, billed_before=MONEY_TOTAL
)
_LEDGER = struct(
    encounter_id=ID,
    month=DATE,
    claims=COUNT,
    billed=MONEY_TOTAL,
    stay_version=_VERSION,
    claim_version=_VERSION,
)
_FLAGS = struct(
    patient_id=ID,
    encounter_id=ID,
    admit_date=DATE,
    discharge_date=DATE,
    flag_before=FLAG,
    flag_after=FLAG,
)
_OWNERS = struct(encounter_id=ID, patient_id=ID, flag_before=FLAG, version=_VERSION)


def refresh_monthly_revenue(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Apply the encounter and billing feeds, and publish monthly revenue before and after, with the difference.

    The first run stores the monthly totals from the extracts and a ledger of each encounter's contribution.
    A refresh reverses the previous contributions of changed encounters and adds their current ones.
    """
    hospital = open_hospital(spark, source)
    target = resolve_output_folder(spark, target, "monthly_revenue")
    months = ChangeTable(spark, join_path(target, "months"), _MONTHS, ["month"])

    def open_ledger(state_dir: str) -> ChangeTable:
        return ChangeTable(
            spark, join_path(state_dir, "ledger"), _LEDGER, ["encounter_id"]
        )

    def bootstrap(state_dir: str) -> DataFrame:
        entries = hospital.stays.join(hospital.claim_totals, "encounter_id", "full")
        null_versions = dict.fromkeys(["stay_version", "claim_version"], F.lit(None))
        amounts = {"month": month_start("admit_date"), "billed": F.col("total_billed")}
        open_ledger(state_dir).replace(entries.withColumns(amounts | null_versions))
        return _aggregate_by_month(
            open_ledger(state_dir).read().withColumn("billed_before", F.col("billed"))
        )

    state_dir = init_state_folder(
        months, hospital.fingerprint(ENCOUNTERS, BILLING), bootstrap
    )
    for batch, messages in iter_unprocessed_batches(
        hospital, [ENCOUNTER_FEED, BILLING_FEED], state_dir
    ):
        _update_monthly_revenue(months, open_ledger(state_dir), messages, batch)
    report = (
        months.read()
        .filter(F.isnotnull("billed_before") | (F.col("claims") > 0))
        .select(
            "month",
            to_money("billed_before").alias("billed_before"),
            F.col("billed").alias("billed_after"),
            to_money(F.col("billed") - to_money("billed_before")).alias("restated"),
            to_money(running_total("billed", "month")).alias("cumulative_after"),
        )
    )
    with publish(spark, join_path(target, "report")) as release:
        return write_parquet(report, release.folder)


def refresh_readmission_flags(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Update the stored readmission flags and return those that differ from the extract.

    A flag is null if the encounter does not exist. Only patients with an inserted, updated or deleted encounter
    have their timelines recomputed, which can also change the flags of adjacent encounters. Flags are keyed by
    patient, and a lookup table maps each encounter to its patient.
    """
    hospital = open_hospital(spark, source)
    target = resolve_output_folder(spark, target, "readmission_flags")
    flags = ChangeTable(spark, target, _FLAGS, ["patient_id", "encounter_id"])

    def open_owners(state_dir: str) -> ChangeTable:
        return ChangeTable(
            spark, join_path(state_dir, "owners"), _OWNERS, ["encounter_id"]
        )

    def bootstrap(state_dir: str) -> DataFrame:
        flagged = hospital.next_admissions.withColumns(
            {"flag_before": is_readmitted(), "flag_after": is_readmitted()}
        )
        open_owners(state_dir).replace(flagged.withColumn("version", F.lit(None)))
        return flagged

    state_dir = init_state_folder(flags, hospital.fingerprint(ENCOUNTERS), bootstrap)
    for batch, messages in iter_unprocessed_batches(
        hospital, [ENCOUNTER_FEED], state_dir
    ):
        _update_readmission_flags(flags, open_owners(state_dir), messages, batch)
    changed = flags.read().filter(~F.equal_null("flag_before", "flag_after"))
    return changed.select("encounter_id", "flag_before", "flag_after")


def _update_monthly_revenue(
    months: ChangeTable, ledger: ChangeTable, messages: DataFrame, batch: BatchId
) -> None:
    version = F.struct(*MESSAGE_ORDER).alias("version")
    is_claim = F.isnull("is_delete")
    month = F.when(~F.col("is_delete"), month_start("admit_date"))
    latest = messages.groupBy("encounter_id").agg(
        F.max(F.when(~is_claim, F.struct(version, month.alias("month")))).alias("stay"),
        F.max(
            F.when(is_claim, F.struct(version, charged_amount().alias("billed")))
        ).alias("claim"),
    )
    versions = {
        f"{kind}_version": F.greatest(f"{kind}.version", f"{kind}_version")
        for kind in ("stay", "claim")
    }
    stay_updated, claim_updated = (
        F.col(f"{kind}.version") == versions[f"{kind}_version"]
        for kind in ("stay", "claim")
    )
    amounts = {
        "month": F.when(stay_updated, F.col("stay.month")).otherwise(F.col("month")),
        "claims": F.when(claim_updated, 1).otherwise(F.col("claims")),
        "billed": F.when(claim_updated, F.col("claim.billed")).otherwise(
            F.col("billed")
        ),
    }
    with (
        staged(latest) as latest,
        staged(ledger.read(only=latest, before=batch)) as existing,
    ):
        upserts = (
            latest.join(existing, "encounter_id", "left")
            .withColumns(amounts | versions)
            .select(existing.columns)
        )
        reversals = existing.withColumns(
            {name: -F.col(name) for name in ("claims", "billed")}
        )
        entries = upserts.union(reversals).unionByName(
            months.read(before=batch), allowMissingColumns=True
        )
        months.apply(_aggregate_by_month(entries), batch=batch)
        ledger.apply(upserts, batch=batch)


def _aggregate_by_month(entries: DataFrame) -> DataFrame:
    return (
        entries.dropna(subset=["month", "claims"])
        .groupBy("month")
        .agg(
            F.sum("claims").alias("claims"),
            money_sum("billed").alias("billed"),
            F.sum("billed_before").alias("billed_before"),
        )
    )


def _update_readmission_flags(
    flags: ChangeTable, owners: ChangeTable, messages: DataFrame, batch: BatchId
) -> None:
    patient_ids = F.explode(
        F.array_compact(F.array("patient_id", "old_patient_id"))
    ).alias("patient_id")
    with (
        staged(get_latest_messages(messages)) as latest,
        staged(
            _get_changed_encounters(latest, owners.read(only=latest, before=batch))
        ) as changes,
        staged(changes.select(patient_ids).distinct()) as affected_patients,
        staged(
            _merge_into_timelines(
                changes, flags.read(only=affected_patients, before=batch)
            )
        ) as timelines,
    ):
        flag = F.when(F.col("is_delete"), None).otherwise(is_readmitted())
        upserts = with_next_admission(timelines).filter(
            F.isnotnull("is_delete") | (flag != F.col("flag_after"))
        )
        reassigned = changes.filter(
            F.col("was_stored") & ~F.equal_null("patient_id", "old_patient_id")
        )
        stale_keys = reassigned.withColumn("patient_id", F.col("old_patient_id"))
        flags.apply(
            upserts.withColumn("flag_after", flag), deletes=stale_keys, batch=batch
        )
        owners.apply(changes, batch=batch)


def _get_changed_encounters(latest: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the messages that are newer than the stored version of their encounter.

    A deleted encounter is kept as a tombstone with a null patient, which preserves its original flag and
    removes it from all timelines.
    """
    existing = existing.withColumnsRenamed({"patient_id": "old_patient_id"}).withColumn(
        "was_stored", F.lit(True)
    )
    version = F.struct(*MESSAGE_ORDER)
    newer = latest.join(existing, "encounter_id", "left").filter(
        F.isnull("version") | (version > F.col("version"))
    )
    return newer.withColumns(
        {
            "version": version,
            "patient_id": F.when(~F.col("is_delete"), F.col("patient_id")),
        }
    )


def _merge_into_timelines(changes: DataFrame, timelines: DataFrame) -> DataFrame:
    upserts = changes.select(
        "patient_id",
        "encounter_id",
        "admit_date",
        "discharge_date",
        "flag_before",
        "is_delete",
    )
    return upserts.unionByName(
        timelines.join(changes, "encounter_id", "left_anti"), allowMissingColumns=True
    )
