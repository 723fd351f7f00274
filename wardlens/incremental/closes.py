"""Point-in-time accounts receivable aging by payer, using only the data available on each close date."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.money import money_sum, outstanding_amount
from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.incremental.feeds import get_latest_messages
from wardlens.operators.joins import union_all
from wardlens.schema import TIME
from wardlens.session import run_concurrently
from wardlens.sources.folders import Location, join_path
from wardlens.sources.parquet import write_parquet
from wardlens.sources.releases import publish
from wardlens.sources.scratch import resolve_output_folder

MONTH_ENDS = (date(2024, 12, 31), date(2025, 1, 31), date(2025, 2, 28))
# Inclusive upper bound, in days since discharge, of each aging band except the oldest.
AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BAND = "91+"


def receivables_aging(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    close_dates: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Publish snapshots of open claims by payer and aging band to ``<target>/<close date>``, and return them.

    Each snapshot uses the extracts and the messages received through its close date, so later messages never change
    it. Snapshots are stored separately, and rerunning a date overwrites its snapshot. Overpaid claims fall in the
    ``credit`` band, and claims without a discharge date in ``undated``.
    """
    if not close_dates:
        raise ValueError("name at least one day to close")
    target = resolve_output_folder(spark, target, "receivables")
    with open_hospital(spark, source).sharing("claims") as hospital:

        def publish_snapshot(day: date) -> DataFrame:
            with publish(spark, join_path(target, day.isoformat())) as release:
                return write_parquet(
                    _compute_aged_balances(hospital, day), release.folder
                )

        return union_all(
            run_concurrently(spark, publish_snapshot, sorted(set(close_dates))).values()
        )


def _compute_aged_balances(hospital: Hospital, day: date) -> DataFrame:
    claims = _get_snapshot_as_of(day, hospital.claims, hospital.billing_feed).filter(
        outstanding_amount() != 0
    )
    stays = _get_snapshot_as_of(
        day,
        hospital.stays.withColumn("is_delete", F.lit(False)),
        hospital.encounter_feed,
    )
    age_band = F.when(F.col("is_credit"), "credit").when(
        F.isnull("discharge_date"), "undated"
    )
    for label, max_days in AGE_BANDS.items():
        age_band = age_band.when(
            F.datediff(F.lit(day), "discharge_date") <= max_days, label
        )
    aggregations = [
        F.sum("claims").alias("claims"),
        money_sum("outstanding").alias("outstanding"),
    ]
    # Pre-aggregate before each join to reduce skewed encounter and patient keys to a few rows.
    return (
        claims.groupBy("encounter_id", (outstanding_amount() < 0).alias("is_credit"))
        .agg(
            F.count("*").alias("claims"),
            money_sum(outstanding_amount()).alias("outstanding"),
        )
        .join(stays.filter(~F.col("is_delete")), "encounter_id", "left")
        .groupBy("patient_id", age_band.otherwise(OLDEST_BAND).alias("age_band"))
        .agg(*aggregations)
        .join(hospital.payers, "patient_id", "left")
        .groupBy(F.lit(day).alias("close_date"), "insurance_provider", "age_band")
        .agg(*aggregations)
    )


def _get_snapshot_as_of(day: date, extract: DataFrame, feed: DataFrame) -> DataFrame:
    received = feed.filter(
        F.col("received_at") < F.lit(day + timedelta(days=1)).cast(TIME)
    )
    latest = get_latest_messages(received).select(extract.columns)
    return extract.join(
        received.select("encounter_id").distinct(), "encounter_id", "left_anti"
    ).unionByName(latest)
