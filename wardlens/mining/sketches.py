"""Approximate aggregations using fixed-size sketches, for metrics that are expensive to compute exactly."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import month_start
from wardlens.hospital import Source, open_hospital
from wardlens.schema import MONEY
from wardlens.sources.folders import Location
from wardlens.sources.parquet import write_parquet
from wardlens.sources.releases import publish
from wardlens.sources.scratch import resolve_output_folder

# 2^15 HyperLogLog registers give a standard error of 0.6%, in at most 32 KiB.
DISTINCT_SKETCH_BITS = 15
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# A frequent-items sketch of this size overcounts by less than one row in 4,000.
TRACKED_DESCRIPTIONS = 12_000
FREQUENT_ONE_IN = 1000
# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def approx_distinct_patients(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish an HLL patient sketch per department and month, and return estimates with subtotals and a grand total."""
    sketches = (
        open_hospital(spark, source)
        .encounters.dropna(subset=["patient_id", "department_id", "admit_date"])
        .groupBy("department_id", month_start("admit_date").alias("month"))
        .agg(
            F.count("*").alias("encounters"),
            F.hll_sketch_agg("patient_id", DISTINCT_SKETCH_BITS).alias("patients"),
        )
    )
    with publish(
        spark, resolve_output_folder(spark, target, "patient_sketches")
    ) as release:
        return combine_patient_sketches(write_parquet(sketches, release.folder))


def combine_patient_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into distinct patient estimates. A null department or month marks a total row."""
    return sketches.cube("department_id", "month").agg(
        F.sum("encounters").alias("encounters"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
    )


def approx_charge_percentiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of non-null claim charges per payer. Each estimate is an observed charge."""
    hospital = open_hospital(spark, source)
    # The sketch stores doubles, which represent integer cents exactly.
    cents = (F.col("total_charge") * 100).cast("long")
    estimates = F.percentile_approx(
        cents, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return (
        hospital.claims.filter(F.isnotnull("total_charge"))
        .join(hospital.encounters, "encounter_id")
        .join(hospital.payers, "patient_id")
        .groupBy("insurance_provider")
        .agg(F.count("*").alias("claims"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("index", "cents"))
        .select(
            "insurance_provider",
            F.get(F.lit(list(percentiles)), "index").cast("long").alias("percentile"),
            "claims",
            (F.col("cents") * Decimal("0.01")).cast(MONEY).alias("approx_charge"),
        )
    )


def approx_frequent_diagnoses(spark: SparkSession, source: Source) -> DataFrame:
    """Find descriptions in roughly 0.1% or more of diagnosis rows, in a single pass that shuffles only sketches.

    The sketch never undercounts tracked items, so there are no false negatives at this threshold.
    """
    diagnoses = open_hospital(spark, source).diagnoses.filter(
        F.isnotnull("diagnosis_description")
    )
    max_tracked = F.lit(TRACKED_DESCRIPTIONS)
    sketches = (
        diagnoses.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("diagnosis_description"), max_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(2 * FREQUENT_ONE_IN)
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would fail.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(top_items.alias("leaders"), F.sum("rows").alias("total_count"))
        .select(
            F.inline("leaders").alias("diagnosis_description", "approx_count"),
            "total_count",
        )
        .filter(F.col("approx_count") * FREQUENT_ONE_IN >= F.col("total_count"))
    )
