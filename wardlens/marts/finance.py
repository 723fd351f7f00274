"""Finance marts for the billing office: patient spend ranking, collections worklist and revenue cube."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.analyses.revenue import aggregate_patient_spend
from wardlens.functions.arithmetic import percent
from wardlens.functions.dates import month_start
from wardlens.functions.money import to_money, money_sum
from wardlens.hospital import Source, open_hospital
from wardlens.operators.ranking import (
    ntile_for_position,
    with_global_rank,
    top_per_group,
)


def patient_spend_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Return each billed patient's spend quartile, rank and cumulative share of charges, starting from the top spender."""
    spend = aggregate_patient_spend(open_hospital(spark, source)).select(
        "patient_id", "lifetime_billed"
    )
    return with_global_rank(spend, "lifetime_billed", "patient_id").select(
        "patient_id",
        "lifetime_billed",
        ntile_for_position(F.col("position_from_bottom"), F.col("row_count"), 4).alias(
            "spend_quartile"
        ),
        F.col("rank").alias("spend_rank"),
        to_money("running_sum").alias("cumulative_billed"),
        percent("running_sum", "grand_total").alias("cumulative_pct"),
    )


def collections_worklist(
    spark: SparkSession, source: Source, *, n: int = 20
) -> DataFrame:
    """Return each payer's top ``n`` patients by outstanding balance, including ties. Overpayments reduce the balance."""
    hospital = open_hospital(spark, source)
    balances = (
        hospital.billed_encounters.groupBy("patient_id")
        .agg(
            money_sum(F.col("total_billed") - F.col("total_collected")).alias(
                "outstanding"
            ),
            F.sum("open_claims").alias("open_claims"),
            F.min(F.when(F.col("open_claims") > 0, F.col("discharge_date"))).alias(
                "oldest_discharge"
            ),
        )
        .filter(F.col("outstanding") > 0)
    )
    with_payer = hospital.payers.join(balances, "patient_id")
    return top_per_group(
        with_payer, ["insurance_provider"], "outstanding", n, "balance_rank"
    )


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate claims, distinct patients and amounts by department, payer and month, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for department, 2 for payer and 1 for month.

    A cube with a distinct count would shuffle every claim eight times. Each patient has one payer, so
    it is enough to flag one row per patient in each department, in each month and overall.
    The flags are additive, so the cube can run on a small pre-aggregated table.
    """
    hospital = open_hospital(spark, source)
    dimensions = ["department_name", "insurance_provider", "month"]
    measures = [
        F.sum("claims").alias("claims"),
        money_sum("total_billed").alias("total_billed"),
        money_sum("total_collected").alias("total_collected"),
    ]
    patient_totals = (
        hospital.billed_encounters.join(
            hospital.department_names, "department_id", "left"
        )
        .groupBy(
            "patient_id", "department_name", month_start("admit_date").alias("month")
        )
        .agg(*measures)
        .join(hospital.payers, "patient_id", "left")
    )
    by_department = Window.partitionBy("patient_id").orderBy("department_name")
    by_month = Window.partitionBy("patient_id").orderBy("month")
    first_row_flags = {
        "in_cell": F.lit(True),
        "in_department": F.row_number().over(by_department)
        == F.rank().over(by_department),
        "in_month": F.row_number().over(by_month) == F.rank().over(by_month),
        "in_total": F.row_number().over(by_month) == 1,
    }
    pre_aggregated = (
        patient_totals.withColumns(first_row_flags)
        .groupBy(*dimensions)
        .agg(
            *measures,
            *(
                F.count_if(F.col(flag) & F.isnotnull("patient_id")).alias(flag)
                for flag in first_row_flags
            )
        )
    )
    all_departments = F.grouping("department_name") == 1
    all_months = F.grouping("month") == 1
    patient_count = (
        F.when(all_departments & all_months, F.sum("in_total"))
        .when(all_departments, F.sum("in_month"))
        .when(all_months, F.sum("in_department"))
        .otherwise(F.sum("in_cell"))
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.grouping_id().alias("rolled_up"),
            patient_count.alias("patients"),
            *measures
        )
        .select(
            "rolled_up",
            *dimensions,
            "claims",
            "patients",
            "total_billed",
            "total_collected"
        )
        .withColumn(
            "outstanding", to_money(F.col("total_billed") - F.col("total_collected"))
        )
    )
