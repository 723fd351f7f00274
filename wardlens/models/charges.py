"""Per-department linear regression of charges on bed days and procedure count."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.dates import length_of_stay
from wardlens.hospital import Hospital, Source, open_hospital


def charge_regression(
    spark: SparkSession, source: Source, *, min_encounters: int = 50
) -> DataFrame:
    """Fit ``charge = base_charge + per_day * days + per_procedure * procedures`` per department by least squares.

    Encounters are pre-aggregated by days and procedures to their count, mean and variance. These are
    sufficient statistics for the fit and its ``rmse``, so a single pass fits every department. The
    coefficients and ``rmse`` are null when days and procedures are collinear.
    """
    group_stats = (
        _get_billed_stays(open_hospital(spark, source))
        .groupBy("department_id", "days", "procedures")
        .agg(
            F.count("*").alias("n"),
            F.avg("charge").alias("charge"),
            F.var_pop("charge").alias("variance"),
        )
    )
    department_window = Window.partitionBy("department_id")

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("n") * value).over(department_window) / F.sum("n").over(
            department_window
        )

    col_names = ("days", "procedures", "charge")
    days, procedures, charge = (
        F.col(name) - F.col(f"mean_{name}") for name in col_names
    )
    point = F.struct("days", "procedures")
    with_means = group_stats.withColumns(
        {f"mean_{name}": weighted_mean(F.col(name)) for name in col_names}
        | {
            "first": F.min(point).over(department_window),
            "last": F.max(point).over(department_window),
        }
    )

    var_days = weighted_mean(days * days)
    var_procedures = weighted_mean(procedures * procedures)
    covariance = weighted_mean(days * procedures)
    cov_days_charge = weighted_mean(days * charge)
    cov_procedures_charge = weighted_mean(procedures * charge)
    is_full_rank = F.bool_or(_is_non_collinear()).over(department_window)
    determinant = F.when(
        is_full_rank, var_days * var_procedures - covariance * covariance
    )
    fitted = with_means.withColumns(
        {
            "per_day": F.try_divide(
                var_procedures * cov_days_charge - covariance * cov_procedures_charge,
                determinant,
            ),
            "per_procedure": F.try_divide(
                var_days * cov_procedures_charge - covariance * cov_days_charge,
                determinant,
            ),
        }
    )

    per_day = F.col("per_day")
    per_procedure = F.col("per_procedure")
    base_charge = (
        F.col("mean_charge")
        - per_day * F.col("mean_days")
        - per_procedure * F.col("mean_procedures")
    )
    squared_error = (
        F.col("variance") + (charge - per_day * days - per_procedure * procedures) ** 2
    )
    return (
        fitted.groupBy("department_id")
        .agg(
            F.sum("n").alias("encounters"),
            F.any_value(base_charge).alias("base_charge"),
            F.any_value(per_day).alias("per_day"),
            F.any_value(per_procedure).alias("per_procedure"),
            F.sqrt(F.sum(F.col("n") * squared_error) / F.sum("n")).alias("rmse"),
        )
        .filter(F.col("encounters") >= min_encounters)
    )


def _get_billed_stays(hospital: Hospital) -> DataFrame:
    """Return stays with a known department and a non-null charge. A same-day stay is billed as one day."""
    charges = (
        hospital.claims.filter(F.isnotnull("total_charge"))
        .groupBy("encounter_id")
        .agg(F.sum("total_charge").cast("double").alias("charge"))
    )
    procedure_counts = hospital.procedure_log.groupBy("encounter_id").agg(
        F.count_distinct("procedure_id").alias("procedures")
    )
    return (
        hospital.encounters.filter(length_of_stay() >= 0)
        .join(hospital.departments, "department_id", "left_semi")
        .join(charges, "encounter_id")
        .join(procedure_counts, "encounter_id", "left")
        .withColumns(
            {
                "days": F.greatest(length_of_stay(), F.lit(1)),
                "procedures": F.zeroifnull("procedures"),
            }
        )
    )


def _is_non_collinear() -> Column:
    """Check whether a point is off the line through ``first`` and ``last``, using exact integer arithmetic."""

    def get_deltas(name: str) -> tuple[Column, Column]:
        return F.col(name) - F.col(f"first.{name}"), F.col(f"last.{name}") - F.col(
            f"first.{name}"
        )

    (days_offset, days_span), (procedures_offset, procedures_span) = get_deltas(
        "days"
    ), get_deltas("procedures")
    return days_offset * procedures_span != procedures_offset * days_span
