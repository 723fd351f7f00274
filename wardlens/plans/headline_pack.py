"""Publish the twelve headline reports together, from loaded tables or directly from CSV deliveries.

A release contains one human-readable CSV folder per report, plus a long-format ``figures`` table
for dashboards, with one row per metric value.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.analyses import headlines
from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.operators.joins import union_all
from wardlens.operators.ordered import sort_within_groups
from wardlens.plans.delivery_loads import load_valid_lines
from wardlens.quality.screening import validate_lines
from wardlens.schema import CORE_TABLES, TEXT, Table
from wardlens.session import run_concurrently
from wardlens.sources.csv_files import csv_location, write_csv
from wardlens.sources.deliveries import parse_fields_by_header, extract_file_headers
from wardlens.sources.folders import Location, join_path
from wardlens.sources.parquet import write_parquet
from wardlens.sources.releases import publish
from wardlens.sources.scratch import materialize, resolve_output_folder

# A report that is just a subset of an analysis is published under that analysis's name.
HEADLINE_REPORTS = {
    "gender_split": headlines.headline_gender,
    "headline_age": headlines.headline_age,
    "insurance_mix": headlines.headline_insurance,
    "los_by_department": headlines.headline_los,
    "readmission_rate": headlines.headline_readmission,
    "readmission_by_department": headlines.headline_readmission_by_department,
    "provider_leaderboard": headlines.headline_top_providers,
    "financial_summary": headlines.headline_financials,
    "revenue_by_payer": headlines.headline_payer_collections,
    "headline_top_departments": headlines.headline_top_departments,
    "headline_top_diagnoses": headlines.headline_top_diagnoses,
    "headline_los_distribution": headlines.headline_los_distribution,
}


def run_headline_pack(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish the twelve reports from one input dataset and return their metrics."""
    with publish(spark, resolve_output_folder(spark, target, "headlines")) as release:
        return _write_reports(spark, open_hospital(spark, source), release.folder)


def run_headlines_from_csv(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Load the deliveries as one dataset, then publish the twelve reports and return their metrics.

    Each file is parsed by its own header, so column order does not matter. The release's ``tables`` folder
    contains the loaded tables and the quarantine. Files with an invalid header are quarantined as ``bad_header``.
    """
    lines = open_hospital(spark, source).csv_lines
    headers = extract_file_headers(lines, CORE_TABLES)

    def validate_table(table: Table) -> DataFrame:
        validated_df = validate_lines(
            parse_fields_by_header(lines, headers, table), table
        )
        return validated_df.withColumn(
            "fault",
            F.when(F.col("header_fits"), F.col("fault")).otherwise("bad_header"),
        )

    with publish(spark, resolve_output_folder(spark, target, "headlines")) as release:
        tables_folder = join_path(release.folder, "tables")
        load_valid_lines(spark, validate_table, tables_folder)
        return _write_reports(
            spark, open_hospital(spark, tables_folder), release.folder
        )


def _write_reports(spark: SparkSession, hospital: Hospital, folder: str) -> DataFrame:
    with hospital.sharing(
        "next_admissions", "claims", "billed_encounters"
    ) as shared_hospital:
        report_dfs = run_concurrently(
            spark,
            partial(_write_report, spark, shared_hospital, folder),
            HEADLINE_REPORTS,
        )
    numbered_df = (
        sort_within_groups(union_all(report_dfs.values()), ["report"], ["_order"])
        .accumulate(row_no=F.lit(1))
        .rows
    )
    metrics_df = numbered_df.select("*", F.inline("cells")).select(
        "report", "row_no", "measure", "label", "detail", "figure"
    )
    return write_parquet(metrics_df, join_path(folder, "figures"))


def _write_report(
    spark: SparkSession, hospital: Hospital, folder: str, name: str
) -> DataFrame:
    """Write one report and return its rows in a common schema: ``label``, ``detail`` and numeric ``cells``."""
    report_df = HEADLINE_REPORTS[name](spark, hospital)
    # Monotonically increasing IDs capture the sort order even when the sort keys are not in the output.
    materialized_df = materialize(
        report_df.withColumn("_order", F.monotonically_increasing_id())
    )
    write_csv(
        materialized_df.orderBy("_order").drop("_order"), csv_location(folder, name)
    )

    string_cols = [field.name for field in report_df.schema if field.dataType == TEXT]
    null_string = F.lit(None).cast(TEXT)
    label, detail, *_ = [*map(F.col, string_cols), null_string, null_string]
    cells = [
        F.struct(
            F.lit(column).alias("measure"), F.col(column).cast("double").alias("figure")
        )
        for column in report_df.columns
        if column not in string_cols
    ]
    output_cols = {
        "report": F.lit(name),
        "label": label,
        "detail": detail,
        "cells": F.array(*cells),
    }
    return materialized_df.withColumns(output_cols).select("_order", *output_cols)
