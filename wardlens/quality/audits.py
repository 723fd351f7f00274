"""Dataset-level data quality checks: detailed violation reports and pre-load validation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wardlens.functions.columns import any_of, is_missing
from wardlens.functions.csv_text import (
    PARSED_TYPES,
    is_malformed_value,
    split_record,
    unquoted,
)
from wardlens.functions.money import to_money
from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.operators.joins import union_all
from wardlens.quality.checks import (
    check_foreign_key,
    check_not_null,
    check_primary_key,
    check_rule,
    find_invalid_keys,
)
from wardlens.schema import CORE_TABLES, TEXT, Table
from wardlens.session import run_concurrently


class InvalidDataset(ValueError):
    """A dataset violates its constraints. ``findings`` holds the ``validate_dataset`` rows with nonzero counts."""

    def __init__(self, findings: list[Row]):
        self.findings = findings
        super().__init__(
            "; ".join(
                f"{row.table_name}.{row.column_name}: {row.violations} x {row.rule_name}"
                for row in findings
            )
        )


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each core table, including duplicates, as a post-load sanity check."""
    hospital = open_hospital(spark, source)
    return union_all(
        _with_labels(
            hospital.table(table).agg(F.count("*").alias("row_count")),
            table_name=table.name,
        )
        for table in CORE_TABLES
    )


def check_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values by table, column and row key. Every column is required."""
    hospital = open_hospital(spark, source)
    return union_all(
        _with_labels(
            check_not_null(hospital.table(table), table.key, table.columns),
            table_name=table.name,
        )
        for table in CORE_TABLES
    )


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's null and duplicate primary keys, distinguishing exact duplicates from conflicting rows."""
    hospital = open_hospital(spark, source)
    findings = run_concurrently(
        spark,
        lambda table: check_primary_key(hospital.table(table), table.key),
        CORE_TABLES,
    )
    return union_all(
        _with_labels(df, table_name=table.name) for table, df in findings.items()
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the foreign key values that have no match in the parent table."""
    hospital = open_hospital(spark, source)
    table_pairs = [(table, parent) for table in CORE_TABLES for parent in table.parents]
    findings = run_concurrently(
        spark, lambda pair: _find_missing_parents(hospital, *pair), table_pairs
    )
    return union_all(
        _with_labels(df, table_name=table.name, column_name=parent.key)
        for (table, parent), df in findings.items()
    )


def check_row_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows that violate the gender, state width or date order rule, with the invalid value."""
    hospital = open_hospital(spark, source)
    return union_all(
        check_rule(hospital.table(table), F.expr(rule.holds)).select(
            F.lit(rule.name).alias("rule_name"),
            F.col(table.key).alias("row_key"),
            F.lit(table.name).alias("table_name"),
            F.expr(rule.evidence).cast(TEXT).alias("found_value"),
        )
        for table in CORE_TABLES
        for rule in table.rules
    )


def check_csv_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fields of well-formed CSV lines that cannot be parsed as their column's type.

    Column names and types are looked up by table and position, so a single scan covers all core tables.
    """

    def lookup_column_metadata(get_attribute: Callable[[StructField], str]) -> Column:
        metadata = [
            [get_attribute(field) for field in table.schema] for table in CORE_TABLES
        ]
        return F.map_from_arrays(
            F.lit([table.name for table in CORE_TABLES]), F.lit(metadata)
        )[F.col("table_name")]

    names = lookup_column_metadata(lambda field: field.name)
    type_names = lookup_column_metadata(lambda field: field.dataType.simpleString())
    is_unparseable = any_of(
        (F.col("type_name") == data_type.simpleString())
        & is_malformed_value("raw_value", data_type)
        for data_type in PARSED_TYPES
    )
    return (
        open_hospital(spark, source)
        .csv_lines.filter(F.col("line_no") > 1)
        .withColumn("fields", split_record("line_text"))
        .select(
            "line_id",
            "table_name",
            F.posexplode(F.when(F.size("fields") == F.size(names), F.col("fields"))),
        )
        .withColumns(
            {"type_name": F.get(type_names, "pos"), "raw_value": unquoted("col")}
        )
        .filter(is_unparseable)
        .select(
            "line_id",
            F.get(names, "pos").alias("column_name"),
            "table_name",
            "raw_value",
        )
    )


def validate_dataset(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Count the rows that violate each constraint, including zero counts. Rules are evaluated independently.

    With ``strict``, the counts are computed eagerly and any violation raises ``InvalidDataset``, so
    callers can fail before writing any output.
    """
    hospital = open_hospital(spark, source)
    violations = run_concurrently(
        spark, lambda table: _count_violations(hospital, table), CORE_TABLES
    )
    report_df = (
        union_all(
            _with_labels(counts_df, table_name=table.name)
            for table, counts_df in violations.items()
        )
        .groupBy("table_name", "rule_name", "column_name")
        .agg(F.sum("row_count").alias("violations"))
    )
    if strict:
        report_df = spark.createDataFrame(report_df.toArrow())
        if findings := report_df.filter(F.col("violations") > 0).collect():
            raise InvalidDataset(findings)
    return report_df


def reconcile_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return one-claim-per-encounter violations: ``no_encounter``, ``several_claims`` or an ``unbilled`` discharge."""
    hospital = open_hospital(spark, source)
    encounters_df = hospital.encounters.select(
        "encounter_id", "discharge_date", F.lit(True).alias("exists")
    )
    finding = (
        F.when(F.isnull("exists"), "no_encounter")
        .when(F.col("claims") > 1, "several_claims")
        .when(F.isnull("claims") & F.isnotnull("discharge_date"), "unbilled")
    )
    return (
        hospital.claim_totals.join(encounters_df, "encounter_id", "full")
        .select(
            "encounter_id",
            finding.alias("finding"),
            F.zeroifnull("claims").alias("claims"),
            to_money("total_billed").alias("total_billed"),
            "discharge_date",
        )
        .filter(F.isnotnull("finding"))
    )


def _count_violations(hospital: Hospital, table: Table) -> DataFrame:
    """Return partial violation counts to be summed per rule. Row-level checks share a single scan."""
    df = hospital.table(table)
    key_violations = {("primary_key", table.key): find_invalid_keys(df, table.key)}
    key_violations |= {
        ("foreign_key", parent.key): _find_missing_parents(hospital, table, parent)
        for parent in table.parents
    }

    counts = {
        ("required", field.name): F.count_if(is_missing(field))
        for field in table.schema
    }
    counts |= {
        ("row_rule", rule.column): F.count_if(~F.expr(rule.holds))
        for rule in table.rules
    }
    counts |= dict.fromkeys(key_violations, F.lit(0))
    rule_counts = F.array(
        *(
            F.struct(F.lit(rule), F.lit(column), count)
            for (rule, column), count in counts.items()
        )
    )
    row_level_df = df.agg(rule_counts.alias("rules")).select(
        F.inline("rules").alias("rule_name", "column_name", "row_count")
    )
    key_count_dfs = (
        _with_labels(keys_df.select("row_count"), rule_name=rule, column_name=column)
        for (rule, column), keys_df in key_violations.items()
    )
    return union_all([row_level_df, *key_count_dfs])


def _find_missing_parents(hospital: Hospital, table: Table, parent: Table) -> DataFrame:
    return check_foreign_key(
        hospital.table(table), parent.key, hospital.table(parent), parent.key
    )


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(F.lit(label).alias(name) for name, label in labels.items()), "*")
