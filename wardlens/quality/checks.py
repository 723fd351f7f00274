"""Generic constraint checks. Each accepts any DataFrame and returns its violations."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.columns import any_of, is_missing
from wardlens.functions.csv_text import is_malformed_value
from wardlens.operators.id_sets import (
    supports_id_set,
    build_id_set,
    with_membership,
    flag_possible_duplicates,
)
from wardlens.operators.joins import null_safe_join
from wardlens.sources.scratch import materialize


def check_not_null(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``row_key`` and ``row_count`` for the nulls and empty strings in ``columns``."""
    missing_conditions = {name: is_missing(df.schema[name]) for name in columns}
    missing_columns = F.array(
        *(F.when(condition, name) for name, condition in missing_conditions.items())
    )
    return (
        df.filter(any_of(missing_conditions.values()))
        .select(
            F.explode(missing_columns).alias("column_name"), F.col(key).alias("row_key")
        )
        .filter(F.isnotnull("column_name"))
        .groupBy("column_name", "row_key")
        .agg(F.count("*").alias("row_count"))
    )


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate value of ``key`` with its ``row_count``.

    Integer keys are prefiltered eagerly, so only possible duplicates are aggregated.
    """
    if supports_id_set(df, key):
        df = flag_possible_duplicates(df, key, "_may_repeat").filter("_may_repeat")
    counts_df = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts_df.filter(F.isnull(key) | (F.col("row_count") > 1))


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate ``key_value`` with its ``row_count``; ``distinct_rows`` is 1 for exact duplicates.

    Keys are counted eagerly first, so full rows are compared only for the invalid keys.
    """
    invalid_keys_df = materialize(find_invalid_keys(df, key))
    return (
        null_safe_join(
            df, invalid_keys_df.withColumnRenamed("row_count", "_rows"), [key]
        )
        .distinct()
        .groupBy(F.col(key).alias("key_value"), F.col("_rows").alias("row_count"))
        .agg(F.count("*").alias("distinct_rows"))
    )


def check_foreign_key(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each ``missing_id`` absent from the parent, with its child ``row_count``. Nulls are ignored.

    Integer IDs are compared eagerly as sets, so only the missing ones are aggregated.
    """
    child_ids_df = child_df.filter(F.isnotnull(foreign_key)).select(
        F.col(foreign_key).alias("missing_id")
    )
    parent_ids_df = parent_df.select(F.col(parent_key).alias("missing_id"))
    row_count = F.count("*").alias("row_count")
    if not (
        supports_id_set(child_df, foreign_key)
        and supports_id_set(parent_df, parent_key)
    ):
        return (
            child_ids_df.groupBy("missing_id")
            .agg(row_count)
            .join(parent_ids_df, "missing_id", "left_anti")
        )
    missing_ids = build_id_set(child_ids_df, "missing_id", without=parent_ids_df)
    return (
        with_membership(child_ids_df, "missing_id", missing_ids, "_missing")
        .filter("_missing")
        .groupBy("missing_id")
        .agg(row_count)
    )


def check_rule(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows where ``condition`` is false. Nulls pass because missing values are reported separately."""
    return df.filter(~condition)


def check_domain(
    df: DataFrame, column: str, allowed_values: Collection[object]
) -> DataFrame:
    """Return the rows where ``column`` is non-null and does not exactly match one of ``allowed_values``."""
    return check_rule(df, F.col(column).isin(*allowed_values))


def check_types(raw_df: DataFrame, key: str, schema: StructType) -> DataFrame:
    """Return ``row_key``, ``column_name`` and ``raw_value`` for strings that do not parse as their column's type."""
    malformed_values = [
        F.when(is_malformed_value(field.name, field.dataType), F.col(field.name)).alias(
            field.name
        )
        for field in schema
    ]
    findings_df = raw_df.select(F.col(key).alias("row_key"), *malformed_values)
    return findings_df.unpivot("row_key", None, "column_name", "raw_value").filter(
        F.isnotnull("raw_value")
    )
