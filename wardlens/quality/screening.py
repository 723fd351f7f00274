"""Row-level validation for loads. The ``fault`` column holds each row's first validation error, or null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import any_of, is_missing
from wardlens.hospital import Hospital
from wardlens.operators.id_sets import build_id_set, with_membership
from wardlens.schema import Table
from wardlens.sources.csv_files import cast_to_schema


def validate_rows(df: DataFrame, table: Table) -> DataFrame:
    """Validate typed rows, setting ``fault`` to ``missing`` or ``row_rule`` on failure."""
    has_missing_value = any_of(is_missing(field) for field in table.schema)
    return df.withColumn(
        "fault",
        F.when(has_missing_value, "missing").when(
            _violates_any_rule(table), "row_rule"
        ),
    )


def validate_lines(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast CSV fields, setting ``fault`` to ``malformed``, ``missing``, ``ill_typed`` or ``row_rule`` on failure."""
    # Before the cast, null means an empty field. After it, null can also mean an unparseable value.
    has_null = any_of(F.isnull(name) for name in table.columns)
    flagged_df = raw_df.withColumn(
        "fault", F.when(~F.col("well_formed"), "malformed").when(has_null, "missing")
    )
    post_cast_error = F.when(has_null, "ill_typed").when(
        _violates_any_rule(table), "row_rule"
    )
    return add_validation_error(
        cast_to_schema(flagged_df, table.schema), post_cast_error
    )


def validate_foreign_keys(
    df: DataFrame, table: Table, reference: Hospital, *, whole_parents: bool = False
) -> DataFrame:
    """Flag rows as ``orphan`` when a foreign key has no match in ``reference``, whose keys must be unique.

    Set ``whole_parents`` when the parents are full tables rather than the few rows a batch references. Their keys
    are then packed eagerly into ID sets, which avoids shuffling ``df`` once per parent as long as the sets are small.
    """
    match_columns = {parent: f"_has_{parent.name}" for parent in table.parents}
    for parent, flag in match_columns.items():
        if whole_parents:
            df = with_membership(
                df, parent.key, build_id_set(reference.table(parent), parent.key), flag
            )
        else:
            df = df.join(
                reference.table(parent).select(parent.key, F.lit(True).alias(flag)),
                parent.key,
                "left",
            )
    is_orphan = any_of(
        ~F.equal_null(flag, F.lit(True)) for flag in match_columns.values()
    )
    return add_validation_error(df, F.when(is_orphan, "orphan")).drop(
        *match_columns.values()
    )


def add_validation_error(df: DataFrame, error: Column) -> DataFrame:
    """Set ``fault`` to ``error`` on rows that have no earlier validation error."""
    return df.withColumn("fault", F.coalesce("fault", error))


def _violates_any_rule(table: Table) -> Column:
    return any_of(~F.expr(rule.holds) for rule in table.rules)
