"""DuckDB SQL equivalents of the dataset-level quality checks."""

from wardlens.duckdb_sql import ENCOUNTER_AMOUNTS_CTE, union_all_sql
from wardlens.schema import CORE_TABLES
from wardlens.sources.duckdb_sql import (
    SPLIT_LINES,
    parse_value_sql,
    well_formed_filter_sql,
)

TABLE_ROW_COUNTS = union_all_sql(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
    for table in CORE_TABLES
)

CHECK_REQUIRED_VALUES = union_all_sql(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, {table.key} AS row_key, count(*) AS row_count
    FROM {table.name} WHERE coalesce({column}::VARCHAR, '') = '' GROUP BY 3"""
    for table in CORE_TABLES
    for column in table.columns
)

CHECK_PRIMARY_KEYS = union_all_sql(
    f"""SELECT '{table.name}' AS table_name, {table.key} AS key_value, count(*) AS row_count,
        count(DISTINCT {table.name}) AS distinct_rows
    FROM {table.name} GROUP BY 2 HAVING row_count > 1 OR key_value IS NULL"""
    for table in CORE_TABLES
)

CHECK_FOREIGN_KEYS = union_all_sql(
    f"""SELECT '{table.name}' AS table_name, '{parent.key}' AS column_name, {parent.key} AS missing_id,
        count(*) AS row_count
    FROM {table.name} ANTI JOIN {parent.name} USING ({parent.key}) WHERE missing_id IS NOT NULL GROUP BY 3"""
    for table in CORE_TABLES
    for parent in table.parents
)

CHECK_ROW_RULES = """
SELECT 'gender' AS rule_name, patient_id AS row_key, 'patients' AS table_name, gender AS found_value
FROM patients WHERE gender <> 'M' AND gender <> 'F'
UNION ALL
SELECT 'state_width', patient_id, 'patients', state FROM patients WHERE length(state) > 2
UNION ALL
SELECT 'date_order', encounter_id, 'encounters', date_diff('day', admit_date, discharge_date)::VARCHAR
FROM encounters WHERE discharge_date < admit_date"""

_ILL_TYPED_FIELDS = union_all_sql(
    f"""SELECT line_id, '{field.name}' AS column_name, table_name, fields[{position}] AS raw_value FROM split_lines
    WHERE line_no > 1 AND {well_formed_filter_sql(table)}
        AND raw_value IS NOT NULL AND ({parse_value_sql("raw_value", field.dataType)}) IS NULL"""
    for table in CORE_TABLES
    for position, field in enumerate(table.schema, 1)
)

CHECK_CSV_TYPES = f"WITH {SPLIT_LINES} {_ILL_TYPED_FIELDS}"

_CONSTRAINTS = [
    *(
        (table.name, "required", column)
        for table in CORE_TABLES
        for column in table.columns
    ),
    *((table.name, "primary_key", table.key) for table in CORE_TABLES),
    *(
        (table.name, "foreign_key", parent.key)
        for table in CORE_TABLES
        for parent in table.parents
    ),
    ("patients", "row_rule", "gender"),
    ("patients", "row_rule", "state"),
    ("encounters", "row_rule", "discharge_date"),
]

VALIDATE_DATASET = f"""
WITH rules(table_name, rule_name, column_name) AS (VALUES {", ".join(map(str, _CONSTRAINTS))}), findings AS (
    SELECT table_name, 'required' AS rule_name, column_name, row_count FROM ({CHECK_REQUIRED_VALUES})
    UNION ALL
    SELECT rules.*, row_count FROM ({CHECK_PRIMARY_KEYS}) JOIN rules USING (table_name) WHERE rule_name = 'primary_key'
    UNION ALL
    SELECT table_name, 'foreign_key', column_name, row_count FROM ({CHECK_FOREIGN_KEYS})
    UNION ALL
    SELECT table_name, 'row_rule',
        CASE rule_name WHEN 'gender' THEN 'gender' WHEN 'state_width' THEN 'state' ELSE 'discharge_date' END, 1
    FROM ({CHECK_ROW_RULES})
)
SELECT table_name, rule_name, column_name, coalesce(sum(row_count), 0)::BIGINT AS violations
FROM rules LEFT JOIN findings USING (table_name, rule_name, column_name) GROUP BY ALL"""

RECONCILE_CLAIMS = f"""
WITH {ENCOUNTER_AMOUNTS_CTE}
SELECT encounter_id, 'no_encounter' AS finding, claim_count AS claims, charge::DECIMAL(22, 2) AS total_billed,
    NULL::DATE AS discharge_date
FROM encounter_money ANTI JOIN encounters USING (encounter_id)
UNION ALL
SELECT encounter_id, 'several_claims', claim_count, charge::DECIMAL(22, 2), discharge_date
FROM encounter_money JOIN encounters USING (encounter_id) WHERE claim_count > 1
UNION ALL
SELECT encounter_id, 'unbilled', 0, 0, discharge_date
FROM encounters ANTI JOIN billing USING (encounter_id) WHERE discharge_date IS NOT NULL"""
