"""DuckDB SQL equivalents of the CSV delivery readers."""

from pyspark.sql.types import DataType

from wardlens.schema import BILLING, DATE, FLAG, ID, INT, MONEY, PATIENTS, TEXT, Table

_FIELD = '("([^"]|"")*"|[^",]*)'

SPLIT_LINES = f"""
split_lines AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line_text, ',{_FIELD}', 1)
    ] END AS fields
    FROM csv_lines
)"""


def parse_value_sql(text: str, data_type: DataType) -> str:
    """Return SQL that casts a field to ``data_type``, or yields null if its format is invalid for that type."""
    if data_type == TEXT:
        return text
    pattern, sql_type = {
        ID: (r"-?\d+", "BIGINT"),
        INT: (r"-?\d+", "INTEGER"),
        DATE: (r"([1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d", "DATE"),
        FLAG: ("(?i)true|false", "BOOLEAN"),
        MONEY: (r"-?\d{1,10}(\.\d\d?)?", "DECIMAL(12, 2)"),
    }[data_type]
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {sql_type}) END"


def well_formed_filter_sql(table: Table) -> str:
    """Return the predicate that selects a table's well-formed lines from ``split_lines``."""
    return f"table_name = '{table.name}' AND len(fields) = {len(table.columns)}"


def parse_by_position_sql(table: Table) -> str:
    """Return the select list that parses a table's columns from ``fields`` by position."""
    return ", ".join(
        f"{parse_value_sql(f'fields[{position}]', field.dataType)} AS {field.name}"
        for position, field in enumerate(table.schema, 1)
    )


READ_PATIENTS_CSV = f"""
WITH {SPLIT_LINES}
SELECT line_id, {parse_by_position_sql(PATIENTS)} FROM split_lines WHERE line_no > 1 AND {well_formed_filter_sql(PATIENTS)}"""

READ_BILLING_CSV_BY_HEADER = f"""
WITH {SPLIT_LINES}, headers AS (
    SELECT delivery, arg_min_null(fields, line_id) AS names FROM split_lines
    WHERE line_no = 1 AND table_name = 'billing' GROUP BY ALL HAVING len(names) = 5
), in_table_order AS (
    SELECT line_id, delivery, [fields[list_position(names, name)] FOR name IN {BILLING.columns}] AS fields
    FROM split_lines LEFT JOIN headers USING (delivery) WHERE line_no > 1 AND {well_formed_filter_sql(BILLING)}
)
SELECT line_id, delivery, {parse_by_position_sql(BILLING)} FROM in_table_order"""
