"""DuckDB SQL equivalents of the results returned by the loads, report packs, exports and layouts."""

from wardlens.analyses import duckdb_sql as reports
from wardlens.duckdb_sql import union_all_sql
from wardlens.schema import CORE_TABLES, Table
from wardlens.sources.duckdb_sql import SPLIT_LINES, parse_by_position_sql

_BREAKS_A_RULE = {
    "patients": "(gender NOT IN ('M', 'F') OR length(state) > 2)",
    "encounters": "discharge_date < admit_date",
}


def _validated_lines_sql(
    table: Table, lines_relation: str, parent_condition: str = "true"
) -> str:
    """Build a query for a table's typed data lines, applying all checks except the duplicate key check."""
    orphan_condition = " OR ".join(
        f"NOT EXISTS (FROM loaded_{parent.name} parent"
        f" WHERE parent.{parent.key} = line.{parent.key} AND {parent_condition})"
        for parent in table.parents
    )
    return f"""
    SELECT *, CASE WHEN len(fields) IS DISTINCT FROM {len(table.columns)} THEN 'malformed'
                   WHEN list_count(fields) < len(fields) THEN 'missing'
                   WHEN {" OR ".join(f"{column} IS NULL" for column in table.columns)} THEN 'ill_typed'
                   WHEN {_BREAKS_A_RULE.get(table.name, "false")} THEN 'row_rule'
                   WHEN {orphan_condition or "false"} THEN 'orphan' END AS fault
    FROM (SELECT *, {parse_by_position_sql(table)} FROM {lines_relation} WHERE line_no > 1 AND table_name = '{table.name}') line"""


def _quarantine_load_sql(lines_relation: str) -> str:
    return ", ".join(f"""
judged_{table.name} AS MATERIALIZED (
    SELECT *, coalesce(fault, CASE row_number() OVER (PARTITION BY {table.key}, fault ORDER BY line_id)
        WHEN 1 THEN 'loaded' ELSE 'duplicate_key' END) AS outcome
    FROM ({_validated_lines_sql(table, lines_relation)})
), loaded_{table.name} AS MATERIALIZED (
    SELECT {", ".join(table.columns)} FROM judged_{table.name} WHERE outcome = 'loaded'
)""" for table in CORE_TABLES)


_OUTCOMES = union_all_sql(
    f"SELECT table_name, outcome, line_id FROM judged_{table.name}"
    for table in CORE_TABLES
)

LINE_OUTCOMES = (
    f"WITH {SPLIT_LINES}, {_quarantine_load_sql('split_lines')} FROM ({_OUTCOMES})"
)

LOAD_CSV_WITH_QUARANTINE = f"""
SELECT table_name, outcome, count(*) AS line_count, min(line_id) AS first_line_id FROM ({LINE_OUTCOMES}) GROUP BY ALL"""

_STRICT_LOAD = ", ".join(f"""
judged_{table.name} AS MATERIALIZED (
    SELECT *, fault IS NOT NULL OR line_no > min(line_no) OVER (PARTITION BY delivery, {table.key}) AS bad
    FROM ({_validated_lines_sql(table, "split_lines", "parent.delivery = line.delivery")})
), loaded_{table.name} AS MATERIALIZED (
    SELECT * FROM judged_{table.name} QUALIFY NOT bool_or(bad) OVER (PARTITION BY delivery)
)""" for table in CORE_TABLES)
_VERDICTS = union_all_sql(
    f"SELECT line_id, bad FROM judged_{table.name}" for table in CORE_TABLES
)

LOAD_CSV_STRICT = f"""
WITH {SPLIT_LINES}, {_STRICT_LOAD}
SELECT delivery, table_name, count(bad) AS data_lines, (min(line_no) FILTER (bad))::BIGINT AS first_bad_line,
    CASE WHEN first_bad_line IS NULL THEN data_lines ELSE 0 END AS loaded_rows
FROM csv_lines LEFT JOIN ({_VERDICTS}) USING (line_id)
WHERE table_name IN {tuple(table.name for table in CORE_TABLES)} GROUP BY 1, 2"""


def _load_extract_sql(table: Table) -> str:
    conditions = [
        *(f"{column}::VARCHAR <> ''" for column in table.columns),
        f"NOT ({_BREAKS_A_RULE.get(table.name, 'false')})",
        *(
            f"{parent.key} IN (SELECT {parent.key} FROM loaded_{parent.name})"
            for parent in table.parents
        ),
    ]
    return f"""
loaded_{table.name} AS MATERIALIZED (
    FROM (FROM (SELECT DISTINCT * FROM {table.name}) QUALIFY count(*) OVER (PARTITION BY {table.key}) = 1)
    WHERE {" AND ".join(conditions)}
)"""


_EXTRACT_COUNTS = union_all_sql(
    f"""SELECT '{table.name}' AS table_name, count(*) AS input_rows, count(DISTINCT {table.name}) AS distinct_rows,
        (SELECT count(*) FROM loaded_{table.name}) AS loaded_rows FROM {table.name}"""
    for table in CORE_TABLES
)

REBUILD_WAREHOUSE = f"""
WITH {", ".join(map(_load_extract_sql, CORE_TABLES))}
SELECT table_name, input_rows, input_rows - distinct_rows AS repeated_rows,
    distinct_rows - loaded_rows AS rejected_rows, loaded_rows
FROM ({_EXTRACT_COUNTS})"""

_ANALYSES = {
    "demographics": "gender_split age_distribution insurance_mix top_locations",
    "stays": "monthly_admissions los_by_department los_by_admission_type same_day_share",
    "readmissions": "readmission_flags readmission_rate readmission_by_department",
    "providers": "provider_leaderboard top_provider_per_department department_throughput encounters_per_provider",
    "revenue": "financial_summary revenue_by_payer revenue_by_department outstanding_by_status monthly_revenue",
    "advanced": "admissions_growth cumulative_revenue los_percentiles spend_quartiles diagnosis_pareto",
}

RUN_ANALYSIS_PACK = union_all_sql(
    f"SELECT '{name}' AS analysis, '{topic}' AS topic, count(*) AS row_count FROM ({getattr(reports, name.upper())})"
    for topic, names in _ANALYSES.items()
    for name in names.split()
)


def _report_metrics_sql(
    report: str, statement: str, label: str = "NULL", detail: str = "NULL"
) -> str:
    return f"""
    FROM (
        SELECT '{report}' AS report, row_number() OVER () AS row_no, {label}::VARCHAR AS label,
            {detail}::VARCHAR AS detail, COLUMNS(lambda name: name NOT IN ('{label}', '{detail}'))::DOUBLE
        FROM ({statement})
    ) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (report, row_no, label, detail))))
    SELECT report, row_no, measure, label, detail, figure"""


RUN_HEADLINE_PACK = union_all_sql(
    [
        _report_metrics_sql("gender_split", reports.HEADLINE_GENDER),
        _report_metrics_sql("headline_age", reports.HEADLINE_AGE, "age_band"),
        _report_metrics_sql("insurance_mix", reports.HEADLINE_INSURANCE, "payer"),
        _report_metrics_sql("los_by_department", reports.HEADLINE_LOS, "department"),
        _report_metrics_sql("readmission_rate", reports.HEADLINE_READMISSION),
        _report_metrics_sql(
            "readmission_by_department",
            reports.HEADLINE_READMISSION_BY_DEPARTMENT,
            "department",
        ),
        _report_metrics_sql(
            "provider_leaderboard",
            reports.HEADLINE_TOP_PROVIDERS,
            "provider",
            "specialty",
        ),
        _report_metrics_sql("financial_summary", reports.HEADLINE_FINANCIALS),
        _report_metrics_sql(
            "revenue_by_payer", reports.HEADLINE_PAYER_COLLECTIONS, "payer"
        ),
        _report_metrics_sql(
            "headline_top_departments", reports.HEADLINE_TOP_DEPARTMENTS, "department"
        ),
        _report_metrics_sql(
            "headline_top_diagnoses", reports.HEADLINE_TOP_DIAGNOSES, "diagnosis"
        ),
        _report_metrics_sql(
            "headline_los_distribution", reports.HEADLINE_LOS_DISTRIBUTION, "department"
        ),
    ]
)

_TABLE_COLUMNS = ", ".join(
    f"('{table.name}', {table.columns})" for table in CORE_TABLES
)

RUN_HEADLINES_FROM_CSV = f"""
WITH {SPLIT_LINES}, table_columns(table_name, wanted) AS (VALUES {_TABLE_COLUMNS}), headers AS (
    SELECT delivery, table_name, arg_min_null(fields, line_id) AS names FROM split_lines WHERE line_no = 1 GROUP BY ALL
), in_table_order AS MATERIALIZED (
    SELECT line_id, table_name, line_no, [fields[list_position(names, name)] FOR name IN wanted] AS fields
    FROM split_lines JOIN headers USING (delivery, table_name) JOIN table_columns USING (table_name)
    WHERE list_sort(names) = list_sort(wanted) AND len(split_lines.fields) = len(wanted)
), {_quarantine_load_sql("in_table_order")},
{", ".join(f"{table.name} AS (FROM loaded_{table.name})" for table in CORE_TABLES)}
{RUN_HEADLINE_PACK}"""

EXPORT_CSV_DATASET = union_all_sql(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(nullif({column}::VARCHAR, '')) AS filled,
        coalesce(sum(length({column}::VARCHAR)), 0)::BIGINT AS characters
    FROM {table.name}"""
    for table in CORE_TABLES
    for column in table.columns
)

WRITE_LOOKUP_LAYOUT = union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_rows, count(DISTINCT {column}) AS key_count,
        coalesce(max(key_rows), 0) AS largest_key_rows
    FROM (SELECT {column}, count({column}) OVER (PARTITION BY {column}) AS key_rows FROM {table})"""
    for table, column in [
        ("encounters", "patient_id"),
        ("encounters", "provider_id"),
        ("encounters", "department_id"),
        ("encounters", "admit_date"),
        ("diagnoses", "encounter_id"),
        ("procedure_log", "encounter_id"),
        ("prescriptions", "encounter_id"),
    ]
)

WRITE_PRIMARY_DIAGNOSES = "SELECT DISTINCT * FROM diagnoses WHERE is_primary"

LOOKUP_ENCOUNTERS = f"""
WITH volumes AS (
    SELECT department_id, count(*) AS n FROM encounters JOIN departments USING (department_id) GROUP BY ALL
)
SELECT 'provider_id' AS looked_up_by, * FROM encounters
WHERE provider_id IN (SELECT provider_id FROM ({reports.PROVIDER_LEADERBOARD}))
UNION ALL
SELECT 'department_id', * FROM encounters WHERE department_id IN (
    (SELECT department_id FROM volumes ORDER BY n DESC, department_id LIMIT 1),
    (SELECT department_id FROM volumes ORDER BY n, department_id LIMIT 1)
)"""


def _analysis_cells_sql(analysis: str) -> str:
    """Build a query that unpivots an analysis. Its unique key comes first, so sorting whole rows sorts by key."""
    return f"""
SELECT '{analysis}' AS analysis, row_no, column_name,
    CASE WHEN cell.kind <> 'DOUBLE' THEN cell.written END AS cell_text,
    CASE WHEN cell.kind = 'DOUBLE' THEN try_cast(cell.written AS DOUBLE) END AS figure
FROM (
    UNPIVOT (
        SELECT row_number() OVER (ORDER BY result) AS row_no,
            {{'kind': typeof(COLUMNS(*)), 'written': COLUMNS(*)::VARCHAR}}
        FROM ({getattr(reports, analysis.upper())}) result
    ) ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE cell
)"""


RUN_ANALYSES_FROM_LAYOUT = f"""
WITH {", ".join(map(_load_extract_sql, CORE_TABLES))} FROM (
    WITH {", ".join(f"{table.name} AS (FROM loaded_{table.name})" for table in CORE_TABLES)}
    {union_all_sql(map(_analysis_cells_sql, " ".join(_ANALYSES.values()).split()))}
)"""
