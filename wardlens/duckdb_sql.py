"""Shared SQL fragments for the DuckDB reference queries that tests compare the Spark jobs against.

Each package defines its queries in a ``duckdb_sql`` module next to the corresponding jobs. The queries
are straightforward single-node SQL and share no logic with the jobs.
"""

from collections.abc import Iterable


def union_all_sql(statements: Iterable[str]) -> str:
    """Combine SQL statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def rounded_ratio_sql(numerator: str, denominator: str, places: int) -> str:
    """Return SQL for a ratio of counts or monetary amounts, rounded half away from zero.

    Both operands are scaled to integers before a single division, so rounding ties stay exact.
    """
    scale = 10**places
    return f"(round((({numerator}) * {100 * scale})::HUGEINT / nullif((({denominator}) * 100)::HUGEINT, 0)) / {scale})"


def percent_sql(numerator: str, denominator: str, places: int = 1) -> str:
    """Return SQL for a rounded percentage."""
    return rounded_ratio_sql(f"100 * ({numerator})", denominator, places)


def mean(value: str, places: int) -> str:
    """Return SQL for the rounded mean of the non-null values."""
    return rounded_ratio_sql(f"sum({value})", f"count({value})", places)


def total(amount: str) -> str:
    """Return SQL that sums a monetary amount, defaulting to 0 for empty input."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(22, 2)"


def count_if_sql(condition: str) -> str:
    """Return SQL that counts rows matching a condition, giving 0 for empty input."""
    return f"count(CASE WHEN {condition} THEN 1 END)"


STAYS_CTE = """
stays AS (
    SELECT *, date_diff('day', admit_date, discharge_date) AS los, date_trunc('month', admit_date)::DATE AS month
    FROM encounters
)"""


def build_claims_cte(billing_relation: str, cte_name: str) -> str:
    """Build a CTE that deduplicates a billing relation and adds ``charge`` and ``paid`` amounts."""
    return f"""
{cte_name} AS (
    SELECT *, coalesce(total_charge, 0) AS charge, coalesce(insurance_paid, 0) + coalesce(patient_paid, 0) AS paid
    FROM (SELECT DISTINCT * FROM {billing_relation})
)"""


CLAIMS_CTE = build_claims_cte("billing", "claims")

ENCOUNTER_AMOUNTS_CTE = f"""{CLAIMS_CTE},
encounter_money AS (
    SELECT encounter_id, count(*) AS claim_count, sum(charge) AS charge, sum(paid) AS paid FROM claims GROUP BY ALL
)"""

PRIMARY_CODES_CTE = """
primary_codes AS (
    SELECT encounter_id, icd10_code AS primary_code FROM diagnoses
    WHERE is_primary AND encounter_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY diagnosis_id) = 1
)"""


def build_readmission_gaps_cte(encounters_relation: str, cte_name: str) -> str:
    """Build a CTE that adds the next admission's ID and date, ``gap`` and ``came_back`` to every encounter."""
    return f"""
{cte_name} AS (
    WITH visits AS (
        SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id) AS visit_no
        FROM {encounters_relation} WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL
    ), successors AS (
        SELECT earlier.encounter_id, later.encounter_id AS next_id, later.admit_date AS next_admit_date
        FROM visits earlier JOIN visits later
            ON later.patient_id = earlier.patient_id AND later.visit_no = earlier.visit_no + 1
    )
    SELECT *, date_diff('day', discharge_date, next_admit_date) AS gap, coalesce(gap <= 30, false) AS came_back
    FROM {encounters_relation} LEFT JOIN successors USING (encounter_id)
)"""


READMISSION_GAPS_CTE = build_readmission_gaps_cte("encounters", "gaps")

LATEST_ENCOUNTER_MESSAGES_CTE = """
latest_encounter_messages AS (
    SELECT * FROM encounter_feed
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY changed_at DESC, message_id DESC) = 1
)"""

LATEST_BILLING_MESSAGES_CTE = """
latest_billing_messages AS (
    SELECT * FROM billing_feed
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY changed_at DESC, message_id DESC) = 1
)"""
