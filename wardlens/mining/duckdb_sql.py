"""Brute-force DuckDB reference queries for the exact mining jobs."""

from wardlens.duckdb_sql import (
    READMISSION_GAPS_CTE,
    build_readmission_gaps_cte,
    count_if_sql,
)

DUPLICATE_PATIENT_GROUPS = """
WITH RECURSIVE cleaned AS (
    SELECT patient_id, birth_date, nullif(lower(trim(COLUMNS(['first_name', 'last_name', 'city']), ' ')), '')
    FROM patients WHERE birth_date <> DATE '1900-01-01'
), links AS (
    SELECT a.patient_id AS one, b.patient_id AS other FROM cleaned a JOIN cleaned b USING (birth_date)
    WHERE (a.first_name = b.first_name AND (a.last_name = b.last_name OR a.city = b.city))
        OR (a.last_name = b.last_name AND a.city = b.city)
), reached(patient_id, member) AS (
    SELECT patient_id, patient_id FROM patients
    UNION
    SELECT patient_id, other FROM reached JOIN links ON one = member
)
SELECT patient_id, min(member) AS person_id, count(*) AS group_size FROM reached GROUP BY ALL"""

COMORBIDITY_PAIRS = """
WITH held AS (
    SELECT patient_id, icd10_code AS code, count(*) OVER (PARTITION BY code) AS patients
    FROM diagnoses JOIN encounters USING (encounter_id) WHERE code <> '' AND patient_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both,
    a.patients AS patients_a, b.patients AS patients_b,
    patients_both * (SELECT count(DISTINCT patient_id) FROM held) / (patients_a * patients_b) AS lift
FROM held a JOIN held b ON a.patient_id = b.patient_id AND a.code < b.code
GROUP BY 1, 2, 4, 5 HAVING patients_both >= 5"""

FREQUENT_DIAGNOSIS_SETS = """
WITH RECURSIVE held AS (
    SELECT DISTINCT encounter_id, icd10_code AS code FROM diagnoses WHERE code <> '' AND encounter_id IS NOT NULL
), grown(encounter_id, codes, last_code, set_size) AS (
    SELECT encounter_id, code, code, 1::BIGINT FROM held
    UNION ALL
    SELECT encounter_id, codes || '|' || code, code, set_size + 1
    FROM grown JOIN held USING (encounter_id) WHERE code > last_code
    QUALIFY count(*) OVER (PARTITION BY codes, code)
        >= (SELECT greatest(5, count(DISTINCT encounter_id) / 1000) FROM held)
)
SELECT codes, set_size, count(*) AS encounters FROM grown WHERE set_size > 1 GROUP BY ALL"""

CONSOLIDATE_PATIENTS = f"""
WITH people AS MATERIALIZED ({DUPLICATE_PATIENT_GROUPS}), {READMISSION_GAPS_CTE}, merged AS (
    SELECT encounter_id, person_id AS patient_id, admit_date, discharge_date
    FROM encounters JOIN people USING (patient_id)
), {build_readmission_gaps_cte("merged", "new_gaps")}, survivors AS (
    FROM patients JOIN people USING (patient_id)
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY registration_date DESC NULLS LAST, patient_id DESC) = 1
)
SELECT person_id, survivors.patient_id AS surviving_id, insurance_provider, group_size AS records,
    count(encounter_id) AS encounters, {count_if_sql("gaps.came_back")} AS readmissions_before,
    {count_if_sql("new_gaps.came_back")} AS readmissions_after
FROM survivors LEFT JOIN new_gaps ON new_gaps.patient_id = person_id LEFT JOIN gaps USING (encounter_id) GROUP BY ALL"""
