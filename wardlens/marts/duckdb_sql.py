"""Equivalent DuckDB SQL queries for each mart with its default parameters."""

from wardlens.analyses.duckdb_sql import PATIENT_SPEND
from wardlens.duckdb_sql import (
    CLAIMS_CTE,
    ENCOUNTER_AMOUNTS_CTE,
    READMISSION_GAPS_CTE,
    PRIMARY_CODES_CTE,
    STAYS_CTE,
    mean,
    percent_sql,
    count_if_sql,
    total,
)

ENCOUNTER_MART = f"""
WITH {STAYS_CTE}, {ENCOUNTER_AMOUNTS_CTE}, {PRIMARY_CODES_CTE}
SELECT encounter_id, month AS admit_month, department_name, insurance_provider, los AS los_days, primary_code,
    (SELECT count(DISTINCT d) FROM diagnoses d WHERE d.encounter_id = stays.encounter_id) AS diagnosis_count,
    (SELECT count(DISTINCT p) FROM procedure_log p WHERE p.encounter_id = stays.encounter_id) AS procedure_count,
    (SELECT count(DISTINCT p) FROM prescriptions p WHERE p.encounter_id = stays.encounter_id) AS prescription_count,
    coalesce(claim_count, 0) AS claim_count, coalesce(charge, 0)::DECIMAL(22, 2) AS total_billed,
    coalesce(paid, 0)::DECIMAL(22, 2) AS total_collected
FROM stays LEFT JOIN departments USING (department_id) LEFT JOIN patients USING (patient_id)
    LEFT JOIN primary_codes USING (encounter_id) LEFT JOIN encounter_money USING (encounter_id)"""

PATIENT_SPEND_RANKING = f"""
SELECT patient_id, lifetime_billed, spend_quartile, rank() OVER (ORDER BY lifetime_billed DESC) AS spend_rank,
    (sum(lifetime_billed) OVER (ORDER BY lifetime_billed DESC, patient_id))::DECIMAL(22, 2) AS cumulative_billed,
    {percent_sql("cumulative_billed", "sum(lifetime_billed) OVER ()")} AS cumulative_pct
FROM ({PATIENT_SPEND})"""

COLLECTIONS_WORKLIST = f"""
WITH {CLAIMS_CTE}, debtors AS (
    SELECT patient_id, insurance_provider, {total("charge - paid")} AS outstanding,
        {count_if_sql("charge > paid")} AS open_claims, min(discharge_date) FILTER (charge > paid) AS oldest_discharge
    FROM claims JOIN encounters USING (encounter_id) JOIN patients USING (patient_id) GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY insurance_provider ORDER BY outstanding DESC) AS balance_rank
FROM debtors WHERE outstanding > 0 QUALIFY balance_rank <= 20"""

REVENUE_CUBE = f"""
WITH {CLAIMS_CTE}, {STAYS_CTE}
SELECT grouping(department_name, insurance_provider, month) AS rolled_up, department_name, insurance_provider, month,
    count(*) AS claims, count(DISTINCT patient_id) AS patients, {total("charge")} AS total_billed,
    {total("paid")} AS total_collected, {total("charge - paid")} AS outstanding
FROM claims JOIN stays USING (encounter_id)
    LEFT JOIN departments USING (department_id) LEFT JOIN patients USING (patient_id)
GROUP BY CUBE (department_name, insurance_provider, month) HAVING count(*) > 0"""

COHORT_RETENTION = f"""
WITH {STAYS_CTE}, visits AS (
    SELECT patient_id, month, min(month) OVER (PARTITION BY patient_id) AS cohort_month
    FROM stays WHERE patient_id IS NOT NULL AND month IS NOT NULL
), cohorts AS (SELECT cohort_month, count(DISTINCT patient_id) AS cohort_patients FROM visits GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
    count(DISTINCT patient_id) AS active_patients, count(*) AS encounters, cohort_patients,
    {percent_sql("active_patients", "cohort_patients")} AS retention_pct
FROM visits JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 5"""

POPULATION_GROWTH = f"""
WITH joiners AS (
    SELECT date_trunc('month', registration_date)::DATE AS joined, insurance_provider, count(*) AS patients
    FROM patients WHERE registration_date IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT month, insurance_provider, sum(patients * (joined = month)::INT)::BIGINT AS new_patients,
        sum(patients * (joined <= month)::INT)::BIGINT AS total_patients
    FROM (SELECT *, unnest(list(DISTINCT joined) OVER ()) AS month FROM joiners) GROUP BY ALL
)
SELECT *, {percent_sql("total_patients", "sum(total_patients) OVER (PARTITION BY month)")} AS pct_of_population FROM totals"""

DEPARTMENT_SCORECARD = f"""
WITH {READMISSION_GAPS_CTE}, {ENCOUNTER_AMOUNTS_CTE}
SELECT department_id, date_trunc('month', admit_date)::DATE AS month, count(*) AS admissions,
    count(DISTINCT patient_id) AS patients, {count_if_sql("came_back")} AS readmissions_30d,
    {mean("date_diff('day', admit_date, discharge_date)", 2)} AS avg_los_days, {total("charge")} AS total_billed,
    {percent_sql("sum(paid)", "sum(charge)")} AS collection_rate_pct
FROM gaps JOIN departments USING (department_id) LEFT JOIN encounter_money USING (encounter_id)
WHERE admit_date IS NOT NULL GROUP BY ALL"""

DAILY_BED_CENSUS = f"""
WITH days AS (
    SELECT department_id, unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM departments
), usable AS (FROM encounters WHERE admit_date IS NOT NULL AND (discharge_date IS NULL OR discharge_date >= admit_date))
SELECT department_id, day AS census_date, {count_if_sql("admit_date = day")} AS admitted,
    {count_if_sql("discharge_date = day")} AS discharged,
    {count_if_sql("admit_date <= day AND (discharge_date IS NULL OR discharge_date > day)")} AS occupied
FROM days LEFT JOIN usable USING (department_id) GROUP BY ALL"""

LONG_STAY_WORKLIST = f"""
WITH {STAYS_CTE}, {ENCOUNTER_AMOUNTS_CTE}
SELECT encounter_id, department_name, los AS los_days,
    round(quantile_cont(los, 0.9) OVER (PARTITION BY department_name), 1) AS p90_los, los - p90_los AS excess_days,
    coalesce(charge, 0)::DECIMAL(22, 2) AS total_billed
FROM stays JOIN departments USING (department_id) LEFT JOIN encounter_money USING (encounter_id)
QUALIFY los > p90_los"""

PROVIDER_CASE_MIX_LOS = f"""
WITH {STAYS_CTE}, {PRIMARY_CODES_CTE}, cases AS (
    SELECT provider_id, los, avg(los) OVER (PARTITION BY primary_code, admission_type) AS expected
    FROM stays LEFT JOIN primary_codes USING (encounter_id) WHERE los >= 0
)
SELECT provider_id, count(*) AS encounters, sum(los)::BIGINT AS observed_days, sum(expected) AS expected_days,
    observed_days / nullif(expected_days, 0) AS los_index
FROM cases JOIN providers USING (provider_id) GROUP BY 1"""

READMISSION_BY_DIAGNOSIS = f"""
WITH {READMISSION_GAPS_CTE}, {ENCOUNTER_AMOUNTS_CTE}, {PRIMARY_CODES_CTE}
SELECT primary_code, count(*) AS index_discharges, {count_if_sql("came_back")} AS readmissions_30d,
    {percent_sql("readmissions_30d", "index_discharges", 2)} AS readmission_rate_pct,
    {total("CASE WHEN came_back THEN charge END")} AS return_billed
FROM gaps LEFT JOIN primary_codes USING (encounter_id)
    LEFT JOIN encounter_money ON encounter_money.encounter_id = next_id
GROUP BY 1 HAVING index_discharges >= 50"""

READMISSION_FLOWS = f"""
WITH {READMISSION_GAPS_CTE}, flows AS (
    SELECT gaps.department_id AS from_department_id, later.department_id AS to_department_id, count(*) AS readmissions,
        {count_if_sql("gap < 0")} AS overlapping, {mean("gap", 2)} AS avg_gap_days
    FROM gaps JOIN encounters later ON later.encounter_id = next_id WHERE came_back GROUP BY ALL
)
SELECT *, {percent_sql("readmissions", "sum(readmissions) OVER (PARTITION BY from_department_id)")} AS pct_of_department
FROM flows"""

CARE_EPISODES = f"""
WITH {READMISSION_GAPS_CTE}, {ENCOUNTER_AMOUNTS_CTE}, marked AS (
    SELECT *, encounter_id NOT IN (SELECT next_id FROM gaps WHERE came_back) AS opens
    FROM encounters LEFT JOIN encounter_money USING (encounter_id)
    WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL
), numbered AS (
    SELECT *, {count_if_sql("opens")} OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id) AS episode_no
    FROM marked
)
SELECT min(encounter_id) FILTER (opens) AS first_encounter_id, patient_id, episode_no, min(admit_date) AS start_date,
    max(discharge_date) AS end_date, count(*) AS encounters, {total("charge")} AS total_billed
FROM numbered GROUP BY ALL"""

TIME_TO_READMISSION = f"""
WITH {READMISSION_GAPS_CTE}, spells AS (
    SELECT admission_type, next_id, greatest(0, coalesce(gap, DATE '2024-12-31' - discharge_date)) AS days_after,
        count(*) OVER (PARTITION BY admission_type ORDER BY days_after DESC) AS at_risk
    FROM gaps WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL AND discharge_date IS NOT NULL
), steps AS (
    SELECT admission_type, days_after, at_risk, count(*) AS returned FROM spells WHERE next_id IS NOT NULL GROUP BY ALL
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY admission_type ORDER BY days_after) AS still_out
FROM steps"""

TOP_MEDICATIONS_BY_DIAGNOSIS = f"""
WITH {PRIMARY_CODES_CTE}, coded AS (
    SELECT *, count(*) OVER (PARTITION BY primary_code) AS cases FROM primary_codes WHERE primary_code IS NOT NULL
), counts AS (
    SELECT primary_code, medication_name, cases, count(DISTINCT encounter_id) AS encounters
    FROM coded JOIN prescriptions USING (encounter_id) WHERE medication_name IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (cases), rank() OVER (PARTITION BY primary_code ORDER BY encounters DESC) AS medication_rank,
    {percent_sql("encounters", "cases")} AS pct_of_encounters
FROM counts QUALIFY medication_rank <= 3"""

PROCEDURE_TIMING = f"""
WITH timed AS (
    SELECT department_id, procedure_name, date_diff('day', admit_date, procedure_date) AS wait,
        CASE WHEN wait IS NULL THEN 'undated'
             WHEN wait < 0 OR procedure_date > discharge_date THEN 'outside' ELSE 'within' END AS timing
    FROM (SELECT DISTINCT * FROM procedure_log) JOIN encounters USING (encounter_id)
)
SELECT department_id, procedure_name, count(*) AS performed, {count_if_sql("timing = 'within'")} AS within_stay,
    {count_if_sql("timing = 'outside'")} AS outside_stay, {count_if_sql("timing = 'undated'")} AS undated,
    {mean("CASE WHEN timing = 'within' THEN wait END", 2)} AS avg_wait_days
FROM timed GROUP BY ALL"""
