"""DuckDB reference queries for each analysis and headline report, using default parameters."""

from wardlens.duckdb_sql import (
    CLAIMS_CTE,
    READMISSION_GAPS_CTE,
    STAYS_CTE,
    mean,
    percent_sql,
    rounded_ratio_sql,
    count_if_sql,
    total,
)

GENDER_SPLIT = f"""
SELECT count(*) AS total_patients, {count_if_sql("gender = 'F'")} AS female, {count_if_sql("gender = 'M'")} AS male,
    {percent_sql("female", "total_patients")} AS pct_female
FROM patients"""

AGE_DISTRIBUTION = f"""
WITH counts AS (
    SELECT CASE WHEN year(birth_date) > 2006 THEN '0-17  (Pediatric)'
                WHEN year(birth_date) > 1989 THEN '18-34 (Young adult)'
                WHEN year(birth_date) > 1974 THEN '35-49 (Adult)'
                WHEN year(birth_date) > 1959 THEN '50-64 (Older adult)'
                WHEN birth_date IS NOT NULL THEN '65+   (Senior)' END AS age_band,
        count(*) AS patients
    FROM patients GROUP BY ALL
)
SELECT *, {percent_sql("patients", "sum(patients) OVER ()")} AS pct_of_total FROM counts ORDER BY 1"""

INSURANCE_MIX = f"""
WITH counts AS (SELECT insurance_provider, count(*) AS patients FROM patients GROUP BY ALL)
SELECT *, {percent_sql("patients", "sum(patients) OVER ()")} AS pct_of_total FROM counts ORDER BY 2 DESC, 1"""

TOP_LOCATIONS = "FROM patients SELECT state, city, count(*) AS patients GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 10"

MONTHLY_ADMISSIONS = f"WITH {STAYS_CTE} SELECT month, count(*) AS admissions FROM stays GROUP BY ALL ORDER BY 1"

ADMISSIONS_GROWTH = f"""
WITH months AS (SELECT * FROM ({MONTHLY_ADMISSIONS}) WHERE month IS NOT NULL)
SELECT this.month, this.admissions, earlier.admissions AS prev_month, this.admissions - prev_month AS change,
    {percent_sql("change", "prev_month")} AS pct_change
FROM months this ASOF LEFT JOIN months earlier ON this.month > earlier.month ORDER BY 1"""

LOS_BY_DEPARTMENT = f"""
WITH {STAYS_CTE}
SELECT department_name, count(*) AS encounters, {mean("los", 2)} AS avg_los_days, max(los) AS max_los_days
FROM stays JOIN departments USING (department_id) GROUP BY ALL ORDER BY 3 DESC, 1"""

LOS_BY_ADMISSION_TYPE = f"""
WITH {STAYS_CTE}
SELECT admission_type, count(*) AS encounters, {mean("los", 2)} AS avg_los_days
FROM stays GROUP BY ALL ORDER BY 3 DESC, 1"""

SAME_DAY_SHARE = f"""
WITH {STAYS_CTE}, counts AS (
    SELECT CASE los = 0 WHEN true THEN 'Same-day' WHEN false THEN 'Overnight+' END AS stay_type, count(*) AS encounters
    FROM stays GROUP BY ALL
)
SELECT *, {percent_sql("encounters", "sum(encounters) OVER ()")} AS pct FROM counts ORDER BY 2 DESC, 1"""

LOS_PERCENTILES = f"""
WITH {STAYS_CTE}
SELECT department_name, count(*) AS encounters, median(los) AS median_los, round(quantile_cont(los, 0.9), 1) AS p90_los
FROM stays JOIN departments USING (department_id) GROUP BY ALL ORDER BY 3 DESC, 1"""

READMISSION_FLAGS_ALL = f"""
WITH {READMISSION_GAPS_CTE}
SELECT encounter_id, patient_id, discharge_date, next_admit_date, gap AS days_to_next_admit,
    came_back AS is_readmission_index
FROM gaps"""

READMISSION_FLAGS = f"""
SELECT * FROM ({READMISSION_FLAGS_ALL}) WHERE days_to_next_admit IS NOT NULL ORDER BY 5, 1 LIMIT 20"""

_READMISSION_FIGURES = f"""count(*) AS index_discharges, {count_if_sql("came_back")} AS readmissions_30d,
    {percent_sql("readmissions_30d", "index_discharges", 2)} AS readmission_rate_pct"""

READMISSION_RATE = (
    f"WITH {READMISSION_GAPS_CTE} SELECT {_READMISSION_FIGURES} FROM gaps"
)

READMISSION_BY_DEPARTMENT = f"""
WITH {READMISSION_GAPS_CTE}
SELECT department_name, {_READMISSION_FIGURES}
FROM gaps JOIN departments USING (department_id) GROUP BY 1 HAVING index_discharges >= 50 ORDER BY 4 DESC, 1"""

_STAFF_WORK = f"""{STAYS_CTE},
staff_work AS (
    SELECT providers.*, first_name || ' ' || last_name AS provider_name, encounter_id, los
    FROM providers LEFT JOIN stays USING (provider_id)
)"""

PROVIDER_LEADERBOARD = f"""
WITH {_STAFF_WORK}, workloads AS (
    SELECT provider_id, provider_name, specialty, count(encounter_id) AS encounters, {mean("los", 2)} AS avg_los_days
    FROM staff_work GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY encounters DESC) AS workload_rank FROM workloads ORDER BY 6, 1 LIMIT 15"""

TOP_PROVIDER_PER_DEPARTMENT = f"""
WITH {_STAFF_WORK}, workloads AS (
    SELECT department_name, provider_name, count(encounter_id) AS encounters
    FROM staff_work JOIN departments USING (department_id) GROUP BY ALL
)
SELECT * FROM workloads
QUALIFY encounters = max(encounters) OVER (PARTITION BY department_name) ORDER BY 3 DESC, 1, 2"""

DEPARTMENT_THROUGHPUT = f"""
WITH counts AS (
    SELECT department_name, department_type, count(encounter_id) AS encounters
    FROM departments LEFT JOIN encounters USING (department_id) GROUP BY ALL
)
SELECT *, {percent_sql("encounters", "sum(encounters) OVER ()")} AS pct_of_all_encounters FROM counts ORDER BY 3 DESC, 1, 2"""

ENCOUNTERS_PER_PROVIDER = f"""
WITH {_STAFF_WORK}, counts AS (
    SELECT department_name, count(DISTINCT provider_id) AS providers, count(encounter_id) AS encounters
    FROM staff_work JOIN departments USING (department_id) GROUP BY ALL
)
SELECT *, {rounded_ratio_sql("encounters", "providers", 1)} AS encounters_per_provider FROM counts ORDER BY 4 DESC, 1"""

FINANCIAL_SUMMARY = f"""
WITH {CLAIMS_CTE}
SELECT {total("charge")} AS total_billed, {total("paid")} AS total_collected, {total("charge - paid")} AS outstanding,
    {percent_sql("total_collected", "total_billed")} AS collection_rate_pct
FROM claims"""

REVENUE_BY_PAYER = f"""
WITH {CLAIMS_CTE}
SELECT insurance_provider, count(*) AS claims, {total("charge")} AS total_billed, {total("paid")} AS total_collected,
    {percent_sql("total_collected", "total_billed")} AS collection_rate_pct
FROM claims JOIN encounters USING (encounter_id) JOIN patients USING (patient_id) GROUP BY 1 ORDER BY 3 DESC, 1"""

REVENUE_BY_DEPARTMENT = f"""
WITH {CLAIMS_CTE}, sums AS (
    SELECT department_name, count(DISTINCT encounter_id) AS encounters, {total("charge")} AS total_billed
    FROM claims JOIN encounters USING (encounter_id) JOIN departments USING (department_id) GROUP BY ALL
)
SELECT *, {rounded_ratio_sql("total_billed", "encounters", 2)}::DECIMAL(22, 2) AS avg_charge_per_encounter
FROM sums ORDER BY 3 DESC, 1"""

OUTSTANDING_BY_STATUS = f"""
WITH {CLAIMS_CTE}, sums AS (
    SELECT payment_status, count(*) AS claims, {total("charge - paid")} AS outstanding_balance FROM claims GROUP BY ALL
)
SELECT *, {percent_sql("claims", "sum(claims) OVER ()")} AS pct_of_claims FROM sums ORDER BY 3 DESC, 1"""

MONTHLY_REVENUE = f"""
WITH {CLAIMS_CTE}, {STAYS_CTE}
SELECT month, {total("charge")} AS billed_revenue FROM claims JOIN stays USING (encounter_id) GROUP BY ALL ORDER BY 1"""

CUMULATIVE_REVENUE = f"""
SELECT month, billed_revenue AS monthly_billed,
    (sum(billed_revenue) OVER (ORDER BY month))::DECIMAL(22, 2) AS cumulative_billed
FROM ({MONTHLY_REVENUE}) WHERE month IS NOT NULL ORDER BY 1"""

PATIENT_SPEND = f"""
WITH {CLAIMS_CTE}
SELECT patient_id, {total("charge")} AS lifetime_billed, count(DISTINCT encounter_id) AS visits,
    ntile(4) OVER (ORDER BY lifetime_billed, patient_id) AS spend_quartile
FROM claims JOIN encounters USING (encounter_id) WHERE patient_id IS NOT NULL GROUP BY 1"""

SPEND_QUARTILES = f"""
SELECT spend_quartile, count(*) AS patients, min(lifetime_billed) AS min_billed,
    {mean("lifetime_billed", 2)}::DECIMAL(22, 2) AS avg_billed, max(lifetime_billed) AS max_billed,
    {mean("visits", 1)} AS avg_encounters
FROM ({PATIENT_SPEND}) GROUP BY ALL ORDER BY 1"""

DIAGNOSIS_PARETO = f"""
WITH counts AS (
    SELECT diagnosis_description, count(*) AS encounters
    FROM (SELECT DISTINCT * FROM diagnoses WHERE is_primary) GROUP BY ALL
)
SELECT *, {percent_sql("encounters", "sum(encounters) OVER ()")} AS pct_of_total,
    {percent_sql("sum(encounters) OVER so_far", "sum(encounters) OVER ()")} AS cumulative_pct
FROM counts WINDOW so_far AS (ORDER BY encounters DESC, diagnosis_description) ORDER BY 2 DESC, 1"""

HEADLINE_GENDER = (
    f"SELECT total_patients AS total, female, male, pct_female FROM ({GENDER_SPLIT})"
)

HEADLINE_AGE = f"""
WITH lived AS (SELECT date_diff('day', birth_date, DATE '2024-12-31') AS days FROM patients), counts AS (
    SELECT CASE WHEN days >= 65 * 365.25 THEN '65+   Senior'
                WHEN days >= 50 * 365.25 THEN '50-64 Older adult'
                WHEN days >= 35 * 365.25 THEN '35-49 Adult'
                WHEN days >= 18 * 365.25 THEN '18-34 Young adult'
                WHEN days IS NOT NULL THEN '0-17  Pediatric' END AS age_band,
        count(*) AS patients
    FROM lived GROUP BY ALL
)
SELECT *, {percent_sql("patients", "sum(patients) OVER ()")} AS pct FROM counts ORDER BY 1"""

HEADLINE_INSURANCE = f"""
SELECT insurance_provider AS payer, patients, pct_of_total AS pct FROM ({INSURANCE_MIX}) ORDER BY 2 DESC, 1"""

HEADLINE_LOS = f"""
SELECT department_name AS department, encounters, avg_los_days FROM ({LOS_BY_DEPARTMENT}) ORDER BY 3 DESC, 1"""

HEADLINE_READMISSION = f"""
SELECT index_discharges, readmissions_30d, readmission_rate_pct AS rate_pct FROM ({READMISSION_RATE})"""

HEADLINE_READMISSION_BY_DEPARTMENT = f"""
SELECT department_name AS department, index_discharges, readmission_rate_pct AS rate_pct
FROM ({READMISSION_BY_DEPARTMENT}) ORDER BY 3 DESC, 1"""

HEADLINE_TOP_PROVIDERS = f"""
SELECT provider_name AS provider, specialty, encounters
FROM ({PROVIDER_LEADERBOARD}) ORDER BY workload_rank, provider_id LIMIT 5"""

HEADLINE_FINANCIALS = FINANCIAL_SUMMARY

HEADLINE_PAYER_COLLECTIONS = f"""
SELECT insurance_provider AS payer, claims, round(total_billed)::DECIMAL(22, 0) AS total_billed, collection_rate_pct
FROM ({REVENUE_BY_PAYER}) exact ORDER BY exact.total_billed DESC, 1"""

HEADLINE_TOP_DEPARTMENTS = f"""
SELECT department_name AS department, encounters, round(total_billed)::DECIMAL(22, 0) AS total_billed
FROM ({REVENUE_BY_DEPARTMENT}) ORDER BY 3 DESC, 1 LIMIT 5"""

HEADLINE_TOP_DIAGNOSES = f"""
SELECT diagnosis_description AS diagnosis, encounters, pct_of_total AS pct_of_primary
FROM ({DIAGNOSIS_PARETO}) ORDER BY 2 DESC, 1 LIMIT 8"""

HEADLINE_LOS_DISTRIBUTION = f"""
WITH {STAYS_CTE}
SELECT department_name AS department, count(*) AS encounters, median(los) AS median_los,
    list(los ORDER BY los)[9 * (count(los) - 1) // 10 + 1] AS p90_los
FROM stays JOIN departments USING (department_id) GROUP BY ALL ORDER BY 3 DESC, 1"""
