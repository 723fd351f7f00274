"""DuckDB batch queries equivalent to the streaming jobs' results once all input has been processed."""

from wardlens.duckdb_sql import (
    READMISSION_GAPS_CTE,
    LATEST_BILLING_MESSAGES_CTE,
    LATEST_ENCOUNTER_MESSAGES_CTE,
    STAYS_CTE,
    build_claims_cte,
    mean,
    count_if_sql,
    total,
)

STREAM_FEED_INGEST = """
SELECT DISTINCT message_id, encounter_id,
    CASE WHEN is_delete THEN 'delete'
         WHEN patient_id IS NULL OR provider_id IS NULL OR department_id IS NULL OR admit_date IS NULL
            OR coalesce(admission_type, '') = '' THEN 'missing'
         WHEN discharge_date < admit_date THEN 'date_order'
         WHEN patient_id NOT IN (SELECT patient_id FROM patients)
            OR provider_id NOT IN (SELECT provider_id FROM providers)
            OR department_id NOT IN (SELECT department_id FROM departments) THEN 'orphan'
         ELSE 'accepted' END AS outcome,
    received_at - changed_at > INTERVAL 24 HOURS AS is_late
FROM encounter_feed"""

STREAM_MONTHLY_ADMISSIONS = f"""
WITH {STAYS_CTE}
SELECT month, department_name, count(*) AS admissions, {count_if_sql("los = 0")} AS same_day,
    {mean("los", 2)} AS avg_los_days
FROM stays JOIN departments USING (department_id) WHERE month IS NOT NULL GROUP BY ALL"""

STREAM_DEPARTMENT_ACTIVITY = f"""
WITH placed AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 6 HOURS, changed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM encounter_feed WHERE NOT is_delete AND department_id IS NOT NULL
)
SELECT window_start, department_id, count(*) AS messages, count(discharge_date) AS discharge_messages,
    {count_if_sql("admission_type = 'Emergency'")} AS emergency_messages
FROM placed GROUP BY ALL"""

STREAM_READMISSION_ALERTS = f"""
WITH {READMISSION_GAPS_CTE}
SELECT encounter_id AS index_encounter_id, patient_id, next_id AS return_encounter_id,
    next_admit_date AS return_admit_date, gap AS gap_days
FROM gaps WHERE came_back"""

STREAM_PAYER_COLLECTIONS = f"""
WITH {LATEST_BILLING_MESSAGES_CTE}, {LATEST_ENCOUNTER_MESSAGES_CTE}, {build_claims_cte("latest_billing_messages", "claims")},
owners AS (
    SELECT encounter_id, patient_id FROM latest_encounter_messages WHERE NOT is_delete
    UNION ALL
    SELECT encounter_id, patient_id FROM encounters ANTI JOIN encounter_feed USING (encounter_id)
)
SELECT insurance_provider, count(*) AS claims, {total("charge")} AS total_billed, {total("paid")} AS total_collected,
    {total("charge - paid")} AS outstanding
FROM claims LEFT JOIN owners USING (encounter_id) LEFT JOIN patients USING (patient_id) GROUP BY ALL"""

STREAM_UNBILLED_DISCHARGES = """
WITH discharges AS (
    SELECT encounter_id, min(changed_at) AS discharged_at, discharged_at + INTERVAL 7 DAYS AS deadline
    FROM encounter_feed WHERE NOT is_delete AND discharge_date = changed_at::DATE GROUP BY 1
), first_claims AS (SELECT encounter_id, min(changed_at) AS first_claim_at FROM billing_feed GROUP BY 1)
SELECT encounter_id, discharged_at, first_claim_at FROM discharges LEFT JOIN first_claims USING (encounter_id)
WHERE (first_claim_at IS NULL OR first_claim_at > deadline) AND deadline < (
    SELECT max(changed_at) FROM (SELECT changed_at FROM encounter_feed UNION ALL SELECT changed_at FROM billing_feed)
)"""
