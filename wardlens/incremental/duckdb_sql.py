"""DuckDB reference queries that fully recompute the expected output of the incremental jobs."""

from wardlens.duckdb_sql import (
    CLAIMS_CTE,
    READMISSION_GAPS_CTE,
    LATEST_BILLING_MESSAGES_CTE,
    LATEST_ENCOUNTER_MESSAGES_CTE,
    build_claims_cte,
    build_readmission_gaps_cte,
    count_if_sql,
    union_all_sql,
    total,
)
from wardlens.schema import BILLING, ENCOUNTERS

MERGE_ENCOUNTER_FEED = f"""
WITH {LATEST_ENCOUNTER_MESSAGES_CTE}
SELECT *, 'kept' AS origin FROM encounters ANTI JOIN encounter_feed USING (encounter_id)
UNION ALL
SELECT {", ".join(ENCOUNTERS.columns)},
    CASE WHEN encounter_id IN (SELECT encounter_id FROM encounters) THEN 'updated' ELSE 'inserted' END
FROM latest_encounter_messages WHERE NOT is_delete"""

MERGE_BILLING_FEED = f"""
WITH {LATEST_BILLING_MESSAGES_CTE}
SELECT DISTINCT *, 'kept' AS origin FROM billing ANTI JOIN billing_feed USING (encounter_id)
UNION ALL
SELECT {", ".join(BILLING.columns)},
    CASE WHEN encounter_id IN (SELECT encounter_id FROM billing) THEN 'updated' ELSE 'inserted' END
FROM latest_billing_messages"""

REFRESH_MONTHLY_REVENUE = f"""
WITH {CLAIMS_CTE}, {build_claims_cte(f"({MERGE_BILLING_FEED})", "new_claims")}, charges AS (
    SELECT admit_date, charge AS old_charge, 0 AS new_charge FROM claims JOIN encounters USING (encounter_id)
    UNION ALL
    SELECT admit_date, 0, charge FROM new_claims JOIN ({MERGE_ENCOUNTER_FEED}) USING (encounter_id)
), months AS (
    SELECT date_trunc('month', admit_date)::DATE AS month, {total("old_charge")} AS billed_before,
        {total("new_charge")} AS billed_after, {total("new_charge - old_charge")} AS restated
    FROM charges WHERE admit_date IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(billed_after) OVER (ORDER BY month))::DECIMAL(22, 2) AS cumulative_after FROM months"""

REFRESH_READMISSION_FLAGS = f"""
WITH {READMISSION_GAPS_CTE}, merged AS ({MERGE_ENCOUNTER_FEED}), {build_readmission_gaps_cte("merged", "new_gaps")}
SELECT encounter_id, gaps.came_back AS flag_before, new_gaps.came_back AS flag_after
FROM gaps FULL JOIN new_gaps USING (encounter_id) WHERE flag_before IS DISTINCT FROM flag_after"""

CLAIM_STATUS_HISTORY = f"""
WITH {build_claims_cte("billing_feed", "messages")}, marked AS (
    SELECT *, row_number() OVER claim = 1 OR payment_status IS DISTINCT FROM lag(payment_status) OVER claim AS opens
    FROM messages WINDOW claim AS (PARTITION BY encounter_id ORDER BY changed_at, message_id)
), numbered AS (
    SELECT *, {count_if_sql("opens")} OVER (PARTITION BY encounter_id ORDER BY changed_at, message_id) AS period_no
    FROM marked
)
SELECT encounter_id, period_no, payment_status, min(changed_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY encounter_id ORDER BY period_no) AS valid_to, count(*) AS messages,
    last(charge - paid ORDER BY changed_at, message_id)::DECIMAL(22, 2) AS closing_balance
FROM numbered GROUP BY 1, 2, 3"""


def _aged_balances_sql(day: str) -> str:
    return f"""
WITH encounter_feed AS (FROM all_encounter_messages WHERE received_at::DATE <= DATE '{day}'),
    billing_feed AS (FROM all_billing_messages WHERE received_at::DATE <= DATE '{day}'),
    {build_claims_cte(f"({MERGE_BILLING_FEED})", "known_claims")}
SELECT DATE '{day}' AS close_date, insurance_provider,
    CASE WHEN charge < paid THEN 'credit' WHEN discharge_date IS NULL THEN 'undated'
         WHEN DATE '{day}' - discharge_date > 90 THEN '91+' WHEN DATE '{day}' - discharge_date > 60 THEN '61-90'
         WHEN DATE '{day}' - discharge_date > 30 THEN '31-60' ELSE '0-30' END AS age_band,
    count(*) AS claims, {total("charge - paid")} AS outstanding
FROM known_claims LEFT JOIN ({MERGE_ENCOUNTER_FEED}) USING (encounter_id) LEFT JOIN patients USING (patient_id)
WHERE charge <> paid GROUP BY ALL"""


RECEIVABLES_AGING = f"""
WITH all_encounter_messages AS (FROM encounter_feed), all_billing_messages AS (FROM billing_feed)
{union_all_sql(map(_aged_balances_sql, ["2024-12-31", "2025-01-31", "2025-02-28"]))}"""
