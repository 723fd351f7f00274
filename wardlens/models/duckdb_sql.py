"""DuckDB reference query for the charge regression. The other models are tested on held-out data."""

from wardlens.duckdb_sql import STAYS_CTE

CHARGE_REGRESSION = f"""
WITH {STAYS_CTE}, points AS (
    SELECT department_id, greatest(los, 1) AS x, sum(total_charge)::DOUBLE AS charge,
        (SELECT count(DISTINCT p) FROM procedure_log p WHERE p.encounter_id = stays.encounter_id) AS z
    FROM stays JOIN departments USING (department_id) JOIN (SELECT DISTINCT * FROM billing) USING (encounter_id)
    WHERE los >= 0 AND total_charge IS NOT NULL GROUP BY department_id, stays.encounter_id, los
), moments AS (
    SELECT department_id, count(*) AS n, avg(x) AS mx, avg(z) AS mz, avg(charge) AS mc,
        n * sum(x * x) - sum(x) * sum(x) AS xx, n * sum(z * z) - sum(z) * sum(z) AS zz,
        n * sum(x * z) - sum(x) * sum(z) AS xz, n * n * covar_pop(x, charge) AS xc, n * n * covar_pop(z, charge) AS zc
    FROM points GROUP BY 1 HAVING n >= 50
), fits AS (
    SELECT department_id, (zz * xc - xz * zc) / nullif(xx * zz - xz * xz, 0) AS per_day,
        (xx * zc - xz * xc) / nullif(xx * zz - xz * xz, 0) AS per_procedure,
        mc - per_day * mx - per_procedure * mz AS base_charge
    FROM moments
)
SELECT department_id, count(*) AS encounters, base_charge, per_day, per_procedure,
    sqrt(avg((charge - base_charge - per_day * x - per_procedure * z) ^ 2)) AS rmse
FROM points JOIN fits USING (department_id) GROUP BY ALL"""
