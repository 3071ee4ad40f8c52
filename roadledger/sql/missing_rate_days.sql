-- chain corrected
-- Ledger rows that cannot be priced.
pr AS (SELECT employee_id, count(*) AS n, max(rate1) AS rate1, max(rate2) AS rate2, max(rate4) AS rate4
       FROM profiles GROUP BY employee_id),
r AS (
    SELECT l.*, CASE WHEN pr.n IS NULL THEN 'no_profile'
                     WHEN pr.n > 1 THEN 'many_profiles'
                     WHEN (CASE l.band WHEN 1 THEN pr.rate1 WHEN 2 THEN pr.rate2 WHEN 4 THEN pr.rate4 END) IS NULL THEN 'null_rate'
                END AS reason
    FROM ledger l LEFT JOIN pr ON pr.employee_id = l.employee_id
)
SELECT employee_id, ledger_date, kind, band, credit, reason FROM r WHERE reason IS NOT NULL
