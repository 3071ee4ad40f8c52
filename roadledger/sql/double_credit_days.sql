-- chain corrected
-- Employee-days credited more than one full day.
final AS (SELECT 1)
SELECT employee_id, ledger_date, count(*) AS n_rows, CAST(sum(credit) AS DECIMAL(20, 1)) AS credit,
       string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
FROM ledger GROUP BY employee_id, ledger_date HAVING sum(credit) > 1
