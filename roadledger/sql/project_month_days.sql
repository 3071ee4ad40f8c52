-- chain corrected
-- Credited days per project code and month.
final AS (SELECT 1)
SELECT cost_code_max, substr(ledger_date, 1, 7) AS jalali_month, CAST(sum(credit) AS DECIMAL(20, 1)) AS days,
       count(*) AS n_rows, count(DISTINCT employee_id) AS n_employees
FROM ledger GROUP BY cost_code_max, substr(ledger_date, 1, 7)
