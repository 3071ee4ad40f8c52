-- chain corrected
-- Credited days per month, band and kind.
final AS (SELECT 1)
SELECT substr(ledger_date, 1, 7) AS jalali_month, band, kind, count(*) AS n_rows,
       CAST(sum(credit) AS DECIMAL(20, 1)) AS credit, count(DISTINCT employee_id) AS n_employees
FROM ledger GROUP BY substr(ledger_date, 1, 7), band, kind
