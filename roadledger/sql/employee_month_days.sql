-- chain corrected
-- Credited days per employee and month, split into work and bonus days.
final AS (SELECT 1)
SELECT employee_id, substr(ledger_date, 1, 7) AS jalali_month, CAST(sum(credit) AS DECIMAL(20, 1)) AS days,
       count(*) FILTER (WHERE kind = 'work') AS work_days,
       CAST(coalesce(sum(credit) FILTER (WHERE kind <> 'work'), 0) AS DECIMAL(20, 1)) AS bonus_days
FROM ledger GROUP BY employee_id, substr(ledger_date, 1, 7)
