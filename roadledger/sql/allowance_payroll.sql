-- chain corrected
-- Credited days and approved missions per employee and month, at the rate in force on each day.
items AS (
    SELECT employee_id, day, ledger_date AS pay_date, credit AS days, band AS code, true AS derived FROM ledger
    UNION ALL
    SELECT m.employee_id, s.day, m.start_date, m.mtime, m.mis_code, false
    FROM (SELECT DISTINCT * FROM missions) m
    JOIN cal s ON s.jtext = m.start_date JOIN cal e ON e.jtext = m.end_date
    WHERE m.approve = 1 AND e.day >= s.day AND s.day BETWEEN $start_day AND $end_day
),
priced AS (
    SELECT i.*, CASE i.code WHEN 1 THEN r.rate1 WHEN 2 THEN r.rate2 WHEN 3 THEN r.rate3 WHEN 4 THEN r.rate4 END AS price
    FROM items i
    LEFT JOIN rate_spans r ON r.employee_id = i.employee_id AND i.day BETWEEN r.first_day AND coalesce(r.last_day, i.day)
    WHERE i.employee_id IN (SELECT employee_id FROM employees)
)
SELECT employee_id, substr(pay_date, 1, 7) AS jalali_month,
       CAST(coalesce(sum(days) FILTER (WHERE derived), 0) AS DECIMAL(20, 1)) AS ledger_days,
       CAST(coalesce(sum(days) FILTER (WHERE NOT derived), 0) AS DECIMAL(20, 1)) AS manual_days,
       CAST(coalesce(sum(days) FILTER (WHERE price IS NULL), 0) AS DECIMAL(20, 1)) AS unpriced_days,
       CAST(coalesce(sum(days * price), 0) AS DECIMAL(30, 1)) AS amount
FROM priced GROUP BY ALL
