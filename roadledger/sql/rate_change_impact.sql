-- chain corrected
-- Credited days whose rate differs from the one in force on the last day of the period.
r AS (
    SELECT l.*, CASE l.band WHEN 1 THEN d.rate1 WHEN 2 THEN d.rate2 WHEN 4 THEN d.rate4 END AS day_rate,
           CASE l.band WHEN 1 THEN x.rate1 WHEN 2 THEN x.rate2 WHEN 4 THEN x.rate4 END AS closing_rate
    FROM ledger l
    LEFT JOIN rate_spans d ON d.employee_id = l.employee_id AND l.day BETWEEN d.first_day AND coalesce(d.last_day, l.day)
    LEFT JOIN rate_spans x ON x.employee_id = l.employee_id AND $end_day BETWEEN x.first_day AND coalesce(x.last_day, $end_day)
)
SELECT employee_id, ledger_date, kind, band, credit, day_rate, closing_rate,
       CAST(credit * (closing_rate - day_rate) AS DECIMAL(30, 1)) AS change
FROM r WHERE day_rate IS DISTINCT FROM closing_rate
