-- chain corrected
-- Every row of the corrected ledger with the rate in force on its day.
SELECT l.employee_id, l.ledger_date, l.band, l.credit,
       CASE l.band WHEN 1 THEN r.rate1 WHEN 2 THEN r.rate2 WHEN 4 THEN r.rate4 END AS price
FROM ledger l
LEFT JOIN rate_spans r ON r.employee_id = l.employee_id AND l.day BETWEEN r.first_day AND coalesce(r.last_day, l.day)
