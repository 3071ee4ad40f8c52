-- chain
-- Validity periods of the daily rates; an employee's last one has no end.
done AS (SELECT 1)
SELECT r.employee_id, r.valid_from, c.jtext AS valid_to, r.rate1, r.rate2, r.rate3, r.rate4
FROM rate_spans r LEFT JOIN cal c ON c.day = r.last_day
