-- chain
-- Distinct valid missions with Gregorian start, end and span.
d AS (SELECT DISTINCT * FROM missions)
SELECT d.mission_id, d.employee_id, d.start_date, d.end_date, cs.day AS start_day, ce.day AS end_day,
       date_diff('day', cs.day, ce.day) + 1 AS span_days, d.mtime, d.mis_code, d.approve
FROM d JOIN cal cs ON cs.jtext = d.start_date JOIN cal ce ON ce.jtext = d.end_date
WHERE d.mission_id IS NOT NULL AND d.employee_id IS NOT NULL AND ce.day >= cs.day
