-- chain
-- Qualifying legs of the padded period.
final AS (SELECT 1)
SELECT form_id, employee_id, work_date, begin_hhmm, end_hhmm, from_post, to_post, distance,
       cost_code, from_name, to_name, band
FROM legs
