-- chain
-- Distinct valid work forms with their Gregorian day.
d AS (SELECT DISTINCT * FROM work_forms)
SELECT d.form_id, d.employee_id, d.form_date, c.day AS work_day, d.begin_time, d.end_time, d.overtime,
       d.description, d.cost_code, d.from_post, d.to_post, d.recorded_at
FROM d JOIN cal c ON c.jtext = d.form_date
WHERE d.form_id IS NOT NULL AND d.employee_id IS NOT NULL AND d.from_post IS NOT NULL AND d.to_post IS NOT NULL
  AND (d.begin_time IS NULL OR (regexp_full_match(rtrim(d.begin_time), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(rtrim(d.begin_time), ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(rtrim(d.begin_time), ':', 2) AS INTEGER) <= 59)) AND (d.end_time IS NULL OR (regexp_full_match(rtrim(d.end_time), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(rtrim(d.end_time), ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(rtrim(d.end_time), ':', 2) AS INTEGER) <= 59)) AND (d.overtime IS NULL OR (regexp_full_match(rtrim(d.overtime), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(rtrim(d.overtime), ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(rtrim(d.overtime), ':', 2) AS INTEGER) <= 59))
