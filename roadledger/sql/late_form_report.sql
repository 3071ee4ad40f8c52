-- chain
-- Valid forms recorded more than 30 days after their day, per employee and month.
d AS (SELECT DISTINCT * FROM work_forms),
v AS (
    SELECT d.*, c.day AS work_day FROM d JOIN cal c ON c.jtext = d.form_date
    WHERE d.form_id IS NOT NULL AND d.employee_id IS NOT NULL AND d.from_post IS NOT NULL AND d.to_post IS NOT NULL
      AND (d.begin_time IS NULL OR (regexp_full_match(rtrim(d.begin_time), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(rtrim(d.begin_time), ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(rtrim(d.begin_time), ':', 2) AS INTEGER) <= 59)) AND (d.end_time IS NULL OR (regexp_full_match(rtrim(d.end_time), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(rtrim(d.end_time), ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(rtrim(d.end_time), ':', 2) AS INTEGER) <= 59)) AND (d.overtime IS NULL OR (regexp_full_match(rtrim(d.overtime), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(rtrim(d.overtime), ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(rtrim(d.overtime), ':', 2) AS INTEGER) <= 59))
),
l AS (SELECT *, date_diff('day', work_day, CAST(timezone('UTC', recorded_at) AS DATE)) AS delay FROM v)
SELECT employee_id, substr(form_date, 1, 7) AS jalali_month, count(*) AS n_late, max(delay)::INTEGER AS max_delay_days
FROM l WHERE delay > 30 GROUP BY employee_id, substr(form_date, 1, 7)
