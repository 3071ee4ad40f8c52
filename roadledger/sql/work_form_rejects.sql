-- chain
-- Distinct invalid work forms with the first rule they break.
d AS (SELECT DISTINCT * FROM work_forms),
r AS (
    SELECT d.*,
           CASE WHEN d.form_id IS NULL OR d.employee_id IS NULL OR d.from_post IS NULL OR d.to_post IS NULL THEN 'missing_key'
                WHEN NOT EXISTS (SELECT 1 FROM cal c WHERE c.jtext = d.form_date) THEN 'bad_date'
                WHEN NOT ((d.begin_time IS NULL OR (regexp_full_match(rtrim(d.begin_time), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(rtrim(d.begin_time), ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(rtrim(d.begin_time), ':', 2) AS INTEGER) <= 59)) AND (d.end_time IS NULL OR (regexp_full_match(rtrim(d.end_time), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(rtrim(d.end_time), ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(rtrim(d.end_time), ':', 2) AS INTEGER) <= 59)) AND (d.overtime IS NULL OR (regexp_full_match(rtrim(d.overtime), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(rtrim(d.overtime), ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(rtrim(d.overtime), ':', 2) AS INTEGER) <= 59))) THEN 'bad_clock'
           END AS reason
    FROM d
)
SELECT form_id, employee_id, reason, form_date, begin_time, end_time, overtime FROM r WHERE reason IS NOT NULL
