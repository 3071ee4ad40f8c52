-- chain
-- Valid work forms whose end clock reads earlier than their start clock.
d AS (SELECT DISTINCT * FROM work_forms),
v AS (
    SELECT d.* FROM d JOIN cal c ON c.jtext = d.form_date
    WHERE d.form_id IS NOT NULL AND d.employee_id IS NOT NULL AND d.from_post IS NOT NULL AND d.to_post IS NOT NULL
      AND (d.begin_time IS NULL OR (regexp_full_match(rtrim(d.begin_time), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(rtrim(d.begin_time), ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(rtrim(d.begin_time), ':', 2) AS INTEGER) <= 59)) AND (d.end_time IS NULL OR (regexp_full_match(rtrim(d.end_time), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(rtrim(d.end_time), ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(rtrim(d.end_time), ':', 2) AS INTEGER) <= 59)) AND (d.overtime IS NULL OR (regexp_full_match(rtrim(d.overtime), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(rtrim(d.overtime), ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(rtrim(d.overtime), ':', 2) AS INTEGER) <= 59))
      AND d.begin_time IS NOT NULL AND d.end_time IS NOT NULL
),
h AS (
    SELECT form_id, employee_id, form_date,
           TRY_CAST(replace(regexp_replace(rtrim(begin_time), '^([^:]*):(?:.*:)?([^:])$$', '\1:0\2'), ':', '') AS INTEGER) AS begin_hhmm,
           TRY_CAST(replace(regexp_replace(rtrim(end_time), '^([^:]*):(?:.*:)?([^:])$$', '\1:0\2'), ':', '') AS INTEGER) AS end_hhmm
    FROM v
)
SELECT form_id, employee_id, form_date, begin_hhmm, end_hhmm FROM h WHERE end_hhmm < begin_hhmm
