-- Every work form's clocks read as HHMM integers.
WITH t AS (
    SELECT form_id, begin_time, end_time, overtime,
           rtrim(begin_time) AS b, rtrim(end_time) AS e, rtrim(overtime) AS o
    FROM work_forms
),
r AS (
    SELECT *,
        replace(regexp_replace(b, '^([^:]*):(?:.*:)?([^:])$$', '\1:0\2'), ':', '') AS bd,
        replace(regexp_replace(e, '^([^:]*):(?:.*:)?([^:])$$', '\1:0\2'), ':', '') AS ed,
        replace(regexp_replace(o, '^([^:]*):(?:.*:)?([^:])$$', '\1:0\2'), ':', '') AS od
    FROM t
)
SELECT form_id,
       CASE WHEN contains(b, ':') THEN CASE WHEN bd = '' THEN 0 ELSE TRY_CAST(bd AS INTEGER) END END AS begin_hhmm,
       CASE WHEN contains(e, ':') THEN CASE WHEN ed = '' THEN 0 ELSE TRY_CAST(ed AS INTEGER) END END AS end_hhmm,
       CASE WHEN contains(o, ':') THEN CASE WHEN od = '' THEN 0 ELSE TRY_CAST(od AS INTEGER) END END AS overtime_hhmm,
       (begin_time IS NOT NULL AND NOT contains(b, ':'))
        OR (end_time IS NOT NULL AND NOT contains(e, ':'))
        OR (overtime IS NOT NULL AND NOT contains(o, ':')) AS bad_clock
FROM r
