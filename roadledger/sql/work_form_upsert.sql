-- Latest version per form id: greatest recorded_at, ties to the greatest row.
WITH d AS (SELECT DISTINCT * FROM work_forms WHERE form_id IS NOT NULL),
r AS (
    SELECT *, row_number() OVER (PARTITION BY form_id ORDER BY recorded_at DESC NULLS LAST,
        employee_id DESC NULLS LAST, form_date DESC NULLS LAST, begin_time DESC NULLS LAST, end_time DESC NULLS LAST,
        overtime DESC NULLS LAST, description DESC NULLS LAST, cost_code DESC NULLS LAST,
        from_post DESC NULLS LAST, to_post DESC NULLS LAST) AS rn
    FROM d
)
SELECT form_id, employee_id, form_date, begin_time, end_time, overtime, description, cost_code, from_post,
       to_post, recorded_at
FROM r WHERE rn = 1
